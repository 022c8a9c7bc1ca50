"""Mart and analysis jobs over staged claims: procedures, states, anomalies, providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import claims, features
from claimspark.plans.features import build_provider_stats
from claimspark.plans.staging import build_stg_claims_parta, build_stg_claims_partb, build_stg_providers, staged_partb
from claimspark.session import store


def int_procedure_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Providers, rows, services, total and service-weighted mean payment per code and year."""
    return store(claims.procedure_rollup(staged_partb(spark, root)), "int_procedure_rollup")


def mart_procedure_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """National and state payment benchmarks (mean, exact median, deviation) per code and year."""
    return store(claims.procedure_benchmarks(build_stg_claims_partb(spark, root)), "mart_procedure_benchmarks")


def claim_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose payment or markup is beyond 2 deviations of their code-year peers."""
    return claims.claim_anomalies(build_stg_claims_partb(spark, root))


def utilization_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Provider-years whose service volume is beyond 2 deviations of their specialty-year peers."""
    return claims.utilization_anomalies(build_provider_stats(spark, root))


def top_procedures_by_cost(spark: SparkSession, root: str) -> DataFrame:
    """The 20 procedure codes with the greatest total Medicare cost across all years."""
    return claims.top_procedures(staged_partb(spark, root), "total_cost")


def top_procedures_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The 20 procedure codes with the most services across all years."""
    return claims.top_procedures(staged_partb(spark, root), "total_services")


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Providers, service volume and cost per state and year."""
    return claims.state_summary(staged_partb(spark, root))


def payment_log_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments per power-of-ten bucket, non-positive payments apart."""
    return claims.payment_log_histogram(staged_partb(spark, root))


def payment_variance(spark: SparkSession, root: str) -> DataFrame:
    """Allowed amount minus Medicare payment of each staged row."""
    return claims.payment_variance(staged_partb(spark, root))


def claim_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each staged row with a NULL-safe, separator-safe MD5 claim identifier."""
    return claims.claim_surrogate_keys(staged_partb(spark, root))


def provider_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with the provider reference attributes of their NPI."""
    staged = build_stg_claims_partb(spark, root)
    return claims.provider_enrichment(staged, build_stg_providers(spark, root, staged))


def int_claims_joined(spark: SparkSession, root: str) -> DataFrame:
    """Row-level claims with provider specialty, payment variance and inpatient state measures."""
    staged = build_stg_claims_partb(spark, root)
    providers = build_stg_providers(spark, root, staged)
    return store(claims.claims_joined(staged, providers, build_stg_claims_parta(spark, root)), "int_claims_joined")


def part_a_b_state_join(spark: SparkSession, root: str) -> DataFrame:
    """Part B and Part A volume and payment totals per state and year."""
    return claims.part_a_b_state_join(staged_partb(spark, root), build_stg_claims_parta(spark, root))


def approx_procedure_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median payment per code and year (rank error under 1%)."""
    return claims.approx_procedure_medians(staged_partb(spark, root))


def approx_provider_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct providers per code and year (HyperLogLog++, 1% error)."""
    return claims.approx_provider_counts(staged_partb(spark, root))


def mart_provider_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Provider-level utilization across all years with rank within specialty; stored."""
    staged = build_stg_claims_partb(spark, root)
    providers = build_stg_providers(spark, root, staged)
    return store(claims.provider_utilization(staged, providers), "mart_provider_utilization")


def provider_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Providers beyond 2 deviations of their specialty's mean service-weighted payment."""
    return claims.provider_outliers(mart_provider_utilization(spark, root))


def rank_in_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Provider-years ranked by total allowed amount within specialty and year."""
    stats = build_provider_stats(spark, root)
    return features.with_specialty_rank(stats.select(*features.PROVIDER_KEYS, "total_allowed_amount"), stats)


def years_active(spark: SparkSession, root: str) -> DataFrame:
    """Distinct claim years of each NPI so far, per NPI and year."""
    npi_years = staged_partb(spark, root).select("provider_npi", "claim_year").distinct()
    return npi_years.select(
        "provider_npi",
        "claim_year",
        features.years_active_column().alias("years_active"),
        features.first_year_column().alias("first_year"),
    )


def procedure_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each procedure's service-weighted mean payment."""
    return claims.procedure_price_trend(claims.procedure_rollup(staged_partb(spark, root)))


def payment_percentile_in_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Percentile of each provider-year's mean payment among its specialty-year peers."""
    return claims.payment_percentile_in_specialty(build_provider_stats(spark, root))
