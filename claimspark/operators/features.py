"""Provider features: provider-year statistics, specialty peers, growth and the feature mart.

Plan shape at scale:

* ``provider_statistics`` is one aggregation over staged rows. Spark plans the
  distinct procedure count as a two-level aggregation keyed first by (provider
  keys, code), so both shuffles are map-side combined and a provider holding a
  large share of the rows sends one partial row per task, not its rows.
* ``specialty_benchmarks`` aggregates the (much smaller) provider table; its
  median is the distributed ``exact_median``.
* Growth needs only the same NPI's previous year. Over provider rows that is a
  window partitioned by NPI and ordered by year with a one-year RANGE frame: a
  single shuffle by NPI, no self-join, and a partition holds one provider's
  years, which stays small whatever the provider's claim volume.
* The benchmark table has one row per specialty-year and is broadcast after its
  row count is checked.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.config import AS_OF, OUTLIER_K
from claimspark.functions.ratios import beyond, deviation, growth, safe_ratio, z_score
from claimspark.operators.aggregates import exact_mean, exact_median, null_safe_join, ranks
from claimspark.session import checkpoint

PROVIDER_KEYS = ["provider_npi", "provider_name", "provider_specialty", "provider_state", "claim_year"]
PEER_KEYS = ["provider_specialty", "claim_year"]

PROVIDER_STATS_COLUMNS = PROVIDER_KEYS + [
    "procedure_diversity",
    "total_services",
    "total_beneficiaries",
    "avg_services_per_procedure",
    "avg_payment",
    "stddev_payment",
    "min_payment",
    "max_payment",
    "avg_allowed_amount",
    "avg_submitted_charge",
    "markup_ratio",
    "cost_per_beneficiary",
]

# Columns and types of the feature mart, in order.
MART_SCHEMA = """
    provider_npi string, provider_name string, provider_specialty string, provider_state string, claim_year int,
    procedure_diversity bigint, total_services bigint, total_beneficiaries bigint, avg_services_per_procedure double,
    avg_payment double, stddev_payment double, min_payment decimal(18,2), max_payment decimal(18,2),
    avg_allowed_amount double, markup_ratio double, cost_per_beneficiary double,
    specialty_avg_payment double, specialty_median_payment double, payment_z_score double,
    yoy_service_growth double, yoy_payment_growth double, is_high_cost_outlier boolean, dbt_updated_at timestamp"""
MART_COLUMNS = [column.split()[0] for column in re.split(r",\s", MART_SCHEMA)]


def provider_statistics(staged: DataFrame) -> DataFrame:
    """Provider-year statistics, plus payment_sum and payment_rows, the exact partials
    from which NPI-level means are re-aggregated, and total_allowed_amount
    (services x allowed amount), which ranks providers within their peers."""
    services = F.col("total_services")
    payment = F.col("avg_medicare_payment")
    stats = staged.groupBy(*PROVIDER_KEYS).agg(
        F.count_distinct("hcpcs_code").alias("procedure_diversity"),
        F.sum(services).cast("bigint").alias("total_services"),
        F.sum("total_beneficiaries").cast("bigint").alias("total_beneficiaries"),
        exact_mean(services).alias("avg_services_per_procedure"),
        exact_mean(payment).alias("avg_payment"),
        deviation(payment.cast("double")).alias("stddev_payment"),
        F.min(payment).alias("min_payment"),
        F.max(payment).alias("max_payment"),
        exact_mean("avg_medicare_allowed_amount").alias("avg_allowed_amount"),
        exact_mean("avg_submitted_charge").alias("avg_submitted_charge"),
        F.sum(services * payment).alias("_cost"),
        F.sum(payment).cast("decimal(38,2)").alias("payment_sum"),
        F.count(payment).alias("payment_rows"),
        F.sum(services * F.col("avg_medicare_allowed_amount")).cast("decimal(38,2)").alias("total_allowed_amount"),
    )
    return stats.select(
        *PROVIDER_KEYS,
        "procedure_diversity",
        "total_services",
        "total_beneficiaries",
        "avg_services_per_procedure",
        "avg_payment",
        "stddev_payment",
        "min_payment",
        "max_payment",
        "avg_allowed_amount",
        "avg_submitted_charge",
        safe_ratio(F.col("avg_submitted_charge"), F.col("avg_allowed_amount")).alias("markup_ratio"),
        safe_ratio(F.col("_cost"), F.col("total_beneficiaries")).alias("cost_per_beneficiary"),
        "payment_sum",
        "payment_rows",
        "total_allowed_amount",
    )


def peer_moments(stats: DataFrame) -> DataFrame:
    """Mean and deviation of provider mean payments per specialty-year."""
    return stats.groupBy(*PEER_KEYS).agg(
        F.count(F.lit(1)).alias("provider_rows"),
        (F.sum("avg_payment") / F.count("avg_payment")).alias("specialty_avg_payment"),
        deviation(F.col("avg_payment")).alias("specialty_stddev_payment"),
    )


def specialty_benchmarks(stats: DataFrame) -> DataFrame:
    """Peer statistics of provider mean payments per specialty-year (NULL specialty is a group)."""
    moments = checkpoint(peer_moments(stats))
    median = exact_median(stats, PEER_KEYS, "avg_payment", "specialty_median_payment")
    return null_safe_join(moments, median, PEER_KEYS, "left").select(
        *PEER_KEYS,
        "provider_rows",
        "specialty_avg_payment",
        "specialty_stddev_payment",
        "specialty_median_payment",
    )


def _npi_year_window():
    return Window.partitionBy("provider_npi").orderBy("claim_year")


def with_npi_growth(stats: DataFrame) -> DataFrame:
    """Add NPI-year totals of this and the previous claim year to provider rows.

    RANGE frames on the integer year pick exactly the same year (0, 0) and the
    year before (-1, -1); a gap year leaves the previous values NULL.
    """
    w = _npi_year_window()
    same = w.rangeBetween(0, 0)
    prev = w.rangeBetween(-1, -1)
    curr_services = F.sum("total_services").over(same)
    prev_services = F.sum("total_services").over(prev)
    curr_pay = F.sum("payment_sum").over(same).cast("double") / F.sum("payment_rows").over(same)
    prev_pay = F.sum("payment_sum").over(prev).cast("double") / F.sum("payment_rows").over(prev)
    return stats.select(
        "*",
        curr_services.alias("curr_total_services"),
        prev_services.alias("prev_total_services"),
        curr_pay.alias("curr_avg_payment"),
        prev_pay.alias("prev_avg_payment"),
    ).select(
        "*",
        growth(F.col("curr_total_services"), F.col("prev_total_services")).alias("yoy_service_growth"),
        growth(F.col("curr_avg_payment"), F.col("prev_avg_payment")).alias("yoy_payment_growth"),
    )


def provider_yoy(stats: DataFrame) -> DataFrame:
    """Year-over-year growth at NPI-year grain, from the provider rows' exact partials."""
    npi_year = stats.groupBy("provider_npi", "claim_year").agg(
        F.sum("total_services").alias("curr_total_services"),
        (F.sum("payment_sum").cast("double") / F.sum("payment_rows")).alias("curr_avg_payment"),
    )
    w = _npi_year_window()
    prev_year = F.lag("claim_year").over(w)
    adjacent = prev_year == F.col("claim_year") - 1
    with_prev = npi_year.select(
        "*",
        F.when(adjacent, F.lag("curr_total_services").over(w)).alias("prev_total_services"),
        F.when(adjacent, F.lag("curr_avg_payment").over(w)).alias("prev_avg_payment"),
    )
    return with_prev.select(
        "provider_npi",
        "claim_year",
        F.col("curr_total_services").cast("bigint").alias("curr_total_services"),
        F.col("prev_total_services").cast("bigint").alias("prev_total_services"),
        "curr_avg_payment",
        "prev_avg_payment",
        growth(F.col("curr_total_services"), F.col("prev_total_services")).alias("yoy_service_growth"),
        growth(F.col("curr_avg_payment"), F.col("prev_avg_payment")).alias("yoy_payment_growth"),
    )


def feature_mart(
    stats: DataFrame, benchmarks: DataFrame, as_of: datetime = AS_OF, k: float = OUTLIER_K, extended: bool = False
) -> DataFrame:
    """The feature mart: provider rows, peer benchmarks, z-score, growth and the outlier label.

    ``benchmarks`` should already be size-checked for broadcast by the caller. A
    NULL specialty matches no benchmark row (plain equality join). ``extended``
    adds rank_in_specialty (by total allowed amount within specialty-year) and
    years_active; the latter shares the growth window's NPI partitioning.
    """
    grown = with_npi_growth(stats)
    extra = []
    if extended:
        grown = with_specialty_rank(grown.select("*", years_active_column().alias("years_active")), stats)
        extra = ["rank_in_specialty", "years_active"]
    peers = benchmarks.select(
        "provider_specialty", "claim_year", "specialty_avg_payment", "specialty_stddev_payment", "specialty_median_payment"
    )
    joined = grown.join(peers, ["provider_specialty", "claim_year"], "left")
    z = z_score(F.col("avg_payment"), F.col("specialty_avg_payment"), F.col("specialty_stddev_payment"))
    return joined.select(
        *PROVIDER_KEYS,
        "procedure_diversity",
        "total_services",
        "total_beneficiaries",
        "avg_services_per_procedure",
        "avg_payment",
        "stddev_payment",
        "min_payment",
        "max_payment",
        "avg_allowed_amount",
        "markup_ratio",
        "cost_per_beneficiary",
        "specialty_avg_payment",
        "specialty_median_payment",
        z.alias("payment_z_score"),
        "yoy_service_growth",
        "yoy_payment_growth",
        beyond(z, k).alias("is_high_cost_outlier"),
        F.lit(as_of).cast("timestamp").alias("dbt_updated_at"),
        *extra,
    )


def labelled_mart(stats: DataFrame) -> DataFrame:
    """The feature mart without medians, for jobs that need none and can spare their sort."""
    return feature_mart(stats, peer_moments(stats).withColumn("specialty_median_payment", F.lit(None).cast("double")))


def with_specialty_rank(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Add rank_in_specialty: the place of a provider-year by total allowed amount within its
    specialty and year (NULL without a specialty)."""
    ranked = ranks(stats.where(F.col("provider_specialty").isNotNull()), PEER_KEYS, "total_allowed_amount")
    return null_safe_join(rows, ranked, [*PEER_KEYS, "total_allowed_amount"])


def years_active_column():
    """Distinct claim years of the NPI up to and including this one (gap years do not count)."""
    return F.dense_rank().over(_npi_year_window()).cast("int")


def first_year_column():
    return F.min("claim_year").over(Window.partitionBy("provider_npi")).cast("int")
