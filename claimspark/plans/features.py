"""Feature jobs: provider statistics, specialty benchmarks, growth and the feature mart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.config import AS_OF
from claimspark.operators import features
from claimspark.operators.joins import broadcast_if_small
from claimspark.plans.staging import staged_partb
from claimspark.session import store


def build_provider_stats(spark: SparkSession, root: str, staged: DataFrame | None = None) -> DataFrame:
    """Store provider-year statistics (with the exact payment partials) as ``provider_stats``."""
    staged = staged if staged is not None else staged_partb(spark, root)
    return store(features.provider_statistics(staged), "provider_stats", partition_by=["claim_year"])


def provider_stats(spark: SparkSession, root: str) -> DataFrame:
    """Staged Part B aggregated to provider, name, specialty, state and year."""
    return build_provider_stats(spark, root).select(*features.PROVIDER_STATS_COLUMNS)


def build_specialty_benchmarks(spark: SparkSession, root: str, stats: DataFrame | None = None) -> DataFrame:
    stats = stats if stats is not None else build_provider_stats(spark, root)
    return store(features.specialty_benchmarks(stats), "specialty_benchmarks")


def specialty_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation and exact median of provider mean payments per specialty-year."""
    return build_specialty_benchmarks(spark, root)


def provider_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of service volume and mean payment per NPI and year."""
    return store(features.provider_yoy(build_provider_stats(spark, root)), "provider_yoy_growth")


def build_mart(
    spark: SparkSession,
    root: str,
    as_of: datetime = AS_OF,
    years: list[int] | None = None,
    extended: bool = False,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Compute the feature mart (not stored); ``years`` limits the returned claim years.

    Growth of a year needs the year before, so the year filter is applied after
    the growth window.
    """
    stats = build_provider_stats(spark, root, staged)
    bench = broadcast_if_small(build_specialty_benchmarks(spark, root, stats))
    mart = features.feature_mart(stats, bench, as_of, extended=extended)
    if years is not None:
        mart = mart.where(F.col("claim_year").isin(years))
    return mart


def mart_ml_features(spark: SparkSession, root: str) -> DataFrame:
    """Flagship feature table, one row per provider-year key; stored by claim year."""
    return store(build_mart(spark, root), "mart_ml_features", partition_by=["claim_year"])


def ml_features_extended(spark: SparkSession, root: str) -> DataFrame:
    """The feature mart plus rank within specialty-year and years active; stored."""
    return store(build_mart(spark, root, extended=True), "ml_features_extended", partition_by=["claim_year"])
