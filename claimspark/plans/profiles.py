"""Profiling jobs: raw table profile, feature correlations and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimspark.operators import features, profile
from claimspark.plans.features import build_provider_stats
from claimspark.session import read_table

CORRELATED_FEATURES = [
    "total_services",
    "total_beneficiaries",
    "procedure_diversity",
    "avg_payment",
    "avg_allowed_amount",
    "markup_ratio",
    "cost_per_beneficiary",
    "payment_z_score",
    "yoy_service_growth",
    "yoy_payment_growth",
]


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row count and NULL count of each column of the raw Part B table."""
    return profile.table_profile(read_table(spark, root, "partb_landed"))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each pair of numeric feature-mart columns."""
    return profile.correlations(features.labelled_mart(build_provider_stats(spark, root)), CORRELATED_FEATURES)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's distribution moved per claim year, to tell when models need retraining."""
    return profile.drift(features.labelled_mart(build_provider_stats(spark, root)), CORRELATED_FEATURES)
