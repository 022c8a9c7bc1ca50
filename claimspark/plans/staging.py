"""Staging jobs: current raw rows, typed staged tables, rejects and the provider reference."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.config import AS_OF, PART_B_RAW_COLUMNS
from claimspark.operators import runs, staging
from claimspark.session import read_table, spread, store


def current_part_b(spark: SparkSession, root: str) -> DataFrame:
    """partb_landed rows of each claim year's newest complete run."""
    landed = read_table(spark, root, "partb_landed")
    return runs.current_rows(landed, read_table(spark, root, "extract_batches"), "part_b")


def spread_current(current: DataFrame, spark: SparkSession, root: str, table: str) -> DataFrame:
    """Current rows spread over the cluster when the landed file has few splits."""
    return spread(current, read_table(spark, root, table))


def current_part_a(spark: SparkSession, root: str) -> DataFrame:
    """parta_landed rows of each claim year's newest complete run."""
    landed = read_table(spark, root, "parta_landed")
    return runs.current_rows(landed, read_table(spark, root, "extract_batches"), "part_a")


def part_b_mapping(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    return staging.contract_mapping(read_table(spark, root, "column_contract"), "part_b")


def staged_partb(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The staged current Part B rows, not stored: for jobs that read them once.

    Only the columns and years that the job needs are then read from the landed table.
    """
    current = spread_current(current_part_b(spark, root), spark, root, "partb_landed")
    return staging.stage_part_b(current, part_b_mapping(spark, root), as_of)


def build_stg_claims_partb(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Stage the current Part B rows and store them as ``stg_claims_partb``, by claim year."""
    return store(staged_partb(spark, root, as_of), "stg_claims_partb", partition_by=["claim_year"])


def stg_claims_partb(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed and filtered current Part B rows (17 columns); stored as a table."""
    return build_stg_claims_partb(spark, root)


def stg_claims_partb_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw count and amount values of current Part B rows that do not fit their staged type.

    This is the quarantine of the lenient staging mode: staging turns these
    values into NULL, and this table keeps the original text for follow-up.
    """
    current = current_part_b(spark, root)
    rejects = staging.rejected_values(current, part_b_mapping(spark, root), PART_B_RAW_COLUMNS)
    return store(rejects, "stg_claims_partb_rejects")


def build_stg_claims_parta(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    current = spread_current(current_part_a(spark, root), spark, root, "parta_landed")
    staged = staging.stage_part_a(current, as_of)
    return store(staged, "stg_claims_parta", partition_by=["claim_year"])


def stg_claims_parta(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed and filtered current Part A rows; stored as a table."""
    return build_stg_claims_parta(spark, root)


def provider_reference(staged: DataFrame) -> DataFrame:
    """One row per NPI with the attributes of its greatest row by
    (claim_year, name, specialty, state, city), NULL lowest. Spark orders strings
    by their UTF-8 bytes, which is the order wanted here.

    ``max`` over a struct is a plain aggregate: map-side combined, one partial
    row per NPI and task, so a provider with many rows costs no more shuffle
    than one with few.
    """
    latest = F.struct(
        "claim_year",
        "provider_name",
        "provider_specialty",
        "provider_state",
        "provider_city",
    )
    agg = staged.groupBy("provider_npi").agg(
        F.max(latest).alias("_latest"),
        F.min("claim_year").alias("first_year"),
        F.count_distinct("claim_year").alias("years_seen"),
    )
    return agg.select(
        "provider_npi",
        F.col("_latest.provider_name").alias("provider_name"),
        F.col("_latest.provider_specialty").alias("provider_specialty"),
        F.col("_latest.provider_state").alias("provider_state"),
        F.col("_latest.provider_city").alias("provider_city"),
        F.col("_latest.claim_year").alias("latest_year"),
        "first_year",
        F.col("years_seen").cast("bigint").alias("years_seen"),
    )


def build_stg_providers(spark: SparkSession, root: str, staged: DataFrame | None = None) -> DataFrame:
    staged = staged if staged is not None else build_stg_claims_partb(spark, root)
    return store(provider_reference(staged), "stg_providers")


def stg_providers(spark: SparkSession, root: str) -> DataFrame:
    """Provider reference table: one row per NPI from its latest staged year."""
    return build_stg_providers(spark, root)
