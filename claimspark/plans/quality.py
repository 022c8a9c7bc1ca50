"""Data-quality jobs over the staged and landed tables, and the suite report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimspark.config import AS_OF, MIN_PART_A_ROWS
from claimspark.operators import quality
from claimspark.operators.staging import stage_part_a, stage_part_b
from claimspark.plans.staging import current_part_a, current_part_b, part_b_mapping, spread_current, staged_partb
from claimspark.session import read_table, store


def _required_columns(spark: SparkSession, root: str, dataset: str) -> list[str]:
    contract = read_table(spark, root, "column_contract")
    rows = contract.where((F.col("dataset") == dataset) & F.col("is_required")).select("column_name").distinct().collect()
    return sorted(r["column_name"] for r in rows)


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Fails (one row) when staged Part A holds fewer than 800,000 rows."""
    return quality.row_count_below(stage_part_a(current_part_a(spark, root)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required raw Part B columns in the current extracts."""
    current = current_part_b(spark, root)
    return quality.null_counts(current, _required_columns(spark, root, "part_b"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Provider, procedure and year keys occurring more than once in staged Part B."""
    return quality.duplicate_keys(staged_partb(spark, root), ["provider_npi", "hcpcs_code", "claim_year"])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged state codes and drug flags outside their accepted lists."""
    return quality.accepted_values_report(staged_partb(spark, root))


def check_valid_npi(spark: SparkSession, root: str) -> DataFrame:
    """Staged NPIs that are not ten digits or fail the NPI check digit."""
    return quality.invalid_npis(staged_partb(spark, root))


def check_payment_range(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with a Medicare payment outside [0.01, 50000.00]."""
    return quality.outside_range(staged_partb(spark, root), "avg_medicare_payment").select(
        "provider_npi", "hcpcs_code", "claim_year", "avg_medicare_payment"
    )


def check_freshness(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Age of the newest landed extract per dataset at ``as_of`` against 24 and 48 hours."""
    landed = {"part_a": read_table(spark, root, "parta_landed"), "part_b": read_table(spark, root, "partb_landed")}
    return quality.freshness(landed, as_of=as_of)


def staged_and_counted(
    spark: SparkSession, root: str, raw_b: DataFrame, raw_a: DataFrame, as_of: datetime = AS_OF, names: tuple[str, str] = ("stg_claims_partb", "stg_claims_parta")
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write both staged tables and count the failures of the row-level checks on the way."""
    required = _required_columns(spark, root, "part_b")
    raw, paid, rows = Observation(), Observation(), Observation()
    seen = raw_b.observe(raw, F.count(F.lit(1)).alias("rows"), *quality.null_metrics(required))
    staged_b = stage_part_b(seen, part_b_mapping(spark, root), as_of).observe(paid, quality.outside_range_metric("avg_medicare_payment"))
    staged_a = stage_part_a(raw_a, as_of).observe(rows, F.count(F.lit(1)).alias("rows"))
    staged_b, staged_a = (store(staged, name, partition_by=["claim_year"]) for staged, name in zip((staged_b, staged_a), names))
    return staged_b, staged_a, {
        "check_row_count": int(rows.get["rows"] < MIN_PART_A_ROWS),
        "check_not_null": sum(raw.get[name] > 0 for name in required),
        "check_payment_range": paid.get["outside"],
    }


def run_quality_suite(spark: SparkSession, root: str, staged_b: DataFrame, counted: dict[str, int], as_of: datetime = AS_OF) -> DataFrame:
    """One row per check: those in ``counted``, those over the keys and values of staged Part B, and freshness."""
    found = {
        "check_unique": quality.duplicate_keys(staged_b, ["provider_npi", "hcpcs_code", "claim_year"]),
        "check_accepted_values": quality.accepted_values_report(staged_b),
        "check_valid_npi": quality.invalid_npis(staged_b),
        "check_freshness": check_freshness(spark, root, as_of).where("status != 'pass'"),
    }
    report = spark.createDataFrame(sorted(counted.items()), "check_name string, failures bigint")
    for name, failures in found.items():
        report = report.unionByName(failures.agg(F.count(F.lit(1)).alias("failures")).withColumn("check_name", F.lit(name)))
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the data-quality suite after the models; store and return one row per check."""
    raw_b = spread_current(current_part_b(spark, root), spark, root, "partb_landed")
    raw_a = spread_current(current_part_a(spark, root), spark, root, "parta_landed")
    staged_b, _, counted = staged_and_counted(spark, root, raw_b, raw_a)
    return store(run_quality_suite(spark, root, staged_b, counted), "quality_report")
