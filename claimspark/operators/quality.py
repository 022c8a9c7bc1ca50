"""Data-quality checks. Each check returns its violating rows; an empty result is a pass.

Row-level checks can also be counted while a table is written, as metrics of that
write. Checks over keys are one aggregation each.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.config import (
    AS_OF,
    DRUG_FLAGS,
    FRESHNESS_FAIL_HOURS,
    FRESHNESS_WARN_HOURS,
    MIN_PART_A_ROWS,
    PAYMENT_RANGE,
    STATE_CODES,
)
from claimspark.functions.keys import npi_check_digit_ok, npi_is_ten_digits


def row_count_below(df: DataFrame, threshold: int = MIN_PART_A_ROWS) -> DataFrame:
    """One row (row_count) when the table holds fewer than ``threshold`` rows, zero included."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") < threshold)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column holding NULLs: column_name, null_rows. One pass, then a tiny unpivot."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_rows bigint")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "null_rows")
    return long.where(F.col("null_rows") > 0).select("column_name", F.col("null_rows").cast("bigint"))


def null_metrics(columns: list[str]) -> list[Column]:
    """What to observe of raw rows for the number of columns that hold NULLs."""
    return [F.count_if(F.col(name).isNull()).alias(name) for name in columns]


def outside_range_metric(col: str, lo: str = PAYMENT_RANGE[0], hi: str = PAYMENT_RANGE[1]) -> Column:
    """What to observe of staged rows for the number outside [lo, hi]."""
    value = F.col(col)
    return F.count_if((value < F.lit(lo).cast("decimal(18,2)")) | (value > F.lit(hi).cast("decimal(18,2)"))).alias("outside")


def duplicate_keys(df: DataFrame, keys: list[str], name: str = "occurrences") -> DataFrame:
    """Key values occurring more than once, with their row count (map-side combined)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def values_outside(df: DataFrame, accepted: dict[str, list[str]]) -> DataFrame:
    """Per column and distinct non-NULL value outside its accepted list: column_name, value, rows_count.

    All columns are checked in one scan: each row yields its failing (column,
    value) pairs, which are then counted.
    """
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), (F.col(c).isNotNull() & ~F.col(c).isin(vals)).alias("bad"))
            for c, vals in accepted.items()
        ]
    )
    failing = df.select(F.explode(F.filter(checks, lambda e: e["bad"])).alias("e"))
    return failing.groupBy(F.col("e.column_name").alias("column_name"), F.col("e.value").alias("value")).agg(
        F.count(F.lit(1)).alias("rows_count")
    )


def accepted_values_report(staged: DataFrame) -> DataFrame:
    return values_outside(staged, {"provider_state": STATE_CODES, "is_drug_indicator": DRUG_FLAGS})


def invalid_npis(staged: DataFrame, col: str = "provider_npi") -> DataFrame:
    """Distinct NPIs that are not ten digits ('format') or fail the Luhn check ('check_digit').

    The rows are counted per NPI first, so each distinct value is validated once.
    """
    per_npi = staged.groupBy(col).agg(F.count(F.lit(1)).alias("rows_count"))
    reason = F.when(~npi_is_ten_digits(F.col(col)), F.lit("format")).when(~npi_check_digit_ok(F.col(col)), F.lit("check_digit"))
    return per_npi.where(F.col(col).isNotNull()).select(col, reason.alias("reason"), "rows_count").where(F.col("reason").isNotNull())


def outside_range(df: DataFrame, col: str, lo: str = PAYMENT_RANGE[0], hi: str = PAYMENT_RANGE[1]) -> DataFrame:
    """Rows whose value lies outside [lo, hi] (bounds inclusive, compared as decimals)."""
    v = F.col(col)
    return df.where((v < F.lit(lo).cast("decimal(18,2)")) | (v > F.lit(hi).cast("decimal(18,2)")))


def freshness(tables: dict[str, DataFrame], ts: str = "extracted_at", as_of: datetime = AS_OF) -> DataFrame:
    """Per dataset: newest timestamp, age in hours at ``as_of`` and pass / warn / fail."""
    parts = [df.agg(F.max(ts).alias("newest_extracted_at")).select(F.lit(name).alias("dataset"), "newest_extracted_at") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("newest_extracted_at"))).cast("double") / 3.6e9
    return out.select("dataset", "newest_extracted_at", age.alias("age_hours")).select(
        "*",
        F.when(F.col("age_hours") <= FRESHNESS_WARN_HOURS, "pass")
        .when(F.col("age_hours") <= FRESHNESS_FAIL_HOURS, "warn")
        .otherwise("fail")
        .alias("status"),
    )
