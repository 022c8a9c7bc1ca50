"""Column contracts: validation of extract units, schema snapshots and drift.

An extract unit is one complete API pull or one CSV file. Its observed columns
are the union of keys over its records (or its header names). The contract
table lists, per dataset, each raw column with ``is_expected`` and
``is_required`` flags. Names compare lower-cased.

Everything here works on small per-unit name lists produced by distributed
scans: one row per (unit, name), never the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.numbers import fits_type


def missing_required(observed: DataFrame, units: DataFrame, contract: DataFrame) -> DataFrame:
    """Per unit, required contract columns it does not have: dataset, unit, missing_column.

    ``observed`` holds (dataset, unit, key); ``units`` holds (dataset, unit).
    """
    required = contract.where(F.col("is_required")).select("dataset", "column_name").distinct()
    wanted = units.join(required, "dataset")
    seen = observed.select("dataset", "unit", F.lower("key").alias("_name")).distinct()
    cond = (wanted["dataset"] == seen["dataset"]) & (wanted["unit"] == seen["unit"]) & (F.lower(wanted["column_name"]) == seen["_name"])
    return wanted.join(seen, cond, "left_anti").select("dataset", "unit", F.col("column_name").alias("missing_column"))


def unexpected(observed: DataFrame, contract: DataFrame) -> DataFrame:
    """Per unit, observed names (lower-cased) that are not required, with the contract's is_expected."""
    names = observed.select("dataset", "unit", F.lower("key").alias("column_name")).distinct()
    flags = contract.groupBy("dataset", F.lower("column_name").alias("column_name")).agg(
        F.max(F.col("is_required").cast("int")).alias("_req"), F.max(F.col("is_expected").cast("int")).alias("_exp")
    )
    joined = names.join(flags, ["dataset", "column_name"], "left")
    return joined.where(F.coalesce(F.col("_req"), F.lit(0)) == 0).select(
        "dataset", "unit", "column_name", (F.coalesce(F.col("_exp"), F.lit(0)) == 1).alias("is_expected")
    )


def validation_report(units: DataFrame, missing: DataFrame, extra: DataFrame) -> DataFrame:
    """Per unit: missing, unexpected and unknown counts and the verdict fail / warn / pass."""
    m = missing.groupBy("dataset", "unit").agg(F.count(F.lit(1)).alias("missing"))
    u = extra.groupBy("dataset", "unit").agg(
        F.count(F.lit(1)).alias("unexpected"), F.count_if(~F.col("is_expected")).alias("unknown")
    )
    joined = units.join(m, ["dataset", "unit"], "left").join(u, ["dataset", "unit"], "left")
    missing_n = F.coalesce("missing", F.lit(0)).cast("bigint")
    unexpected_n = F.coalesce("unexpected", F.lit(0)).cast("bigint")
    return joined.select(
        "dataset",
        "unit",
        missing_n.alias("missing"),
        unexpected_n.alias("unexpected"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
        F.when(missing_n > 0, "fail").when(unexpected_n > 0, "warn").otherwise("pass").alias("result"),
    )


def snapshots(observed: DataFrame, passing: DataFrame) -> DataFrame:
    """One snapshot per passing unit: dataset, snapshot_id, captured_at, sorted columns, is_latest.

    ``observed``: (dataset, unit, key); ``passing``: (dataset, unit, captured_at, order_key).
    """
    cols = observed.groupBy("dataset", "unit").agg(F.array_sort(F.collect_set("key")).alias("columns"))
    snap = passing.join(cols, ["dataset", "unit"], "inner")
    latest = snap.groupBy("dataset").agg(F.max(F.struct("captured_at", "order_key")).alias("_latest"))
    marked = snap.join(latest, "dataset").select(
        "dataset",
        F.col("unit").alias("snapshot_id"),
        "captured_at",
        "columns",
        ((F.col("_latest.captured_at") == F.col("captured_at")) & (F.col("_latest.order_key") == F.col("order_key"))).alias("is_latest"),
    )
    return marked


def drift(current: DataFrame, history: DataFrame) -> DataFrame:
    """Columns added and removed since each current snapshot's previous snapshot of its dataset.

    The previous snapshot is the latest one (ties: greater snapshot_id) captured
    strictly earlier, among the history and the other current snapshots. A
    window over each dataset's snapshots, ordered by capture time with a frame
    ending one microsecond before the row, finds it without pairing snapshots.
    """
    hist = history.select("dataset", "snapshot_id", "captured_at", "columns").dropDuplicates(["snapshot_id"])
    cur = current.select("dataset", "snapshot_id", "captured_at", "columns")
    allsnaps = hist.select("*", F.lit(False).alias("_current")).unionByName(cur.select("*", F.lit(True).alias("_current")))
    t = F.unix_micros("captured_at")
    w = Window.partitionBy("dataset").orderBy(t).rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.struct(F.col("captured_at"), F.col("snapshot_id"), F.col("columns"))).over(w)
    with_prev = allsnaps.select("*", prev.alias("_prev")).where("_current")
    lower_now = F.array_distinct(F.transform("columns", lambda c: F.lower(c)))
    lower_prev = F.array_distinct(F.transform("_prev.columns", lambda c: F.lower(c)))
    has_prev = F.col("_prev").isNotNull()
    empty = F.array().cast("array<string>")
    return with_prev.select(
        "dataset",
        "snapshot_id",
        F.col("_prev.snapshot_id").alias("previous_snapshot_id"),
        F.when(has_prev, F.array_sort(F.array_except(lower_now, lower_prev))).otherwise(empty).alias("added"),
        F.when(has_prev, F.array_sort(F.array_except(lower_prev, lower_now))).otherwise(empty).alias("removed"),
        F.when(~has_prev, F.lit("no previous snapshot")).alias("note"),
    )


def type_conformance(rows: DataFrame, typed_columns: list[tuple[str, str]]) -> DataFrame:
    """Per typed raw column: non-NULL values and values that do not fit the staged type (one scan)."""
    aggs = []
    for col, staged_type in typed_columns:
        aggs.append(F.count(col).alias(f"{col}__n"))
        aggs.append(F.count_if(F.col(col).isNotNull() & ~fits_type(F.col(col), staged_type)).alias(f"{col}__bad"))
    counts = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(staged_type).alias("staged_type"),
                F.col(f"{col}__n").alias("non_null_values"),
                F.col(f"{col}__bad").alias("bad_values"),
            )
            for col, staged_type in typed_columns
        ]
    )
    return counts.select(F.inline(entries))


class SchemaValidationError(ValueError):
    """A frame lacks columns its dataset's contract requires."""

    def __init__(self, dataset: str, missing: list[str]):
        self.dataset = dataset
        self.missing = missing
        super().__init__(f"{dataset} lacks required columns: {', '.join(missing)}")


def required_columns(contract: DataFrame, dataset: str) -> list[str]:
    """Required raw column names of a dataset (a few dozen metadata rows are read)."""
    rows = contract.where((F.col("dataset") == dataset) & F.col("is_required")).select("column_name").collect()
    if not rows and contract.where(F.col("dataset") == dataset).limit(1).count() == 0:
        raise ValueError(f"unknown dataset {dataset!r}")
    return sorted({r["column_name"] for r in rows})


def validate_columns(columns: list[str], contract: DataFrame, dataset: str) -> list[str]:
    """Check a frame's column names against the contract, ignoring case.

    Raises ``SchemaValidationError`` listing the missing required columns
    (sorted); returns the observed names that are not required, which warn
    but do not fail.
    """
    have = {c.lower() for c in columns}
    required = required_columns(contract, dataset)
    missing = sorted(c for c in required if c.lower() not in have)
    if missing:
        raise SchemaValidationError(dataset, missing)
    wanted = {c.lower() for c in required}
    return sorted(c for c in columns if c.lower() not in wanted)
