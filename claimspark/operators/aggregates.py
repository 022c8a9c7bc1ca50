"""Aggregation operators that need more than one built-in aggregate.

Medians and ranks share ``rows_before``, which sorts the distinct values over the
whole cluster, so that no group is ever held by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.session import checkpoint


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys where NULL matches NULL (a NULL group is a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def rows_before(df: DataFrame, keys: list[str], value: str, descending: bool = False, times: str | None = None) -> DataFrame:
    """Each distinct ``value`` of a group with its place in the group's order.

    Returns keys, ``value``, ``_rows`` (rows with that value), ``_before`` (rows
    sorted before it) and ``_total`` (rows of the group). NULLs come first, or last
    when ``descending``; NULL keys form their own group. ``times`` names a column
    that says how many rows each row stands for.

    Equal values are counted into one row first. The rest is sorted over the whole
    cluster: a large group spans many partitions, and the totals of its earlier
    partitions are added to the counts within each.
    """
    by_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    counted = df.groupBy(*keys, value).agg((F.sum(times) if times else F.count(F.lit(1))).alias("_rows"))
    spread = counted.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], by_value)
    placed = checkpoint(spread.withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    parts = placed.groupBy(*keys, "_part").agg(F.sum("_rows").alias("_part_rows"))
    parts = parts.select(
        *keys,
        "_part",
        F.coalesce(F.sum("_part_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.sum("_part_rows").over(group).alias("_total"),
    )
    within = Window.partitionBy(*keys, "_part").orderBy(by_value).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_within", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
    return null_safe_join(placed, parts, [*keys, "_part"]).select(
        *keys, value, "_rows", (F.col("_earlier") + F.col("_within")).alias("_before"), "_total"
    )


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median", times: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group of ``keys``: with the n non-NULL values sorted,
    the value at 0-based position (n-1)/2, interpolated halfway between the two
    neighbours when that position is fractional. NULL keys form their own group.

    Returns one row per group with at least one non-NULL value: keys and ``name``.
    ``times`` is that of ``rows_before``.
    """
    values = df.select(*keys, F.col(value).cast("double").alias("_v"), *([times] if times else [])).where(F.col("_v").isNotNull())
    middle = (F.col("_total") - 1) / 2

    def value_at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("_before")) & (position < F.col("_before") + F.col("_rows")), F.col("_v")))

    found = rows_before(values, keys, "_v", times=times).groupBy(*keys).agg(value_at(F.floor(middle)).alias("_lo"), value_at(F.ceil(middle)).alias("_hi"))
    return found.select(*keys, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.lit(0.5)).alias(name))


def ranks(df: DataFrame, group: list[str], metric: str, name: str = "rank_in_specialty") -> DataFrame:
    """(group, metric, name): the rank of each metric value within its group, descending.

    The rank is 1 + the number of greater values; equal values share one, and NULL
    comes after every other value. Join it back with ``null_safe_join``.
    """
    return rows_before(df, group, metric, descending=True).select(*group, metric, (F.col("_before") + 1).cast("int").alias(name))


def exact_mean(col: str | Column) -> Column:
    """Mean of a decimal column as one double division of its exact sum: sum / count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double") / F.count(c)
