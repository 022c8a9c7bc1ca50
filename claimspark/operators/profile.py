"""Profiling: column profile, correlations of features, drift between years."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.aggregates import rows_before
from claimspark.session import checkpoint

# Bins hold equal shares of the earlier year's values; a lower share counts as the least one.
DRIFT_BINS = 10
LEAST_SHARE = 0.0001


def table_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: column_name, position, data_type, row_count, null_count (one scan)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(types[c]).alias("data_type"),
                F.col("__rows").alias("row_count"),
                F.col(f"__n{i}").alias("null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(entries))


def correlations(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every feature pair over rows where both are non-NULL.

    One aggregation over the rows holds all pairs, so each task sends a single
    partial row. A pair with fewer than two complete rows, or with a feature
    constant over them, gets NULL; a pair with no complete row still gets its row.
    """
    pairs = list(combinations(features, 2))
    rows = df.select(*[F.col(name).cast("double").alias(name) for name in features])

    def facts(a: str, b: str):
        x, y = F.when(F.col(b).isNotNull(), F.col(a)), F.when(F.col(a).isNotNull(), F.col(b))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.struct(
            F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.count(x).alias("pairs"), F.when(varies, F.corr(x, y)).alias("correlation")
        )

    found = rows.agg(*[facts(a, b).alias(f"_{i}") for i, (a, b) in enumerate(pairs)])
    return found.select(F.inline(F.array(*[F.col(f"_{i}") for i in range(len(pairs))])))


def drift(df: DataFrame, features: list[str], year: str = "claim_year") -> DataFrame:
    """How far each feature moved from one year to the next: feature, year, psi, null_share.

    psi is the population stability index over bins that cut the earlier year's
    values into tenths, with NULLs in a bin of their own; 0 means no change, and
    above 0.25 models are commonly retrained. A year counts if it and the year
    before both have values. Values are compared to six decimals.

    Equal values are counted first. Edges and totals are then a row per feature
    and year, which every task gets; no year's values are held together.
    """
    keys = ["feature", year]
    rows = df.select(year, *[F.round(F.col(name).cast("double"), 6).alias(name) for name in features])
    placed = checkpoint(rows_before(rows.unpivot(year, features, "feature", "value"), keys, "value"))
    missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_rows"))), F.lit(0))
    years = checkpoint(placed.groupBy(*keys).agg(F.sum("_rows").alias("rows"), missing.alias("nulls")).where("rows > nulls"))

    # NULLs sort first, so the i-th edge is that many rows further on.
    at_edge = F.exists(
        F.sequence(F.lit(1), F.lit(DRIFT_BINS - 1)),
        lambda i: (F.ceil(i * (F.col("rows") - F.col("nulls")) / DRIFT_BINS) + F.col("nulls")).between(F.col("_before") + 1, F.col("_before") + F.col("_rows")),
    )
    edges = placed.join(F.broadcast(years), keys).where(F.col("value").isNotNull() & at_edge).groupBy(*keys).agg(F.collect_list("value").alias("edges"))
    later = years.select("feature", (F.col(year) - 1).alias(year), F.col("rows").alias("later_rows"), F.col("nulls").alias("later_nulls"))
    pairs = checkpoint(years.join(edges, keys).join(later, keys))

    # Each value counts in its own year and against the edges of the year before.
    none = F.lit(0).cast("bigint")
    roles = F.array(
        F.struct(F.col(year), F.col("_rows").alias("p"), none.alias("q")),
        F.struct((F.col(year) - 1).alias(year), none.alias("p"), F.col("_rows").alias("q")),
    )
    value = F.col("value")
    number = F.when(value.isNull(), -1).otherwise(F.size(F.filter("edges", lambda edge: edge < value)))
    bins = placed.select("feature", "value", F.inline(roles)).join(F.broadcast(pairs), keys).groupBy(*keys, "rows", "later_rows", "later_nulls", number.alias("bin"))
    p, q = (F.greatest(F.sum(name) / F.col(total), F.lit(LEAST_SHARE)) for name, total in (("p", "rows"), ("q", "later_rows")))
    shares = bins.agg(p.alias("p"), q.alias("q"))
    return shares.groupBy("feature", (F.col(year) + 1).alias(year)).agg(
        F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi"), F.max(F.col("later_nulls") / F.col("later_rows")).alias("null_share")
    )
