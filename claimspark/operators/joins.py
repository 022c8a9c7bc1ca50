"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides stay shuffled.

    Call it on a stored or checkpointed frame so the count reads metadata and the
    join does not recompute the side.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# A key holding more than this share of the rows is joined apart from the rest.
HOT_KEY_SHARE = 0.01


def skew_split_join(big: DataFrame, dim: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """Join a large frame to a one-row-per-key dimension without sending a hot key to one task.

    Keys holding more than ``HOT_KEY_SHARE`` of ``big``'s rows (so at most
    1 / HOT_KEY_SHARE keys) are found with a map-side-combined count; their rows
    join a broadcast copy of those few dimension rows in place, and every other
    row takes the ordinary shuffled join. The result equals ``big.join(dim, ...)``.
    """
    from claimspark.session import checkpoint

    counts = big.groupBy(left_key).agg(F.count(F.lit(1)).alias("_rows"))
    total = big.count()
    hot = checkpoint(counts.where(F.col("_rows") > F.lit(max(1, int(total * HOT_KEY_SHARE)))).select(F.col(left_key).alias("_hot")))
    if hot.limit(1).count() == 0:
        return big.join(dim, big[left_key] == dim[right_key], how)
    hot_b = F.broadcast(hot)
    big_hot = big.join(hot_b, big[left_key] == hot_b["_hot"], "left_semi")
    big_cold = big.join(hot_b, big[left_key] == hot_b["_hot"], "left_anti")
    dim_hot = F.broadcast(dim.join(hot_b, dim[right_key] == hot_b["_hot"], "left_semi"))
    cold = big_cold.join(dim, big_cold[left_key] == dim[right_key], how)
    warm = big_hot.join(dim_hot, big_hot[left_key] == dim_hot[right_key], how)
    return cold.unionByName(warm)
