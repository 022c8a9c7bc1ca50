"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.session import checkpoint, read_table

__all__ = ["WORD", "broadcast_if_small", "checkpoint", "documents", "read_table", "row_key", "word_count"]

# One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Rows up to which a lookup table is sent to every task.
BROADCAST_ROWS = 100_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def word_count(text):
    """Number of words in a text column (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(column="doc_id"):
    """A document id that compares equal for rows without one."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-(2**63)))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a checkpointed table of short rows for broadcast if it has few rows.

    A larger one is left to the planner, which shuffles both sides of the join.
    """
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table
