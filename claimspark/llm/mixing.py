"""Mix the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected to be taken equally often. The expected
copies are summed up along the source, from the shortest document to the
longest, starting at one random offset, and a document is emitted once for each
whole number that the sum passes. Neighbours in that order have equal sizes, so
the words taken differ from the target by about one long document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.llm.frames import broadcast_if_small, checkpoint, documents, row_key, word_count

# Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)

# Words to take, as a share of all words.
TOTAL_SHARE = 1.5

# Most copies of one document on average over its source.
MAX_COPIES = 2

SEED = 17


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    ``sizes`` has one row per source. Sources, in code point order with NULL
    last, share ``total_share`` of all words by weight. No target exceeds
    ``max_copies`` times the source's words; what is left over goes to the other
    sources by weight. With the sources in order of limit over weight, the
    common level of words per unit of weight is the greatest that any of them
    would set if all before it were at their limits.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.select("source", "source_size", (F.col("source_size") * float(max_copies)).alias("most"), weight.alias("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * float(total_share) - before) / weight_left)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixture(sized: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How often each document is taken: (doc_id, source, size, source_size, target, copies).

    ``sized`` has doc_id, source and size in words (not NULL). Only these short
    rows are sorted, by range, so a source that holds most rows is spread over
    as many tasks as its rows need. A source without words gives nothing.
    """
    order = ["source", "size", "doc_id"]
    placed = checkpoint(
        sized.select("doc_id", "source", "size").repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    )
    # The upper bits of a place number the sorted partition, the lower ones the row in it.
    part = F.shiftright("place", 33)
    runs = placed.groupBy("source", part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("start"), F.sum("size").alias("words"))
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share, max_copies)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    runs = checkpoint(
        runs.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(F.col("r.source").alias("run_source"), F.col("part").alias("run_part"), "start", "before", "source_size", "target")
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("offset", F.pmod(F.xxhash64("run_source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20))
    )
    position = F.col("before") + F.col("place") - F.col("start")
    passed = F.floor(F.col("offset") + (position + 1) * F.col("rate")) - F.floor(F.col("offset") + position * F.col("rate"))
    return placed.join(broadcast_if_small(runs), (part == F.col("run_part")) & F.col("source").eqNullSafe(F.col("run_source"))).select(
        "doc_id", "source", "size", "source_size", "target", F.least(passed, F.ceil("rate")).cast("int").alias("copies")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mixture takes it.

    Keeps all columns, whatever their names. Rows that share a doc_id are
    documents of their own; rows without a doc_id or source count as any other.
    """
    taken = mixture(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), **options)
    lists = taken.groupBy(row_key().alias("key")).agg(F.sort_array(F.collect_list(F.struct("source", "size", "copies"))).alias("taken"))
    rows = docs.select(row_key().alias("key"), "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    number = F.row_number().over(Window.partitionBy("key").orderBy("source", "size"))
    return (
        rows.join(lists, "key")
        .withColumn("copies", F.element_at("taken", number)["copies"])
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to their targets."""
    docs = documents(spark, tables_dir)
    taken = mixture(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
