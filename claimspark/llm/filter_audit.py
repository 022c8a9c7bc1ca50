"""What each quality filter removes, alone and after others, in every order.

A document that fails some of the filters is removed by the first of these in
the order. So only the set of filters it fails matters, and documents are counted
by part and set first. Each of these cells is then followed through all orders at
once, and the cells of a part are added up element by element.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.frames import checkpoint, documents, read_table, row_key
from claimspark.llm.grams import HashedWords
from claimspark.llm.words import slices

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"

# Filters that a text fails by itself, and the one for repeats of earlier texts.
TEXT_FILTERS = ("short", "repetitive", "capitals", "symbols")
FILTERS = (*TEXT_FILTERS, "copy")

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_text_filters(texts: pa.Array) -> np.ndarray:
    """Bit i is set if a text fails TEXT_FILTERS[i] (NULL: as an empty text)."""
    words = HashedWords(texts, lower=False)
    order = np.lexsort((words.hashes, words.owner))
    hashes, owner = words.hashes[order], words.owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    distinct = np.bincount(owner[new], minlength=len(texts))
    marks = np.zeros(256, np.int64)
    marks[:128], marks[192:] = 1, 1  # the first byte of each code point
    capitals, symbols = np.zeros(256, np.int64), np.zeros(256, np.int64)
    capitals[ord("A") : ord("Z") + 1], symbols[list(SYMBOLS)] = 1, 1
    points, upper, special = (words.bytes_in(table) for table in (marks, capitals, symbols))
    failed = words.sizes < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words.sizes, 100 * upper > MAX_CAPITALS_PERCENT * points, special > 0
    return sum(bits.astype(np.int32) << at for at, bits in enumerate(failed))


def failed_filters(docs: DataFrame) -> DataFrame:
    """(key, part, failed) of every row: bit i of ``failed`` is set if it fails FILTERS[i].

    A text is a copy if a row with a smaller doc_id holds it too; rows without a
    doc_id are none. ``part`` is the language, empty if unknown.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            digests = [hashlib.sha256((text.as_py() or "").encode("utf-8", "surrogatepass")).digest() for text in texts]
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(failed_text_filters(texts)), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    rows = checkpoint(rows.mapInArrow(judged, "doc_id long, part string, failed int, digest binary"))
    # Joined by text and id, so that the copies of one text go to many tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    marked = rows.join(first, ["digest", "doc_id"], "left")
    return marked.select(row_key().alias("key"), "part", (F.col("failed") + F.when(copy, 1 << len(TEXT_FILTERS)).otherwise(0)).alias("failed"))


def interactions(cells: DataFrame, names: str) -> DataFrame:
    """Effect of each filter at each step of every order, per part.

    ``cells`` (part, failed, documents, good, toxic) counts the documents that
    fail the same filters, and ``names`` has a letter for each filter, by bit.
    Returns (part, filter_order, step, *COUNTS, shapley); a filter's ``shapley``
    is what it removes in all orders together.
    """
    orders = ["".join(order) for order in itertools.permutations(names)]
    bits = F.array(*[F.array(*[F.lit(1 << names.index(name)) for name in order]) for order in orders])
    removed = "failed & bit != 0 AND failed & state.applied = 0"
    effect = f"""array(
        IF(failed & (state.applied | bit) = 0, documents, 0),
        IF({removed}, documents, 0),
        IF(failed & bit != 0 AND failed & state.applied != 0, documents, 0),
        IF(failed = bit, documents, 0),
        IF({removed}, good, 0),
        IF({removed}, toxic, 0))"""
    # Each order is folded from its first filter to its last; ``applied`` has the bits of those before.
    followed = f"""flatten(transform(orders, filters -> aggregate(
        filters,
        named_struct('applied', 0, 'steps', CAST(array() AS array<array<bigint>>)),
        (state, bit) -> named_struct('applied', state.applied | bit, 'steps', array_append(state.steps, {effect})),
        state -> state.steps)))"""
    effects = cells.withColumn("orders", bits).select("part", F.expr(followed).alias("effects"))
    # A part has one cell per set of filters, so its list is short.
    added = "zip_with(one, other, (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    merged = effects.groupBy("part").agg(F.collect_list("effects").alias("cells"))
    merged = merged.select("part", F.expr(f"aggregate(slice(cells, 2, size(cells)), cells[0], (one, other) -> {added})").alias("effects"))
    rows = merged.select("part", F.posexplode("effects").alias("at", "effect")).select(
        "part",
        F.array(*map(F.lit, orders))[F.expr(f"CAST(at div {len(names)} AS int)")].alias("filter_order"),
        (F.col("at") % len(names) + 1).alias("step"),
        *[F.col("effect")[i].alias(name) for i, name in enumerate(COUNTS)],
    )
    letter = F.expr("substr(filter_order, step, 1)")
    in_all = rows.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return rows.withColumn("letter", letter).join(in_all, ["part", "letter"]).drop("letter")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of five filters over all documents, per language, with the good and toxic ones they remove."""
    labels = read_table(spark, tables_dir, "labels").groupBy(row_key().alias("key")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = failed_filters(documents(spark, tables_dir)).join(labels, "key", "left")
    cells = labelled.groupBy("part", "failed").agg(F.count("*").alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    return interactions(checkpoint(cells), "ABCDE")
