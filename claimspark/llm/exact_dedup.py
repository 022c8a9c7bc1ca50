"""Groups of equal documents.

Texts are grouped by a 128-bit hash of their contents. Within a group every text
is then compared byte by byte with that of the row that stays, so texts that
only share a hash end up apart. Only the texts of groups with several members
are moved for that, and large groups are compared in parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.frames import checkpoint, documents, row_key
from claimspark.llm.words import slices

# Texts of one group that are compared by one task.
PART_ROWS = 500


def normalized(texts: pa.Array) -> pa.Array:
    """Texts as they are compared: A-Z in lower case, NULL as empty."""
    return pc.fill_null(pc.ascii_lower(texts), "")


def grouped(hashed: DataFrame, key: list[str]) -> DataFrame:
    """Add group_size and keep_id, the largest doc_id, to each row of (doc_id, ...)."""
    groups = hashed.groupBy(*key).agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    return hashed.join(groups, key)


def duplicate_groups(docs: DataFrame, content_hash: Callable[[bytes], bytes] = xxhash.xxh3_128_digest) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row.

    Of equal texts the row with the largest doc_id stays; rows that repeat it
    stay too. Rows without a doc_id stay only if their whole group has none; they
    are grouped by hash alone.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.encode("utf-8", "surrogatepass") for text in normalized(batch.column("text")).to_pylist()]
            columns = [pa.array(map(content_hash, texts), pa.binary()), pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "content", "sha256"])

    hashed = checkpoint(docs.select("doc_id", "text").mapInArrow(hashes, "doc_id long, content binary, sha256 binary"))
    found = grouped(hashed, ["content"])
    if not different_texts(docs, found).isEmpty():
        found = grouped(hashed, ["content", "sha256"])
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def different_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Members whose text differs from that of the row their group keeps."""

    def lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", normalized(batch.column("text")))

    several = found.where("group_size > 1 AND doc_id IS NOT NULL")
    parts = F.ceil(F.col("group_size") / PART_ROWS).cast("int")
    members = several.select(row_key().alias("key"), "doc_id", "keep_id", "content", parts.alias("parts")).distinct()
    texts = docs.select(row_key().alias("key"), "text").join(members, "key")
    texts = checkpoint(texts.mapInArrow(lowered, texts.schema))
    compared = texts.select("content", "doc_id", "text", F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part"))
    kept = texts.where("doc_id = keep_id").select("content", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return compared.join(kept, ["content", "part"]).where("text != kept_text").select("doc_id")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    return duplicate_groups(documents(spark, tables_dir))
