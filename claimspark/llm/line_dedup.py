"""Remove lines that many documents share, such as menus, notices and licences.

How many documents hold a line is kept in sorted runs of (line hash, documents),
written as tables bucketed and sorted by hash. A new batch of documents is
counted, merged against the runs to leave out lines known to be common already,
and added as a run of its own. When a level has ``FANOUT`` runs they are merged
into one of the next level. Bucketed runs meet without being shuffled again.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.frames import broadcast_if_small, checkpoint, documents, row_key
from claimspark.llm.words import slices
from claimspark.session import table_path

# Documents that must hold a line before it goes.
MIN_DOCS = 10

# Runs of a level that are merged into one of the next.
FANOUT = 3

# Batches in which a stored table is counted.
BATCHES = 4

HASH = ["high", "low"]


def line_keys(text: str) -> list[bytes]:
    """Key of each line: stripped of ASCII white space, A-Z in lower case."""
    return [line.strip() for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n")]


def hashes(keys: Iterable[bytes]) -> np.ndarray:
    """128-bit hashes as rows of two signed numbers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">i8").reshape(-1, 2).astype(np.int64)


def count_lines(docs: DataFrame) -> DataFrame:
    """(high, low, docs): in how many rows each non-blank line occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                found.update(set(line_keys(text or "")))
            found.pop(b"", None)
            pair = hashes(found)
            yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(list(found.values()), pa.int64())], [*HASH, "docs"])

    return docs.select("text").mapInArrow(count, "high long, low long, docs long").groupBy(*HASH).agg(F.sum("docs").alias("docs"))


class LineRuns:
    """Levelled sorted runs that hold the document count of each line."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.written = 0
        self.levels: list[list[str]] = []

    def _write(self, counts: DataFrame) -> str:
        table = f"{self.name}_{self.written}"
        self.written += 1
        writer = counts.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
        writer.option("path", table_path(self.spark, f"{self.name}/{self.written}")).saveAsTable(table)
        return table

    def _merged(self, tables: list[str]) -> DataFrame:
        def both(one: DataFrame, other: DataFrame) -> DataFrame:
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
            return one.join(other.withColumnRenamed("docs", "more"), HASH, "full_outer").select(*HASH, docs.alias("docs"))

        return reduce(both, [self.spark.table(table) for table in tables])

    def runs(self) -> list[str]:
        return [table for level in self.levels for table in level]

    def add(self, batch: DataFrame) -> None:
        """Count the lines of more documents, none of which was added before."""
        counts = count_lines(batch)
        for table in self.runs():
            common = self.spark.table(table).where(F.col("docs") >= self.min_docs)
            counts = counts.join(common, HASH, "left_anti")
        run, level = self._write(counts), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            merged = self.levels[level]
            run, self.levels[level] = self._write(self._merged(merged)), []
            self._forget(merged)
            level += 1

    def common(self) -> DataFrame:
        """(high, low) of the lines found in at least ``min_docs`` documents; ends the runs."""
        tables = self.runs()
        lines = checkpoint(self._merged(tables).where(F.col("docs") >= self.min_docs).select(*HASH))
        self._forget(tables)
        self.levels = []
        return lines

    def _forget(self, tables: list[str]) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")


def without_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """(row, kept, n_lines, n_dropped): each row of ``docs`` and its text without the common lines.

    Each document first gets the hashes of its own common lines, so no task
    needs the whole list.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = [set(line_keys(text or "")) for text in batch.column("text").to_pylist()]
            pair = hashes(key for keys in lines for key in keys)
            owner = pa.array(np.repeat(np.arange(len(lines)), [len(keys) for keys in lines]))
            yield pa.RecordBatch.from_arrays([batch.column("key").take(owner), pa.array(pair[:, 0]), pa.array(pair[:, 1])], ["key", *HASH])

    rows = docs.select(row_key().alias("key"), "text", F.struct("*").alias("row"))
    held = rows.select("key", "text").mapInArrow(keys, "key long, high long, low long").join(broadcast_if_small(common), HASH, "left_semi")
    held = held.groupBy("key").agg(F.collect_set(F.struct(*HASH)).alias("common"))
    marked = rows.join(held, "key", "left").select("row", "text", F.col("common.high").alias("high"), F.col("common.low").alias("low"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, total, dropped = [], [], []
            for text, high, low in zip(*(batch.column(name).to_pylist() for name in ("text", "high", "low"))):
                lines = (text or "").split("\n")
                total.append(len(lines))
                if high:
                    gone = set(zip(high, low))
                    lines = [line for line, pair in zip(lines, hashes(line_keys(text or "")).tolist()) if tuple(pair) not in gone]
                kept.append("\n".join(lines))
                dropped.append(total[-1] - len(lines))
            columns = [batch.column("row"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "n_lines", "n_dropped"])

    schema = f"row {docs.schema.simpleString()}, kept string, n_lines long, n_dropped long"
    return marked.mapInArrow(drop, schema)


def file_batches(spark: SparkSession, table: DataFrame, batches: int = BATCHES) -> list[DataFrame]:
    """A stored table in ``batches`` parts: by its files, so each is read once, or by doc_id if it has fewer files.

    ``table`` must read Parquet files as they are, without filters.
    """
    files = sorted(table.inputFiles())
    if len(files) < batches:
        return [table.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i) for i in range(batches)]
    return [spark.read.schema(table.schema).parquet(*files[i::batches]) for i in range(batches)]


def shared_lines(spark: SparkSession, batches: list[DataFrame], min_docs: int = MIN_DOCS) -> DataFrame:
    """Hashes of the lines found in at least ``min_docs`` rows over all batches.

    Blank lines never count. Repeated rows count as documents of their own.
    """
    runs = LineRuns(spark, min_docs)
    for batch in batches:
        runs.add(batch)
    return runs.common()


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, batches: list[DataFrame] | None = None) -> DataFrame:
    """``docs`` without its shared lines; every row stays, with all its columns.

    A column n_chars is set to the new length. A NULL text becomes empty. Lines
    are counted over ``batches``, parts that together hold the rows of ``docs``;
    without them all rows are one batch.
    """
    result = without_lines(docs, shared_lines(docs.sparkSession, batches or [docs], min_docs))
    row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("kept").cast(docs.schema["n_chars"].dataType))
    return result.select(row.alias("row")).select("row.*")


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    docs = documents(spark, tables_dir)
    common = shared_lines(spark, file_batches(spark, docs))
    result = without_lines(docs.select("doc_id", "text"), common)
    return result.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
