"""Incremental loads of landed Part B files with Structured Streaming.

The landing folder is read as a file stream; the checkpoint (in the shared
folder) records which files were processed, so a stopped job resumes where it
left off and never loads a file twice.

* ``landed_stream_ingest`` stores the rows of every run, partitioned by year and
  batch_id, in a table that merges its small micro-batches and holds every row
  exactly once, also if a micro-batch or a merge runs again. The run
  that serves a year is chosen when the table is read, so rows may arrive before
  the run log calls their run complete.
* ``stream_batch_validation`` keeps running per-run quality counts in the
  streaming state store (one small group per run) and publishes the complete
  result after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.config import PART_B_RAW_COLUMNS
from claimspark.operators import runs
from claimspark.operators.contracts import SchemaValidationError, required_columns
from claimspark.operators.staging import contract_mapping, has_bad_value, part_b_drop_condition
from claimspark.plans.ingest import source_tag
from claimspark.session import read_table, table_path
from claimspark.streaming.epochs import EpochTable

# Landed bytes that one micro-batch takes; small files share a batch.
BATCH_BYTES = 64 << 30


def landed_stream(spark: SparkSession, path: str, recursive: bool = False, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed Part B rows at ``path`` (one Parquet file, or a folder of parts, with its
    subfolders when ``recursive``) as a stream of micro-batches of about ``batch_bytes``."""
    lookup = str(recursive).lower()
    schema = spark.read.option("recursiveFileLookup", lookup).parquet(path).schema
    # A stream takes a single file only from a pattern; this one matches just the path itself.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", lookup)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def _require_columns(stream: DataFrame, required: list[str]) -> None:
    have = {c.lower() for c in stream.columns}
    missing = sorted(c for c in required if c.lower() not in have)
    if missing:
        raise SchemaValidationError("part_b", missing)


def ingest_stream(spark: SparkSession, stream: DataFrame, batches: DataFrame, required: list[str], table: str, checkpoint_dir: str) -> DataFrame:
    """Run the stream to completion (available-now trigger) and return the rows of each year's chosen run."""
    _require_columns(stream, required)
    stored = EpochTable(spark, table, ("year", "batch_id"))
    query = stream.writeStream.foreachBatch(stored.add).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    chosen = runs.chosen_runs(batches, "part_b").select("batch_id", F.col("claim_year").alias("year"))
    return stored.read(stream.schema).join(F.broadcast(chosen), ["batch_id", "year"], "left_semi").select(*stream.columns)


def landed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed Part B rows into the raw table, each once, each year at its newest complete run."""
    tag = source_tag(root)
    required = required_columns(read_table(spark, root, "column_contract"), "part_b")
    return ingest_stream(
        spark,
        landed_stream(spark, f"{root.rstrip('/')}/partb_landed.parquet"),
        read_table(spark, root, "extract_batches"),
        required,
        table_path(spark, f"raw_part_b_stream/{tag}"),
        table_path(spark, f"_streams/raw_part_b/{tag}"),
    )


def batch_validation_counts(stream: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Running per-run counts: rows, rows staging would drop, rows with uncastable values."""
    return stream.groupBy("batch_id").agg(
        F.max("year").alias("year"),
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(part_b_drop_condition(mapping)).alias("rows_dropped"),
        F.count_if(has_bad_value(mapping, PART_B_RAW_COLUMNS)).alias("rows_bad_values"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def stream_batch_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per extract run: rows, rows staging would drop and rows with bad values, counted as rows arrive."""
    tag = source_tag(root)
    mapping = contract_mapping(read_table(spark, root, "column_contract"), "part_b")
    counts = batch_validation_counts(landed_stream(spark, f"{root.rstrip('/')}/partb_landed.parquet"), mapping)
    table = table_path(spark, f"stream_batch_validation/{tag}")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", table_path(spark, f"_streams/batch_validation/{tag}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table).select(
        "batch_id",
        "year",
        F.col("rows_total").cast("bigint"),
        F.col("rows_dropped").cast("bigint"),
        F.col("rows_bad_values").cast("bigint"),
        "first_extracted_at",
        "last_extracted_at",
    )
