"""Pull and CSV ingestion: accepted rows land once, rejects are quarantined, reruns add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimspark.plans.ingest import csv_extract_ingest, part_b_api_ingest, source_tag
from claimspark.session import table_path


def test_pull_ingest_appends_each_pull_once(spark, tiny):
    first = part_b_api_ingest(spark, tiny).count()
    part_b_api_ingest(spark, tiny)
    raw = spark.read.parquet(table_path(spark, f"raw_part_b_api/{source_tag(tiny)}"))
    assert raw.count() == first
    rejected = spark.read.parquet(table_path(spark, f"quarantine_part_b_pulls/{source_tag(tiny)}"))
    reasons = {r["reason"] for r in rejected.collect()}
    assert "no records" in reasons or "incomplete pull" in reasons


def test_csv_ingest_quarantines_bad_files_and_lines(spark, tiny):
    landed = csv_extract_ingest(spark, tiny)
    tag = source_tag(tiny)
    bad_files = spark.read.parquet(table_path(spark, f"quarantine_csv_files/{tag}"))
    bad_lines = spark.read.parquet(table_path(spark, f"quarantine_csv_lines/{tag}"))
    rejected = {r["file_name"] for r in bad_files.collect()}
    assert landed.where(F.col("file_name").isin(list(rejected) or [""])).count() == 0
    assert bad_lines.where(F.col("fields") == F.col("expected")).count() == 0
    landed_rows = landed.count()
    csv_extract_ingest(spark, tiny)
    raw = spark.read.parquet(table_path(spark, f"raw_part_b_csv/{tag}"))
    assert raw.count() == landed_rows
