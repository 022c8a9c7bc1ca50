"""Raw-table loads are idempotent, and the incremental mart equals a full rebuild."""

from __future__ import annotations

import json
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from claimspark.plans.features import mart_ml_features
from claimspark.plans.loads import backfill, landed_year_backfill, mart_incremental_refresh, raw_append_load
from claimspark.plans.staging import current_part_b
from claimspark.session import read_table, table_path
from claimspark.plans.ingest import source_tag
from matching import diff_rows
from tables import BATCH_SCHEMA, PART_B_SCHEMA, UTC, part_b_row, success_runs


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_backfill_is_idempotent(spark, tiny):
    first = rows(landed_year_backfill(spark, tiny))
    again = rows(landed_year_backfill(spark, tiny))
    ok, msg = diff_rows(first, again)
    assert ok, msg
    ok, msg = diff_rows(first, rows(current_part_b(spark, tiny)))
    assert ok, msg


def test_raw_append_keeps_every_run_once(spark, tiny):
    raw_append_load(spark, tiny)
    after_rerun = raw_append_load(spark, tiny)
    ok, msg = diff_rows(rows(after_rerun), rows(read_table(spark, tiny, "partb_landed")))
    assert ok, msg


def test_incremental_refresh_matches_full_mart(spark, tiny):
    mart_incremental_refresh(spark, tiny)
    mart_incremental_refresh(spark, tiny)
    stored = spark.read.parquet(table_path(spark, f"mart_ml_features_incremental/{source_tag(tiny)}"))
    full = mart_ml_features(spark, tiny)
    ok, msg = diff_rows(rows(stored.select(*full.columns)), rows(full))
    assert ok, msg


def test_daily_refresh_publishes_mart_quality_and_freshness(spark, tiny):
    from claimspark.plans.loads import claims_daily_refresh

    mart = claims_daily_refresh(spark, tiny)
    ok, msg = diff_rows(rows(mart), rows(mart_ml_features(spark, tiny)))
    assert ok, msg
    tag = source_tag(tiny)
    report = spark.read.parquet(table_path(spark, f"daily/quality_report/{tag}"))
    assert {r["check_name"] for r in report.collect()} >= {"check_row_count", "check_unique", "check_freshness"}
    fresh = spark.read.parquet(table_path(spark, f"daily/freshness/{tag}"))
    assert {r["dataset"] for r in fresh.collect()} == {"part_a", "part_b"}


def test_daily_refresh_lands_live_pulls_of_any_length(spark, tiny, scratch):
    """A made-up pull of one record a page needs more pages than a recorded one may have."""
    from claimspark.plans.loads import claims_daily_refresh

    root = f"{scratch}/tables"
    os.symlink(tiny, root)
    required = read_table(spark, root, "column_contract").where("dataset = 'part_b' AND is_required").collect()
    body = json.dumps([{row["column_name"]: "1" for row in required}])
    made_up = {
        "page_id": F.col("id"), "fetch_id": F.lit(1), "dataset": F.lit("part_b"), "year": F.lit(2022), "page_offset": F.col("id"), "page_size": F.lit(1), "attempt": F.lit(1),
        "http_status": F.lit(200), "retry_after": F.lit(None), "requested_at": F.lit(datetime(2024, 6, 1)), "body": F.when(F.col("id") < 600, body).otherwise("[]"),
    }
    recorded = read_table(spark, root, "api_pages").schema
    pages = spark.range(601).select(*[made_up[field.name].cast(field.dataType).alias(field.name) for field in recorded])
    claims_daily_refresh(spark, root, pages=pages)
    tag = source_tag(root)
    assert spark.read.parquet(table_path(spark, f"quarantine_part_b_pulls/{tag}")).count() == 0
    assert spark.read.parquet(table_path(spark, f"raw_part_b_api/{tag}")).count() == 600


def test_backfill_follows_the_run_log(spark, scratch):
    landed = spark.createDataFrame(
        [part_b_row(f"part_b_{year}_run", year, "1000000004", "99213", "5", "4", "10", "12", "20") for year in (2020, 2021)], PART_B_SCHEMA
    )
    path = f"{scratch}/raw"

    def years(log, **args):
        return sorted(r["year"] for r in backfill(spark, landed, spark.createDataFrame(log, BATCH_SCHEMA), "part_b", path, **args).collect())

    log = success_runs([2020, 2021])
    failed = ("part_b_2020_run", "part_b", 2020, date(2024, 6, 1), "backfill", "failed", datetime(2024, 6, 2, tzinfo=UTC))
    assert years(log[:1]) == []
    assert years(log, run_dates=(date(2024, 7, 1), date(2024, 7, 2))) == []
    assert years(log, run_dates=(date(2024, 6, 1), date(2024, 6, 1))) == [2020, 2021]
    assert years([*log, failed]) == [2021]
    assert years(log) == [2020, 2021]
