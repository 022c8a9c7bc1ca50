"""Streaming ingest loads every row exactly once across a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimspark.plans.staging import current_part_b
from claimspark.session import read_table
from claimspark.streaming import epochs
from claimspark.streaming.epochs import EpochTable
from claimspark.streaming.landed import batch_validation_counts, ingest_stream, landed_stream, landed_stream_ingest
from claimspark.operators.staging import contract_mapping
from matching import diff_rows
from tables import BATCH_SCHEMA, PART_B_SCHEMA, part_b_row, success_runs, write_folder

REQUIRED = ["rndrng_npi", "rndrng_prvdr_type", "rndrng_prvdr_state_abrvtn", "hcpcs_cd", "tot_srvcs", "avg_mdcr_pymt_amt"]


def test_restart_loads_each_row_once(spark, tiny, scratch):
    landed = read_table(spark, tiny, "partb_landed")
    batches = read_table(spark, tiny, "extract_batches")
    folder = f"{scratch}/landing"
    years = sorted(r[0] for r in landed.select("year").distinct().collect())
    half = years[: len(years) // 2]
    landed.where(F.col("year").isin(half)).repartition(3).write.parquet(f"{folder}/first")
    table, state = f"{scratch}/raw", f"{scratch}/state"

    def run():
        return ingest_stream(spark, landed_stream(spark, folder, recursive=True), batches, REQUIRED, table, state)

    run()
    landed.where(~F.col("year").isin(half)).repartition(3).write.parquet(f"{folder}/second")
    run()
    final = run()
    ok, msg = diff_rows([tuple(r) for r in final.collect()], [tuple(r) for r in current_part_b(spark, tiny).collect()])
    assert ok, msg


def test_running_counts_match_batch_counts(spark, tiny, scratch):
    mapping = contract_mapping(read_table(spark, tiny, "column_contract"), "part_b")
    landed = read_table(spark, tiny, "partb_landed")
    static = {r["batch_id"]: r for r in batch_validation_counts(landed, mapping).collect()}
    assert sum(r["rows_total"] for r in static.values()) == landed.count()
    assert all(r["rows_dropped"] <= r["rows_total"] for r in static.values())


def test_rows_may_arrive_before_their_run_is_complete(spark, scratch):
    rows = [part_b_row(f"part_b_{year}_run", year, "1000000004", "99213", "5", "4", "10", "12", "20") for year in (2020, 2021)]
    spark.createDataFrame(rows, PART_B_SCHEMA).write.parquet(f"{scratch}/landed")
    log = success_runs([2020, 2021])

    def years(log):
        stream, batches = landed_stream(spark, f"{scratch}/landed"), spark.createDataFrame(log, BATCH_SCHEMA)
        return sorted(r["year"] for r in ingest_stream(spark, stream, batches, REQUIRED, f"{scratch}/raw", f"{scratch}/state").collect())

    assert years(log[:3]) == [2020]
    assert years(log) == [2020, 2021]


def test_landed_table_may_be_a_folder_of_parts(spark, tiny, scratch):
    rows = [part_b_row("part_b_2020_run", 2020, str(n), "99213", "5", "4", "10", "12", "20") for n in range(20)]
    folder = write_folder(spark, f"{scratch}/tables", tiny, rows, success_runs([2020]))
    assert landed_stream_ingest(spark, folder).count() == 20


def test_many_small_files_share_few_batches(spark, scratch):
    rows = [part_b_row("part_b_2020_run", 2020, str(n), "99213", "5", "4", "10", "12", "20") for n in range(300)]
    spark.createDataFrame(rows, PART_B_SCHEMA).repartition(300).write.parquet(f"{scratch}/landed")
    batches = spark.createDataFrame(success_runs([2020]), BATCH_SCHEMA)
    assert ingest_stream(spark, landed_stream(spark, f"{scratch}/landed"), batches, REQUIRED, f"{scratch}/raw", f"{scratch}/state").count() == 300
    assert len(EpochTable(spark, f"{scratch}/raw", ("year", "batch_id")).folders()) == 1


def test_merged_epochs_hold_every_row_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(epochs, "FAN", 3)
    table = EpochTable(spark, f"{scratch}/table", ("year",))
    rows = lambda epoch: spark.createDataFrame([(2020 + epoch % 2, epoch)], "year int, epoch int")
    schema = rows(0).schema
    for epoch in range(8):
        table.add(rows(epoch), epoch)
    reader = table.read(schema)
    assert [(first, last) for first, last, _ in table.folders()] == [(0, 2), (3, 5), (6, 6), (7, 7)]
    # A batch that runs again after it was merged, and one that runs again before.
    table.add(rows(4), 4)
    table.add(rows(7), 7)
    # A merge that stops before it is listed changes nothing; the next one does its work.
    table._rows(table.folders(), schema).write.parquet(f"{scratch}/table/rows/build=stopped")
    table.add(rows(8), 8)
    assert [(first, last) for first, last, _ in table.folders()] == [(0, 8)]
    for read in (reader, table.read(schema)):
        assert sorted(row.epoch for row in read.collect())[:8] == list(range(8))
    assert table.read(schema).count() == 9
