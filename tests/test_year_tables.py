"""Years of the raw tables are published together, and pulled years reach the marts."""

from __future__ import annotations

import json
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from claimspark.config import PART_A_RAW_COLUMNS
from claimspark.plans.features import mart_ml_features
from claimspark.plans.ingest import source_tag
from claimspark.plans.loads import DataTestError, claims_daily_refresh, landed_year_backfill, raw_tables
from claimspark.plans.reference_sql import reference_sql
from claimspark.plans.run_dates import daily_pull_mart, judged_runs, run_date_backfill
from claimspark.session import read_table, table_path
from claimspark.sources.year_tables import YearBuild, YearTables
from matching import diff_rows
from tables import PART_B_SCHEMA, part_b_row, success_runs, write_folder

AS_OF = datetime(2024, 6, 1, 12)

PAGES_SCHEMA = "page_id bigint, fetch_id bigint, dataset string, year int, page_offset bigint, page_size int, attempt int, http_status int, retry_after string, requested_at timestamp, body string, run_date date"


def pulled(fetch, dataset, year, records, requested=AS_OF, run_date=None, status=200):
    """The only page of a made-up pull."""
    return (fetch, fetch, dataset, year, 0, 5000, 1, status, None, requested, json.dumps(records), run_date or date(year, 3, 1))


def part_a(year):
    return dict.fromkeys(PART_A_RAW_COLUMNS, "1")


def part_b(npi, payment):
    columns = [field.split()[0] for field in PART_B_SCHEMA.split(", ")[3:]]
    return {name: value for name, value in zip(columns, part_b_row("", 0, npi, "99213", "5", "4", payment, "12", "20")[3:]) if value is not None}


@pytest.fixture()
def folder(spark, tiny, scratch):
    """Landed years 2020 to 2022 with three providers each, made up for the test."""
    rows = [part_b_row(f"part_b_{year}_run", year, f"100000000{n}", "99213", "5", "4", "10", "12", "20") for year in (2020, 2021, 2022) for n in range(3)]
    root = write_folder(spark, f"{scratch}/tables", tiny, rows, success_runs([2020, 2021, 2022]))
    spark.createDataFrame([], read_table(spark, tiny, "parta_landed").schema).write.parquet(f"{root}/parta_landed.parquet")
    return root


def test_unpublished_rows_change_nothing(spark, scratch):
    tables = YearTables(spark, f"{scratch}/raw")
    rows = spark.createDataFrame([(2020, "a"), (2021, "b"), (2021, "c")], "year int, name string")
    folder, counts = tables.stage("x", rows)
    assert counts == {2020: 1, 2021: 2}
    assert tables.served() == {} and tables.read("x", rows.schema).collect() == []
    tables.publish([YearBuild("x", year, "first", AS_OF, count, folder) for year, count in counts.items()])
    reader = tables.read("x", rows.schema)
    later, _ = tables.stage("x", rows.where("year = 2021").limit(1))
    assert tables.read("x", rows.schema).count() == 3
    tables.publish([YearBuild("x", 2021, "second", AS_OF, 1, later), YearBuild("x", 2020, "first", AS_OF, 0, None)])
    assert [row.year for row in tables.read("x", rows.schema).collect()] == [2021]
    assert reader.count() == 3


def test_years_pulled_live_reach_the_mart(spark, folder):
    pages = spark.createDataFrame([pulled(1, "part_a", 2022, [part_a(2022)]), pulled(2, "part_b", 2022, [part_b("1000000009", "33.10")])], PAGES_SCHEMA).drop("run_date")
    mart = claims_daily_refresh(spark, folder, pages=pages).where("claim_year = 2022").collect()
    assert [(row.provider_npi, row.avg_payment) for row in mart] == [("1000000009", 33.1)]
    assert landed_year_backfill(spark, folder).where("year = 2022").count() == 1
    again = claims_daily_refresh(spark, folder, pages=pages)
    assert again.groupBy("claim_year").count().orderBy("claim_year").collect() == [(2020, 3), (2021, 3), (2022, 1)]
    # A later complete extract takes the year back.
    log = read_table(spark, folder, "extract_batches").withColumn("logged_at", F.col("logged_at") + F.expr("INTERVAL 1 DAY"))
    log.write.parquet(f"{folder}/later.parquet")
    from claimspark.plans.loads import load_extracts

    tables, landed = raw_tables(spark, folder), {"part_b": read_table(spark, folder, "partb_landed")}
    load_extracts(tables, landed, spark.read.parquet(f"{folder}/later.parquet"))
    assert tables.read("part_b", landed["part_b"].schema).where("year = 2022").count() == 3


def test_a_failed_data_test_ends_the_run(spark, folder):
    pages = spark.createDataFrame([pulled(1, "part_a", 2022, [part_a(2022)])], PAGES_SCHEMA).drop("run_date")
    with pytest.raises(DataTestError, match="check_row_count"):
        claims_daily_refresh(spark, folder, pages=pages, must_pass=("check_unique", "check_row_count"))
    with pytest.raises(Exception, match="(?i)path.*not.*exist"):
        spark.read.parquet(table_path(spark, f"daily/freshness/{source_tag(folder)}"))


def test_live_backfill_reaches_all_jobs(spark, folder):
    pages = spark.createDataFrame([pulled(5, "part_b", 2021, [part_b("1000000009", "33.10")] * 2)], PAGES_SCHEMA).drop("run_date")
    rows = {(row.dataset, row.claim_year): tuple(row)[2:] for row in run_date_backfill(spark, folder, (date(2021, 3, 1),), pages).collect()}
    assert rows == {("part_a", 2021): ("no_records", 0, 0), ("part_b", 2021): ("landed", 3, 2)}
    assert landed_year_backfill(spark, folder).groupBy("year").count().orderBy("year").collect() == [(2020, 3), (2021, 2), (2022, 3)]


def test_only_passing_daily_runs_are_published(spark, folder):
    good = [part_b(f"100000000{n}", "20.50") for n in range(4)]
    lacking = [{"rndrng_npi": "1", "tot_srvcs": "1"}] * 9
    pages = [
        pulled(1, "part_a", 2020, [part_a(2020)]), pulled(2, "part_b", 2020, good),
        pulled(3, "part_a", 2021, [part_a(2021)]), pulled(4, "part_b", 2021, lacking),
        pulled(5, "part_a", 2022, [part_a(2022)]), pulled(6, "part_b", 2022, good[:2]),
        # Too few against the four rows of the run before.
        pulled(7, "part_a", 2020, [part_a(2020)], run_date=date(2020, 9, 1)), pulled(8, "part_b", 2020, good[:3], run_date=date(2020, 9, 1)),
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(f"{folder}/daily_pulls.parquet")
    mart = daily_pull_mart(spark, folder)
    assert {(row.claim_year, row.provider_npi, row.avg_payment) for row in mart.where("claim_year = 2020").collect()} == {(2020, f"100000000{n}", 20.5) for n in range(4)}
    assert mart.where("claim_year > 2020 AND avg_payment = 10").count() == 6
    log = spark.read.parquet(table_path(spark, f"daily_runs/{source_tag(folder)}"))
    assert {(str(row.run_date), row.failed_test) for row in log.collect()} == {
        ("2020-03-01", None), ("2020-09-01", "part_b: too_few_records"), ("2021-03-01", "part_b: missing_columns"), ("2022-03-01", "part_b: too_few_records"),
    }
    # The replay touches neither the raw tables nor, when repeated, the stored mart.
    assert landed_year_backfill(spark, folder).count() == 9
    assert daily_pull_mart(spark, folder).inputFiles() == mart.inputFiles()


def test_mart_without_published_runs_equals_the_landed_one(spark, folder):
    spark.createDataFrame([pulled(1, "part_b", 2022, [], status=502)], PAGES_SCHEMA).write.parquet(f"{folder}/daily_pulls.parquet")
    same, message = diff_rows([tuple(row) for row in daily_pull_mart(spark, folder).collect()], [tuple(row) for row in mart_ml_features(spark, folder).collect()])
    assert same, message
    assert judged_runs(spark.createDataFrame([], "run_date date"), {}) == []


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_daily_mart_matches_reference_sql(spark, request, dataset):
    """The reference finds the raw rows first; its feature mart then reads them as one complete run a year."""
    root = request.getfixturevalue(dataset)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in ("partb_landed", "parta_landed", "csv_drops", "extract_batches", "column_contract", "daily_pulls"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    con.sql("CREATE VIEW api_pages AS SELECT * EXCLUDE run_date FROM daily_pulls")
    con.sql(f"CREATE TABLE raw_b AS {reference_sql('daily_part_b')}")
    con.sql("CREATE OR REPLACE VIEW partb_landed AS SELECT 'run ' || year AS batch_id, * FROM raw_b")
    con.sql("CREATE OR REPLACE VIEW extract_batches AS SELECT DISTINCT batch_id, 'part_b' AS dataset, year AS claim_year, 'success' AS status, DATE '2025-01-01' AS run_date, 'manual' AS trigger, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS logged_at FROM partb_landed")
    expected = con.sql(reference_sql("mart_ml_features"))
    mart = daily_pull_mart(spark, root)
    assert mart.columns == expected.columns
    same, message = diff_rows([tuple(row) for row in mart.collect()], expected.fetchall())
    assert same, message
    log = spark.read.parquet(table_path(spark, f"daily_runs/{source_tag(root)}"))
    assert {row.published for row in log.collect()} == ({True, False} if dataset == "small" else {False})
