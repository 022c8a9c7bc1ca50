"""Raw inputs keep every record and its exact text."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from claimspark.functions.keys import npi_is_ten_digits
from claimspark.functions.numbers import parse_amount, parse_count
from claimspark.functions.ratios import deviation
from claimspark.plans.ingest import csv_scan
from claimspark.plans.marts import payment_log_histogram
from claimspark.sources.api_pages import fetch_pages, page_records


def test_every_full_csv_line_is_read(spark, small):
    lines = {}
    for row in spark.read.parquet(f"{small}/csv_drops.parquet").collect():
        lines.setdefault(row.file_name, {})[row.line_no] = row.line.removeprefix("﻿").removesuffix("\r")
    expected = 0
    for file in lines.values():
        width = len(next(csv.reader([file.pop(1)])))
        expected += sum(len(next(csv.reader([line]))) == width for line in file.values() if line.strip(" ") and not line.startswith("#"))
    assert csv_scan(spark, small).count() == expected


def test_numbers_end_where_the_text_ends(spark):
    row = spark.range(1).select(parse_count(F.lit("12\n")).alias("count"), parse_amount(F.lit("12\n")).alias("amount"), npi_is_ten_digits(F.lit("1234567890\n")).alias("npi")).first()
    assert (row["count"], row["amount"], row["npi"]) == (None, None, False)


def test_equal_values_have_no_deviation(spark):
    frame = spark.range(0, 9999, 1, 7).select((F.col("id") % 399).alias("g")).where("g % 7 < 5 OR g > 100").withColumn("v", F.lit(0.1) * (F.col("g") + 1) / 3)
    assert {row.sd for row in frame.groupBy("g").agg(deviation(F.col("v")).alias("sd")).collect()} == {0.0}
    assert spark.range(1).agg(deviation(F.col("id").cast("double"))).first()[0] is None


def test_pages_keep_number_text_and_broken_bodies_fail(spark):
    # Responses made up for this test; the second pull's first answer is cut off.
    body = '[{"a": 57.30, "b":1e5, "c": "x \\": 5", "d": null}, {"a":-0.10}]'
    rows = [(1, 1, "part_b", 2020, 0, 3, 1, 200, body), (2, 2, "part_b", 2021, 0, 3, 1, 200, '[{"a": 1}, {"a'), (3, 2, "part_b", 2021, 0, 3, 2, 200, '[{"a": 2}]')]
    schema = "page_id long, fetch_id long, dataset string, year int, page_offset long, page_size int, attempt int, http_status int, body string"
    pages = spark.createDataFrame(rows, schema).withColumn("requested_at", F.current_timestamp())
    chosen = fetch_pages(pages)
    assert {row.page_id: row.records for row in chosen.collect()} == {1: 2, 3: 1}
    records = [row.record for row in page_records(pages, chosen).orderBy("fetch_id", "record_index").collect()]
    assert records == [{"a": "57.30", "b": "1e5", "c": 'x ": 5', "d": None}, {"a": "-0.10"}, {"a": "2"}]


def test_a_one_column_job_reads_few_columns(spark, tiny):
    plan = payment_log_histogram(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "partb_landed" in line)
    assert "avg_mdcr_pymt_amt" in scan and "rndrng_prvdr_last_org_name" not in scan
