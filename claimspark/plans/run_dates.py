"""Extract and load for chosen run dates, and the feature mart built from daily runs.

A run date pulls the claim year that its first four digits name, for both
datasets. What passes its tests replaces that year in the raw tables, and every
other year keeps its rows.

Live pulls are published in the raw tables that all jobs read. Recorded ones are
replayed in tables of their own, which start with the same builds, so that a
replay never changes what other jobs see.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark.operators import features
from claimspark.operators.joins import broadcast_if_small
from claimspark.operators.staging import stage_part_b
from claimspark.plans.ingest import Pulls, source_tag
from claimspark.plans.loads import landed_tables, load_extracts, raw_tables
from claimspark.plans.pulls import RAW_COLUMNS, pull_outcomes, pulled_builds
from claimspark.plans.quality import check_freshness
from claimspark.plans.staging import part_b_mapping
from claimspark.session import checkpoint, read_table, store, table_path
from claimspark.sources.landing import append_new
from claimspark.sources.year_tables import YearBuild, YearTables

RUN_DATES = (date(2022, 3, 1), date(2023, 3, 1), date(2023, 9, 1), date(2024, 3, 1), date(2025, 3, 1))

# A daily run must pull at least this percentage of the rows that its year holds.
MIN_PULLED_PERCENT = 80

MART = "mart_ml_features"


def loaded_tables(spark: SparkSession, root: str) -> YearTables:
    """The raw tables with every newest extract loaded."""
    tables = raw_tables(spark, root)
    load_extracts(tables, landed_tables(spark, root), read_table(spark, root, "extract_batches"))
    return tables


def replay(spark: SparkSession, root: str, name: str, pulls: Pulls, accepted: DataFrame) -> YearTables:
    """Tables that hold the accepted pulls, and what the raw tables hold for all other years."""
    tables, landed = YearTables(spark, table_path(spark, f"{name}/{source_tag(root)}")), landed_tables(spark, root)
    builds = raw_tables(spark, root).served()
    builds |= {(build.dataset, build.year): build for build in pulled_builds(tables, pulls, accepted, landed)}
    tables.publish(list(builds.values()))
    return tables


def save_snapshots(spark: SparkSession, root: str, pulls: Pulls) -> None:
    """Keep the column list of every pull that has its required columns."""
    append_new(pulls.snapshots(), table_path(spark, f"schema_snapshots/{source_tag(root)}"), ["snapshot_id"])


def run_date_backfill(spark: SparkSession, root: str, run_dates: tuple[date, ...] = RUN_DATES, pages: DataFrame | None = None) -> DataFrame:
    """Pull, validate and land the claim years of the run dates; one outcome per dataset and year.

    ``pages`` are the answers of live pulls (``ingest.live_pages``); without them the
    recorded ones are replayed. ``rows_before`` counts what the raw tables hold for
    the year. Running the same dates again leaves the tables unchanged.
    """
    years = sorted({day.year for day in run_dates})
    asked = spark.createDataFrame([(dataset, year) for dataset in RAW_COLUMNS for year in years], "dataset string, claim_year int")
    recorded = pages is None
    pages = read_table(spark, root, "api_pages") if recorded else pages
    pulls = Pulls(spark, root, pages.where(F.col("year").isin(years)), max_pages=None)
    found = pull_outcomes(pulls)
    save_snapshots(spark, root, pulls)

    tables, accepted = loaded_tables(spark, root), found.where("outcome = 'landed'")
    before = tables.served()
    if recorded:
        replay(spark, root, "raw_replayed", pulls, accepted)
    else:
        tables.publish(pulled_builds(tables, pulls, accepted, landed_tables(spark, root)))
    held = spark.createDataFrame([(build.dataset, build.year, build.rows) for build in before.values()], "dataset string, claim_year int, rows_before bigint")
    joined = asked.join(found, ["dataset", "claim_year"], "left").join(held, ["dataset", "claim_year"], "left")
    rows_before = F.coalesce("rows_before", F.lit(0)).cast("bigint")
    return joined.select(
        "dataset",
        "claim_year",
        F.coalesce("outcome", F.lit("no_records")).alias("outcome"),
        rows_before.alias("rows_before"),
        F.when(F.col("outcome") == "landed", F.col("pulled")).otherwise(rows_before).cast("bigint").alias("rows_after"),
    )


def judged_runs(found: DataFrame, served: dict[tuple[str, int], YearBuild]) -> list[tuple[date, int, str | None]]:
    """(run_date, claim_year, failed test) of each daily run, in date order.

    A run passes if both datasets were pulled in full with their required columns
    and enough records. What it publishes is what the next run of its year is
    measured by.
    """
    rows = {key: build.rows for key, build in served.items()}
    pulled: dict[date, dict] = {}
    for row in found.collect():
        pulled.setdefault(row.run_date, {})[row.dataset] = row
    judged = []
    for day in sorted(pulled):
        failed = None
        for dataset in RAW_COLUMNS:
            row = pulled[day].get(dataset)
            outcome = row.outcome if row else "no_records"
            if outcome == "landed" and 100 * row.pulled < MIN_PULLED_PERCENT * rows.get((dataset, day.year), 0):
                outcome = "too_few_records"
            failed = failed or (f"{dataset}: {outcome}" if outcome != "landed" else None)
        if not failed:
            rows |= {(dataset, day.year): pulled[day][dataset].pulled for dataset in RAW_COLUMNS}
        judged.append((day, day.year, failed))
    return judged


def daily_pull_mart(spark: SparkSession, root: str, pages: DataFrame | None = None) -> DataFrame:
    """Take the daily runs through to the feature mart, publishing only runs that pass their tests.

    ``pages`` are the answers of live pulls with the ``run_date`` each stands for;
    without them the recorded daily pulls are replayed. The outcome of every run is
    kept, with the test it failed. If no year changes, the stored mart stays as it is.
    """
    recorded, tag = pages is None, source_tag(root)
    pages = read_table(spark, root, "daily_pulls") if recorded else pages
    pulls = Pulls(spark, root, pages.drop("run_date"), max_pages=None)
    found = pull_outcomes(pulls, pages.select("fetch_id", "run_date").distinct())
    save_snapshots(spark, root, pulls)

    tables = loaded_tables(spark, root)
    judged = judged_runs(found, tables.served())
    log = spark.createDataFrame(judged, "run_date date, claim_year int, failed_test string")
    store(log.withColumn("published", F.col("failed_test").isNull()), f"daily_runs/{tag}")
    last = [(year, day) for year, day in {year: day for day, year, failed in judged if not failed}.items()]
    accepted = found.join(F.broadcast(spark.createDataFrame(last, "claim_year int, run_date date")), ["claim_year", "run_date"])
    if recorded:
        tables = replay(spark, root, "raw_daily", pulls, accepted)
    else:
        tables.publish(pulled_builds(tables, pulls, accepted, landed_tables(spark, root)))
    return published_mart(spark, root, tables)


def published_mart(spark: SparkSession, root: str, tables: YearTables) -> DataFrame:
    """The feature mart of the tables' Part B rows, rebuilt only if other builds serve them than before."""
    served, schema = tables.served(), StructType.fromDDL(features.MART_SCHEMA)
    raw = sorted((build.year, build.batch_id) for build in served.values() if build.dataset == "part_b" and build.folder)
    marts = [build for build in served.values() if build.dataset == MART and build.folder]
    source = hashlib.sha256(repr(raw).encode()).hexdigest()
    if raw and (not marts or any(build.batch_id != source for build in marts)):
        rows = tables.read("part_b", read_table(spark, root, "partb_landed").schema)
        stats = store(features.provider_statistics(stage_part_b(rows, part_b_mapping(spark, root))), f"provider_stats_daily/{source_tag(root)}", partition_by=["claim_year"])
        mart = features.feature_mart(stats, broadcast_if_small(checkpoint(features.specialty_benchmarks(stats))))
        folder, counts = tables.stage(MART, mart, "claim_year")
        gone = [build._replace(rows=0, folder=None) for build in marts if build.year not in counts]
        as_of = max(build.as_of for build in served.values())
        tables.publish([*gone, *(YearBuild(MART, year, source, as_of, rows, folder) for year, rows in counts.items())])
        store(check_freshness(spark, root), f"daily_freshness/{source_tag(root)}")
    return tables.read(MART, schema, "claim_year")
