"""Raw-table loads, run bookkeeping, incremental refresh and the daily run.

A manifest says which build serves each claim year of the raw tables. A year is
replaced by a newer complete extract run or live pull, and all years of a run are
published together. Every load compares what serves a year with what the run log
chooses, so running a load again changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.config import AS_OF, MAX_PAGES, PART_A_RAW_COLUMNS, PART_B_RAW_COLUMNS
from claimspark.operators import features, runs
from claimspark.operators.joins import broadcast_if_small
from claimspark.operators.staging import stage_part_b
from claimspark.plans.ingest import Pulls, ingest_pulls, source_tag
from claimspark.plans.pulls import pull_outcomes, pulled_builds
from claimspark.plans.quality import check_freshness, run_quality_suite, staged_and_counted
from claimspark.plans.staging import part_b_mapping
from claimspark.session import checkpoint, read_table, store, table_path, write_partitioned
from claimspark.sources.landing import append_new, replace_years, table_exists
from claimspark.sources.year_tables import YearBuild, YearTables

# Extract runs that finished after this instant count as new for the incremental refresh.
REFRESH_SINCE = datetime(2025, 1, 1, tzinfo=timezone.utc)


def extract_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Every extract run: status, start, end, completeness and whether its year uses it."""
    return runs.run_status_report(read_table(spark, root, "extract_batches"))


def raw_tables(spark: SparkSession, root: str) -> YearTables:
    """The raw tables of both datasets: what extracts and live pulls have published."""
    return YearTables(spark, table_path(spark, f"raw/{source_tag(root)}"))


def load_extracts(
    tables: YearTables, landed: dict[str, DataFrame], batches: DataFrame, run_dates: tuple[date, date] | None = None
) -> None:
    """Let each claim year of the datasets be served by its newest complete extract run.

    Only years with a newer run than the one they hold are written, and all are
    published together. A year pulled live stays until a later extract. With
    ``run_dates`` (first and last date) only runs of these dates are loaded. A year
    whose run the log no longer calls complete goes back to its newest complete
    one, or has no rows.
    """
    spark = tables.spark
    served = {key: build for key, build in tables.served().items() if key[0] in landed}
    status = runs.run_status(batches)
    chosen = runs.chosen_runs(batches).where(F.col("dataset").isin(*landed))
    if run_dates is not None:
        chosen = chosen.join(status.where(F.col("run_date").between(*run_dates)).select("batch_id"), "batch_id", "left_semi")
    held = [build.batch_id for build in served.values()]
    revoked = {row.batch_id for row in status.where(F.col("batch_id").isin(held) & ~F.col("is_complete")).collect()} if held else set()
    newest = {(row.dataset, row.claim_year): row for row in chosen.collect()}

    def outdated(key: tuple[str, int]) -> bool:
        build = served.get(key)
        if build is None or build.folder is None or build.batch_id in revoked:
            return True
        return build.batch_id != newest[key].batch_id and build.as_of < newest[key].success_logged_at

    builds = [build._replace(rows=0, folder=None) for key, build in served.items() if build.batch_id in revoked and key not in newest]
    for dataset, rows in landed.items():
        stale = [(row.batch_id, row.claim_year) for key, row in newest.items() if key[0] == dataset and outdated(key)]
        if stale:
            wanted = rows.join(F.broadcast(spark.createDataFrame(stale, "batch_id string, year int")), ["batch_id", "year"], "left_semi")
            folder, counts = tables.stage(dataset, wanted.select(*rows.columns))
            builds += [YearBuild(dataset, year, batch, newest[dataset, year].success_logged_at, counts.get(year, 0), folder) for batch, year in stale]
    tables.publish(builds)


def backfill(
    spark: SparkSession, landed: DataFrame, batches: DataFrame, dataset: str, path: str, run_dates: tuple[date, date] | None = None
) -> DataFrame:
    """Load one dataset's newest complete extracts into the raw tables at ``path`` and return its rows."""
    tables = YearTables(spark, path)
    load_extracts(tables, {dataset: landed}, batches, run_dates)
    return tables.read(dataset, landed.schema)


def landed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"part_a": read_table(spark, root, "parta_landed"), "part_b": read_table(spark, root, "partb_landed")}


def landed_year_backfill(spark: SparkSession, root: str, run_dates: tuple[date, date] | None = None) -> DataFrame:
    """Rebuild the raw Part B table so each claim year holds its newest complete extract."""
    tables, landed = raw_tables(spark, root), read_table(spark, root, "partb_landed")
    load_extracts(tables, {"part_b": landed}, read_table(spark, root, "extract_batches"), run_dates)
    return tables.read("part_b", landed.schema)


def raw_append_load(spark: SparkSession, root: str) -> DataFrame:
    """Append each landed extract run to the raw Part B table, keeping repeats across runs.

    Runs already in the table are skipped, so each run is appended once. Every run
    has its own partitions, whose names tell which runs are there.
    """
    landed = read_table(spark, root, "partb_landed")
    path = table_path(spark, f"raw_part_b_appended/{source_tag(root)}")
    append_new(landed, path, ["batch_id"], partition_by=["year", "batch_id"])
    return spark.read.schema(landed.schema).parquet(path).select(*landed.columns)


def extract_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows added and removed between the two newest complete extracts of each Part B year."""
    status = runs.run_status(read_table(spark, root, "extract_batches")).where(
        (F.col("dataset") == "part_b") & F.col("is_complete")
    )
    ranked = status.select(
        "batch_id",
        "claim_year",
        F.row_number()
        .over(Window.partitionBy("claim_year").orderBy(F.col("status_logged_at").desc(), F.col("batch_id").desc()))
        .alias("_r"),
    )
    newest = ranked.where("_r = 1").select(F.col("claim_year").alias("year"), F.col("batch_id").alias("new_batch_id"))
    older = ranked.where("_r = 2").select(F.col("claim_year").alias("year"), F.col("batch_id").alias("old_batch_id"))
    pairs = checkpoint(newest.join(older, "year"))
    sides = pairs.select("year", "new_batch_id", "old_batch_id", F.col("new_batch_id").alias("batch_id"), F.lit(1).alias("_new")).unionByName(
        pairs.select("year", "new_batch_id", "old_batch_id", F.col("old_batch_id").alias("batch_id"), F.lit(0).alias("_new"))
    )
    landed = read_table(spark, root, "partb_landed").select("batch_id", *PART_B_RAW_COLUMNS)
    tagged = landed.join(broadcast_if_small(sides), "batch_id")
    counted = tagged.groupBy("year", "new_batch_id", "old_batch_id", *PART_B_RAW_COLUMNS).agg(
        F.sum("_new").alias("n_new"), F.sum(1 - F.col("_new")).alias("n_old")
    )
    return counted.where(F.col("n_new") != F.col("n_old")).select(
        "year",
        "new_batch_id",
        "old_batch_id",
        F.when(F.col("n_new") > F.col("n_old"), "added").otherwise("removed").alias("change"),
        F.abs(F.col("n_new") - F.col("n_old")).cast("bigint").alias("copies"),
        *PART_B_RAW_COLUMNS,
    )


def changed_years(batches: DataFrame, since: datetime = REFRESH_SINCE) -> list[int]:
    """Part B claim years whose chosen run finished after ``since`` (a handful of years)."""
    chosen = runs.chosen_runs(batches, "part_b").where(F.col("success_logged_at") > F.lit(since).cast("timestamp"))
    return sorted(r["claim_year"] for r in chosen.select("claim_year").distinct().collect())


def mart_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the mart years that later extract runs affect and merge them into the stored mart.

    Affected years are each changed year and the year after it (its growth uses
    the changed year). Only the staged rows of the affected years and the years
    before them are aggregated; the stored mart's other years stay untouched.
    """
    from claimspark.plans.staging import current_part_b

    changed = changed_years(read_table(spark, root, "extract_batches"))
    affected = sorted(set(changed) | {y + 1 for y in changed})
    needed = sorted(set(affected) | {y - 1 for y in affected})
    mart_path = table_path(spark, f"mart_ml_features_incremental/{source_tag(root)}")
    current = current_part_b(spark, root)
    mapping = part_b_mapping(spark, root)
    if not table_exists(spark, mart_path):
        needed = None
    if needed is not None:
        current = current.where(F.col("year").isin(needed))
    staged = store(stage_part_b(current, mapping), f"stg_claims_partb_refresh/{source_tag(root)}", partition_by=["claim_year"])
    stats = store(features.provider_statistics(staged), f"provider_stats_refresh/{source_tag(root)}", partition_by=["claim_year"])
    bench = broadcast_if_small(store(features.specialty_benchmarks(stats), f"specialty_benchmarks_refresh/{source_tag(root)}"))
    mart = features.feature_mart(stats, bench)
    if needed is None:
        write_partitioned(mart, mart_path, ["claim_year"], "overwrite")
    elif affected:
        replace_years(mart.where(F.col("claim_year").isin(affected)), mart_path, "claim_year")
    stored = spark.read.parquet(mart_path).select(*features.MART_COLUMNS)
    return stored.where(F.col("claim_year").isin(affected)) if affected else stored.limit(0)


class DataTestError(Exception):
    """Data tests that a run had to pass have failed."""

    def __init__(self, failed: list[str]):
        super().__init__(f"failed data tests: {', '.join(failed)}")
        self.failed = failed


def claims_daily_refresh(
    spark: SparkSession, root: str, as_of: datetime = AS_OF, pages: DataFrame | None = None, must_pass: tuple[str, ...] = ()
) -> DataFrame:
    """The daily run: ingest Part A then Part B, load raw tables, stage, build the mart,
    test it and check freshness; returns the published feature mart.

    ``pages`` are the answers of live pulls, of any length. Each claim year that they
    hold in full takes the place of the landed one. Without them the recorded pulls
    are ingested, up to ``MAX_PAGES`` pages each, which only repeat landed extracts.
    If a check named in ``must_pass`` fails, the run ends with DataTestError before
    the mart is published and freshness is checked.
    """
    tag = source_tag(root)
    pulls = Pulls(spark, root, pages, max_pages=MAX_PAGES if pages is None else None)
    ingest_pulls(spark, root, "part_a", PART_A_RAW_COLUMNS, pulls)
    ingest_pulls(spark, root, "part_b", PART_B_RAW_COLUMNS, pulls)
    tables, landed = raw_tables(spark, root), landed_tables(spark, root)
    load_extracts(tables, landed, read_table(spark, root, "extract_batches"))
    if pages is not None:
        tables.publish(pulled_builds(tables, pulls, pull_outcomes(pulls).where("outcome = 'landed'"), landed))
    raw_a, raw_b = (tables.read(dataset, rows.schema) for dataset, rows in landed.items())
    names = f"daily/stg_claims_partb/{tag}", f"daily/stg_claims_parta/{tag}"
    staged_b, _, counted = staged_and_counted(spark, root, raw_b, raw_a, as_of, names)
    stats = store(features.provider_statistics(staged_b), f"daily/provider_stats/{tag}", partition_by=["claim_year"])
    bench = broadcast_if_small(store(features.specialty_benchmarks(stats), f"daily/specialty_benchmarks/{tag}"))
    mart = features.feature_mart(stats, bench, as_of)
    if not must_pass:
        mart = store(mart, f"daily/mart_ml_features/{tag}", partition_by=["claim_year"])
    report = store(run_quality_suite(spark, root, staged_b, counted, as_of), f"daily/quality_report/{tag}")
    if must_pass:
        failed = report.where(F.col("check_name").isin(*must_pass) & (F.col("status") == "fail"))
        if names := sorted(row.check_name for row in failed.collect()):
            raise DataTestError(names)
        mart = store(mart, f"daily/mart_ml_features/{tag}", partition_by=["claim_year"])
    store(check_freshness(spark, root, as_of), f"daily/freshness/{tag}")
    return mart
