"""Ingestion jobs: paginated pulls and CSV drops into validated, year-partitioned raw tables.

Flow of one pull: choose its pages, parse the records, check the observed
columns against the contract (fail on missing required, warn on unexpected),
save a schema snapshot, land accepted records as Parquet by claim year and
append them to the raw table. Rejected pulls and files are quarantined with
their reason. Appends are keyed by pull id or file name, so running a job again
lands nothing twice.
"""

from __future__ import annotations

import hashlib
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.config import MAX_PAGES, PART_A_RAW_COLUMNS, PART_B_RAW_COLUMNS
from claimspark.operators import contracts
from claimspark.operators.joins import broadcast_if_small
from claimspark.sources import api_pages, csv_drops
from claimspark.sources.paged_api import PagedApiSource, read_pull
from claimspark.sources.landing import append_new
from claimspark.session import checkpoint, read_table, spread, store, table_path


# Layout version of the stateful tables (raw loads, landing, streams); a new
# layout starts its own tables instead of appending to old ones.
STATE_LAYOUT = "v4"


def source_tag(root: str) -> str:
    """Short stable tag of an input folder; stateful tables keep one copy per source and layout."""
    return f"{STATE_LAYOUT}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "api_pages"))


def live_pages(spark: SparkSession, urls: dict[str, str], years: list[int], source: type = PagedApiSource, **options) -> DataFrame:
    """Pull the claim years of each dataset (name to address) from the service and store the answers.

    Every pull is made once; the stored answers have the layout of ``api_pages``.
    A pull without records raises an error that names its dataset and year.
    """
    pulls = [read_pull(spark, dataset, year, source, url=url, **options) for dataset, url in urls.items() for year in years]
    return store(reduce(DataFrame.unionByName, pulls), "pulled_pages")


class Pulls:
    """The paginated pulls of one input folder, each derived table computed once per job.

    Page choice and validation read only the number of records and their keys.
    The records themselves are parsed by the job that takes them. ``pages`` gives other pages than the
    folder's recorded ones, for example those of ``live_pages``.
    """

    def __init__(self, spark: SparkSession, root: str, pages: DataFrame | None = None, max_pages: int | None = MAX_PAGES):
        self.spark = spark
        self.root = root
        self.pages = pages if pages is not None else _pages(spark, root)
        self.max_pages = max_pages
        self.contract = read_table(spark, root, "column_contract")

    @cached_property
    def chosen(self) -> DataFrame:
        return checkpoint(api_pages.fetch_pages(self.pages, self.max_pages))

    @cached_property
    def audit(self) -> DataFrame:
        return api_pages.fetch_audit(self.pages, chosen=self.chosen)

    @cached_property
    def observed(self) -> DataFrame:
        """(dataset, unit, key) of complete pulls that hold records; unit is the pull id as text."""
        return checkpoint(api_pages.observed_keys(self.pages, self.chosen))

    @cached_property
    def units(self) -> DataFrame:
        return self.observed.select("dataset", "unit").distinct()

    @cached_property
    def missing(self) -> DataFrame:
        return contracts.missing_required(self.observed, self.units, self.contract)

    def columns(self, dataset: str, columns: list[str]) -> DataFrame:
        """Records of the dataset's complete pulls. Only its pages are parsed, each time the result is read."""
        recs = api_pages.page_records(self.pages, self.chosen.where(F.col("dataset") == dataset))
        return api_pages.project_record(recs, columns, ["fetch_id", "year", "page_offset", "record_index"])

    def snapshots(self) -> DataFrame:
        passing = self.units.join(self.missing.select("dataset", "unit").distinct(), ["dataset", "unit"], "left_anti")
        captured = self.pages.groupBy(F.col("fetch_id").cast("string").alias("unit")).agg(
            F.max("requested_at").alias("captured_at"), F.max("fetch_id").alias("order_key")
        )
        return contracts.snapshots(self.observed, passing.join(captured, "unit"))


def paged_api_scan(spark: SparkSession, root: str) -> DataFrame:
    """Pages that make up each complete pull, by offset, retry outcome and stop rule."""
    return api_pages.fetch_pages(_pages(spark, root))


def api_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per pull: requests, retries, pages and records used, and complete / empty / incomplete."""
    return api_pages.fetch_audit(_pages(spark, root))


def json_pages_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records of complete Part B pulls as raw text columns, absent keys NULL."""
    return Pulls(spark, root).columns("part_b", PART_B_RAW_COLUMNS).withColumn("year", F.col("year").cast("int"))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Part B CSV files as raw text rows, by header names."""
    return csv_drops.scan(read_table(spark, root, "csv_drops"), PART_B_RAW_COLUMNS)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Part B records of the API pulls and of the CSV files, by column name, duplicates kept."""
    api = json_pages_scan(spark, root).select(
        F.lit("api").alias("source"), "fetch_id", F.lit(None).cast("string").alias("file_name"), "year", *PART_B_RAW_COLUMNS
    )
    files = csv_scan(spark, root).select(
        F.lit("csv").alias("source"), F.lit(None).cast("bigint").alias("fetch_id"), "file_name", "year", *PART_B_RAW_COLUMNS
    )
    return api.unionByName(files)


# ---------------------------------------------------------------- contracts


def _csv_units(spark: SparkSession, root: str):
    drops = read_table(spark, root, "csv_drops")
    observed = csv_drops.header_names(drops).select(F.lit("part_b").alias("dataset"), F.col("file_name").alias("unit"), "key").distinct()
    units = drops.select(F.lit("part_b").alias("dataset"), F.col("file_name").alias("unit")).distinct()
    return units, observed


def _all_units(spark: SparkSession, root: str):
    pulls = Pulls(spark, root)
    au, ao = pulls.units, pulls.observed
    cu, co = _csv_units(spark, root)
    return au.unionByName(cu), ao.unionByName(co)


def missing_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required contract columns absent from each extract unit (ignoring case)."""
    units, observed = _all_units(spark, root)
    return contracts.missing_required(observed, units, read_table(spark, root, "column_contract"))


def unexpected_columns(spark: SparkSession, root: str) -> DataFrame:
    """Observed columns of each unit that are not required, with whether they are expected."""
    _, observed = _all_units(spark, root)
    return contracts.unexpected(observed, read_table(spark, root, "column_contract"))


def schema_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: missing and unexpected column counts and the fail / warn / pass verdict."""
    units, observed = _all_units(spark, root)
    contract = read_table(spark, root, "column_contract")
    return contracts.validation_report(
        units, contracts.missing_required(observed, units, contract), contracts.unexpected(observed, contract)
    )


def schema_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Column list and capture time of every pull that passes validation; latest marked."""
    return Pulls(spark, root).snapshots()


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns added and removed per new snapshot since the previous one of its dataset."""
    return contracts.drift(Pulls(spark, root).snapshots(), read_table(spark, root, "schema_history"))


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Part A records of complete pulls projected onto the contract's Part A columns."""
    contract = read_table(spark, root, "column_contract")
    names = [
        r["column_name"]
        for r in contract.where((F.col("dataset") == "part_a") & (F.lower("column_name") != "year")).select("column_name").distinct().collect()
    ]
    order = {c: i for i, c in enumerate(PART_A_RAW_COLUMNS)}
    names.sort(key=lambda c: (order.get(c, len(order)), c))
    recs = Pulls(spark, root).columns("part_a", names)
    return recs.select("fetch_id", F.col("year").cast("int").alias("year"), *names)


def type_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Per typed Part B column: non-NULL raw values and those that do not fit the staged type."""
    from claimspark.operators.staging import typed_raw_columns
    from claimspark.plans.staging import current_part_b, part_b_mapping

    typed = typed_raw_columns(part_b_mapping(spark, root), PART_B_RAW_COLUMNS)
    return contracts.type_conformance(current_part_b(spark, root), typed)


# ---------------------------------------------------------------- landing


def _accepted_pull_records(pulls: Pulls, dataset: str, columns: list[str]):
    """(accepted records, rejected pulls with reason) of one dataset's pulls."""
    audit = pulls.audit.where(F.col("dataset") == dataset)
    missing = pulls.missing.where(F.col("dataset") == dataset)
    missing_by_fetch = missing.groupBy(F.col("unit").cast("bigint").alias("fetch_id")).agg(
        F.concat_ws(",", F.array_sort(F.collect_set("missing_column"))).alias("_missing")
    )
    verdict = audit.join(missing_by_fetch, "fetch_id", "left").select(
        "fetch_id",
        "year",
        F.when(F.col("status") == "incomplete", F.lit("incomplete pull"))
        .when(F.col("status") == "empty", F.lit("no records"))
        .when(F.col("_missing").isNotNull(), F.concat(F.lit("missing required columns: "), F.col("_missing")))
        .alias("reason"),
    )
    verdict = checkpoint(verdict)
    accepted = verdict.where(F.col("reason").isNull()).select("fetch_id")
    rejected = verdict.where(F.col("reason").isNotNull())
    rows = pulls.columns(dataset, columns).join(broadcast_if_small(accepted), "fetch_id", "left_semi")
    return rows.select("fetch_id", F.col("year").cast("int").alias("year"), *columns), rejected


def ingest_pulls(spark: SparkSession, root: str, dataset: str, columns: list[str], pulls: Pulls | None = None) -> DataFrame:
    """Validate one dataset's pulls, quarantine rejects, snapshot, land by year and append to the raw table."""
    tag = source_tag(root)
    pulls = pulls if pulls is not None else Pulls(spark, root)
    records, rejected = _accepted_pull_records(pulls, dataset, columns)
    store(rejected, f"quarantine_{dataset}_pulls/{tag}")
    warnings = contracts.unexpected(pulls.observed.where(F.col("dataset") == dataset), pulls.contract)
    store(warnings, f"schema_warnings_{dataset}/{tag}")
    snaps = pulls.snapshots().where(F.col("dataset") == dataset)
    append_new(snaps, table_path(spark, f"schema_snapshots/{tag}"), ["snapshot_id"])
    landed = store(records, f"landing/{tag}/{dataset}", partition_by=["year"])
    append_new(landed, table_path(spark, f"raw_{dataset}_api/{tag}"), ["fetch_id"], partition_by=["year"])
    return landed


def part_b_api_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate Part B pulls, land accepted records by claim year and append them to the raw table."""
    return ingest_pulls(spark, root, "part_b", PART_B_RAW_COLUMNS)


def part_a_api_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate Part A pulls, land accepted records by claim year and append them to the raw table."""
    return ingest_pulls(spark, root, "part_a", PART_A_RAW_COLUMNS)


def csv_extract_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Check CSV headers, quarantine bad files and lines, land accepted rows by claim year."""
    tag = source_tag(root)
    drops = read_table(spark, root, "csv_drops")
    units, observed = _csv_units(spark, root)
    missing = contracts.missing_required(observed, units, read_table(spark, root, "column_contract"))
    rejected_files = missing.groupBy(F.col("unit").alias("file_name")).agg(
        F.concat(F.lit("missing required columns: "), F.concat_ws(",", F.array_sort(F.collect_set("missing_column")))).alias("reason")
    )
    store(rejected_files, f"quarantine_csv_files/{tag}")
    store(csv_drops.bad_lines(drops), f"quarantine_csv_lines/{tag}")
    rows = csv_drops.scan(drops, PART_B_RAW_COLUMNS).join(rejected_files.select("file_name"), "file_name", "left_anti")
    rows = rows.select("file_name", "year", *PART_B_RAW_COLUMNS)
    landed = store(rows, f"landing_csv/{tag}/part_b", partition_by=["year"])
    append_new(landed, table_path(spark, f"raw_part_b_csv/{tag}"), ["file_name"], partition_by=["year"])
    return landed


def partitioned_landing(spark: SparkSession, root: str) -> DataFrame:
    """Scanned Part B records written as one folder per claim year and read back."""
    rows = json_pages_scan(spark, root).drop("page_offset", "record_index")
    return store(rows, f"landing_scan/{source_tag(root)}/part_b", partition_by=["year"])
