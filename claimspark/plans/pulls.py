"""Verdicts on paginated pulls, and their records as raw rows of a claim year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.config import PART_A_RAW_COLUMNS, PART_B_RAW_COLUMNS
from claimspark.operators.joins import broadcast_if_small
from claimspark.plans.ingest import Pulls
from claimspark.session import checkpoint
from claimspark.sources.year_tables import YearBuild, YearTables

RAW_COLUMNS = {"part_a": PART_A_RAW_COLUMNS, "part_b": PART_B_RAW_COLUMNS}


def pull_outcomes(pulls: Pulls, label: DataFrame | None = None) -> DataFrame:
    """(dataset, claim_year, outcome, pulled, fetches, as_of) of every pulled dataset-year.

    All fetches of a dataset-year make up its pull. The outcome is the first that
    applies: incomplete, no_records, missing_columns, landed. ``label`` (fetch_id,
    run_date) splits the pulls of a year by the day they stand for.
    """
    keys = ["dataset", F.col("year").cast("int").alias("claim_year")]
    audit = pulls.audit
    if label is not None:
        audit, keys = audit.join(label, "fetch_id"), [*keys, "run_date"]
    lacking = pulls.missing.select("dataset", F.col("unit").cast("bigint").alias("fetch_id"), F.lit(True).alias("_lacks")).distinct()
    facts = audit.join(lacking, ["dataset", "fetch_id"], "left").groupBy(*keys).agg(
        F.bool_or(F.col("status") == "incomplete").alias("_incomplete"),
        F.bool_or(F.coalesce("_lacks", F.lit(False))).alias("_lacking"),
        F.sum("records").alias("pulled"),
        F.array_sort(F.collect_list("fetch_id")).alias("fetches"),
        F.max("last_requested_at").alias("as_of"),
    )
    outcome = F.when(F.col("_incomplete"), "incomplete").when(F.col("pulled") == 0, "no_records").when(F.col("_lacking"), "missing_columns").otherwise("landed")
    return checkpoint(facts.withColumn("outcome", outcome).drop("_incomplete", "_lacking"))


def pulled_builds(tables: YearTables, pulls: Pulls, accepted: DataFrame, landed: dict[str, DataFrame]) -> list[YearBuild]:
    """Write the records of accepted pulls like landed rows; publishing them is left to the caller.

    ``accepted`` are rows of ``pull_outcomes``, one for each dataset and year. A
    year that already holds the same pull keeps its build.
    """
    served, builds = tables.served(), []
    fresh: dict[str, list] = {dataset: [] for dataset in landed}
    for row in accepted.collect():
        batch = "pull-" + "-".join(map(str, row.fetches))
        held = served.get((row.dataset, row.claim_year))
        if held and held.batch_id == batch and held.folder:
            builds.append(held)
        else:
            fresh[row.dataset].append((row.claim_year, batch, row.as_of, row.fetches))
    for dataset, years in fresh.items():
        if not years:
            continue
        fetches = tables.spark.createDataFrame([(fetch, as_of) for _, _, as_of, of in years for fetch in of], "fetch_id bigint, extracted_at timestamp")
        rows = pulls.columns(dataset, RAW_COLUMNS[dataset]).join(broadcast_if_small(fetches), "fetch_id")
        batch_id = F.concat(F.lit("pull-"), F.col("fetch_id").cast("string"))
        folder, counts = tables.stage(dataset, rows.select(*[batch_id.alias(name) if name == "batch_id" else F.col(name).cast(landed[dataset].schema[name].dataType) for name in landed[dataset].columns]))
        builds += [YearBuild(dataset, year, batch, as_of, counts.get(year, 0), folder) for year, batch, as_of, _ in years]
    return builds
