"""Extract runs: status from the append-only run log and the run each claim year uses.

Every extract run logs 'running' when it starts and its outcome when it ends;
outcome rows may be written twice. A run is complete when its latest log row says
'success'. Each dataset-year is served by its newest complete run: the one whose
success row is latest, ties to the greater batch id.

The log holds a handful of rows per run, so these are small aggregations; the
joins that apply the choice to landed rows are left to the planner, which
broadcasts the chosen-run list only while its measured size is under the
broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# On equal log times the outcome wins over the start: success, then failed, then running.
STATUS_ORDER = {"success": 3, "failed": 2, "running": 1}


def _status_rank():
    rank = F.lit(0)
    for status, value in STATUS_ORDER.items():
        rank = F.when(F.col("status") == status, F.lit(value)).otherwise(rank)
    return rank


def run_status(batches: DataFrame) -> DataFrame:
    """One row per batch_id: dataset, claim_year, run_date, trigger, status, started_at,
    finished_at, is_complete."""
    latest = F.struct(F.col("logged_at"), _status_rank().alias("rank"), F.col("status"))
    runs = batches.groupBy("batch_id").agg(
        F.first("dataset", ignorenulls=True).alias("dataset"),
        F.first("claim_year", ignorenulls=True).alias("claim_year"),
        F.first("run_date", ignorenulls=True).alias("run_date"),
        F.first("trigger", ignorenulls=True).alias("trigger"),
        F.max(latest).alias("_latest"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("_last_logged"),
    )
    status = F.col("_latest.status")
    return runs.select(
        "batch_id",
        "dataset",
        "claim_year",
        "run_date",
        "trigger",
        status.alias("status"),
        "started_at",
        F.when(status != "running", F.col("_last_logged")).alias("finished_at"),
        (status == "success").alias("is_complete"),
        F.col("_latest.logged_at").alias("status_logged_at"),
    )


def chosen_runs(batches: DataFrame, dataset: str | None = None) -> DataFrame:
    """The run each (dataset, claim_year) uses: batch_id, dataset, claim_year, success_logged_at."""
    runs = run_status(batches).where(F.col("is_complete"))
    if dataset is not None:
        runs = runs.where(F.col("dataset") == dataset)
    best = runs.groupBy("dataset", "claim_year").agg(
        F.max(F.struct("status_logged_at", "batch_id")).alias("_best")
    )
    return best.select(
        F.col("_best.batch_id").alias("batch_id"),
        "dataset",
        "claim_year",
        F.col("_best.status_logged_at").alias("success_logged_at"),
    )


def runs_before(batches: DataFrame, dataset: str) -> DataFrame:
    """The complete run before the chosen one of each claim year: batch_id, claim_year.

    A year with a single complete run keeps that one.
    """
    complete = run_status(batches).where(F.col("is_complete") & (F.col("dataset") == dataset))
    newest = F.sort_array(F.collect_list(F.struct("status_logged_at", "batch_id")), asc=False)
    ordered = complete.groupBy("claim_year").agg(newest.alias("_runs"))
    return ordered.select(F.coalesce(F.get("_runs", F.lit(1)), F.get("_runs", F.lit(0)))["batch_id"].alias("batch_id"), "claim_year")


def run_status_report(batches: DataFrame) -> DataFrame:
    """run_status plus is_chosen: whether the run is the one its dataset-year uses."""
    status = run_status(batches)
    chosen = chosen_runs(batches).select("batch_id", F.lit(True).alias("is_chosen"))
    return status.join(chosen, "batch_id", "left").select(
        "batch_id",
        "dataset",
        "claim_year",
        "run_date",
        "trigger",
        "status",
        "started_at",
        "finished_at",
        "is_complete",
        F.coalesce(F.col("is_chosen"), F.lit(False)).alias("is_chosen"),
    )


def current_rows(landed: DataFrame, batches: DataFrame, dataset: str) -> DataFrame:
    """Landed rows of each claim year's chosen run, all columns unchanged, repeats kept."""
    return rows_of(landed, chosen_runs(batches, dataset))


def rows_of(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed rows of the given runs (batch_id, claim_year).

    The join matches the row's year as well as its batch, so a table partitioned
    by year is pruned to the chosen years at run time.
    """
    chosen = runs.select(
        F.col("batch_id").alias("_chosen_batch"), F.col("claim_year").alias("_chosen_year")
    )
    cond = (landed["batch_id"] == chosen["_chosen_batch"]) & (landed["year"] == chosen["_chosen_year"])
    return landed.join(chosen, cond, "left_semi")
