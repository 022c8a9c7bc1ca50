"""Re-extracts, run dates and models: what the reference SQL does not cover."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from claimspark.operators import runs
from claimspark.operators.features import MART_COLUMNS, PROVIDER_KEYS, provider_statistics, specialty_benchmarks
from claimspark.plans.features import mart_ml_features
from claimspark.plans.ingest import source_tag
from claimspark.plans.models import anomaly_training_rows, cost_training_rows
from claimspark.plans.reviews import mart_revision_impact
from claimspark.plans.run_dates import run_date_backfill
from claimspark.sources.year_tables import YearTables
from claimspark.plans.staging import build_stg_claims_partb
from claimspark.session import read_table, table_path


def test_revision_impact_equals_two_marts(spark, small, scratch):
    """The old side is the feature mart of a log without each year's newest run (if it has another)."""
    batches = read_table(spark, small, "extract_batches")
    newest = runs.chosen_runs(batches, "part_b").select("batch_id")
    before = runs.runs_before(batches, "part_b").select("batch_id")
    batches.join(newest.join(before, "batch_id", "left_anti"), "batch_id", "left_anti").write.parquet(f"{scratch}/extract_batches.parquet")
    for name in ("partb_landed", "column_contract"):
        read_table(spark, small, name).write.parquet(f"{scratch}/{name}.parquet")
    impact = [r.asDict() for r in mart_revision_impact(spark, small).collect()]
    for side, root in (("new", small), ("old", scratch)):
        mart = {tuple(r[k] for k in PROVIDER_KEYS): r for r in mart_ml_features(spark, root).collect()}
        rows = {tuple(r[k] for k in PROVIDER_KEYS): r for r in impact if r[f"{side}_outlier"] is not None}
        assert rows.keys() == mart.keys()
        for key, row in rows.items():
            assert row[f"{side}_avg_payment"] == pytest.approx(mart[key].avg_payment)
            assert row[f"{side}_z_score"] == pytest.approx(mart[key].payment_z_score)
            assert row[f"{side}_outlier"] == mart[key].is_high_cost_outlier
    assert {"added", "same"} <= {r["change"] for r in impact}


def test_run_dates_replace_only_landed_years(spark, tiny):
    def held():
        tables = YearTables(spark, table_path(spark, f"raw_replayed/{source_tag(tiny)}"))
        rows = tables.read("part_b", read_table(spark, tiny, "partb_landed").schema)
        return {r.year: r["count"] for r in rows.groupBy("year").count().collect()}

    first = run_date_backfill(spark, tiny).where("dataset = 'part_b'").collect()
    after = held()
    assert any(r.outcome == "landed" for r in first)
    for row in first:
        assert after.get(row.claim_year, 0) == row.rows_after
    untouched = runs.current_rows(read_table(spark, tiny, "partb_landed"), read_table(spark, tiny, "extract_batches"), "part_b")
    for row in untouched.where("year < 2022").groupBy("year").count().collect():
        assert after[row.year] == row["count"]
    again = run_date_backfill(spark, tiny, (date(2022, 3, 1), date(2024, 1, 1))).where("dataset = 'part_b'").collect()
    assert {r.claim_year: r for r in again} == {r.claim_year: r for r in first if r.claim_year in (2022, 2024)}
    assert held() == after


def test_equal_peers_are_never_outliers(spark):
    """Groups of uneven size, spread over partitions, in which everyone is paid the same."""
    rows = spark.range(4000).repartition(7).select(
        F.col("id").cast("string").alias("provider_npi"),
        F.lit("x").alias("provider_name"),
        F.expr("string(int(sqrt(id)))").alias("provider_specialty"),
        F.lit("CA").alias("provider_state"),
        F.lit(2020).alias("claim_year"),
        F.explode(F.expr("sequence(0, id % 3)")).alias("hcpcs_code"),
        F.lit(1).alias("total_services"),
        F.lit(1).alias("total_beneficiaries"),
        *[F.expr("cast(int(sqrt(id)) + 0.1 as decimal(18,2))").alias(c) for c in ("avg_medicare_payment", "avg_medicare_allowed_amount", "avg_submitted_charge")],
    )
    stats = provider_statistics(rows)
    assert specialty_benchmarks(stats).where("specialty_stddev_payment > 0").count() == 0
    assert stats.where("stddev_payment > 0").count() == 0


def test_model_features_ignore_payments_of_their_own_year(spark, small):
    """Doubling the newest year's amounts changes its labels only."""
    staged = build_stg_claims_partb(spark, small)
    newest = staged.agg(F.max("claim_year")).first()[0]
    mart = mart_ml_features(spark, small)
    amounts = [c for c in staged.columns if c.startswith("avg_")]

    def doubled(frame, names):
        return frame.withColumns({c: F.when(F.col("claim_year") == newest, F.col(c) * 2).otherwise(F.col(c)).cast(frame.schema[c].dataType) for c in names})

    money = [c for c in MART_COLUMNS if "payment" in c or c in ("avg_allowed_amount", "markup_ratio", "cost_per_beneficiary")]
    labels = ["payment", "label"]
    for rows, other in (
        (cost_training_rows(staged, mart), cost_training_rows(doubled(staged, amounts), doubled(mart, money))),
        (anomaly_training_rows(mart, staged), anomaly_training_rows(doubled(mart, money), doubled(staged, amounts))),
    ):
        kept = [c for c in rows.columns if c not in labels]
        left, right = (df.where(F.col("claim_year") == newest).select([F.round(c, 9) if t == "double" else c for c, t in df.select(kept).dtypes]) for df in (rows, other))
        assert left.count() > 0
        assert left.exceptAll(right).count() == 0
