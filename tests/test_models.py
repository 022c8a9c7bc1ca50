"""The models beat simple baselines on the held-out (newest) claim year."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from claimspark.plans.features import build_mart
from claimspark.plans.models import ANOMALY_FEATURES, anomaly_training_rows, cost_prediction, cost_training_rows, utilization_anomaly
from claimspark.plans.staging import build_stg_claims_partb


def test_cost_model_beats_the_mean(spark, small):
    staged = build_stg_claims_partb(spark, small)
    scored, rmse, r2 = cost_prediction(cost_training_rows(staged, build_mart(spark, small, staged=staged)))
    test = scored.where(F.col("split") == "test")
    assert test.count() > 0
    assert r2 > 0.5
    spread = test.agg(F.stddev_pop("actual_payment")).first()[0]
    assert rmse < spread
    assert scored.count() == staged.count()


def test_anomaly_model_ranks_outliers_first(spark, large):
    """On the larger tables: the small ones hold only two outliers in the newest year."""
    staged = build_stg_claims_partb(spark, large)
    scored, auc = utilization_anomaly(anomaly_training_rows(build_mart(spark, large, staged=staged), staged))
    assert auc > 0.7
    probs = scored.select(F.min("outlier_probability"), F.max("outlier_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_anomaly_model_scores_after_observed_queries(spark):
    """A session that has observed a query can no longer be sent to tasks."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get == {"n": 3}
    outlier = (F.col("id") % 2).cast("double")
    features = [(outlier + F.rand(i)).alias(name) for i, name in enumerate(ANOMALY_FEATURES)]
    keys = [F.lit("x").alias(name) for name in ("provider_name", "provider_specialty", "provider_state")]
    year = (F.lit(2015) + F.col("id") % 3).cast("int").alias("claim_year")
    rows = spark.range(60).select(F.col("id").cast("string").alias("provider_npi"), *keys, year, outlier.alias("label"), *features)
    scored, auc = utilization_anomaly(rows)
    assert auc > 0.9
    assert scored.count() == 60
