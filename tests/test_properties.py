"""Properties: one mart row per key, and results that ignore row order and partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimspark.operators import features
from claimspark.plans.features import mart_ml_features
from claimspark.plans.staging import stg_claims_partb
from matching import diff_rows


def test_mart_has_one_row_per_key(spark, odd):
    mart = mart_ml_features(spark, odd)
    dupes = mart.groupBy(*features.PROVIDER_KEYS).count().where(F.col("count") > 1)
    assert dupes.count() == 0


def test_statistics_ignore_partitioning(spark, small):
    staged = stg_claims_partb(spark, small)
    base = [tuple(r) for r in features.provider_statistics(staged).collect()]
    for shuffled in (staged.repartition(3), staged.repartition(17, "hcpcs_code"), staged.orderBy(F.rand(7))):
        again = [tuple(r) for r in features.provider_statistics(shuffled).collect()]
        ok, msg = diff_rows(base, again)
        assert ok, msg
