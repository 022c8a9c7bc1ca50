"""Physical plans: pruning and pushdown reach the scan, the benchmark join is broadcast,
no Python UDF or Cartesian product appears."""

from __future__ import annotations

import contextlib
import io

from claimspark.operators import features
from claimspark.operators.joins import broadcast_if_small
from claimspark.plans.features import build_provider_stats, build_specialty_benchmarks
from claimspark.plans.staging import stg_claims_partb


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_staging_prunes_and_pushes_filters(spark, tiny):
    from claimspark.plans.staging import current_part_b, part_b_mapping
    from claimspark.operators.staging import stage_part_b

    staged = stage_part_b(current_part_b(spark, tiny), part_b_mapping(spark, tiny))
    text = plan_text(staged.select("provider_npi", "claim_year"))
    assert "GreaterThanOrEqual(year,2013)" in text and "LessThanOrEqual(year,2025)" in text
    assert "rndrng_prvdr_city" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "BroadcastHashJoin" in text and "BatchEvalPython" not in text and "CartesianProduct" not in text


def test_mart_broadcasts_benchmarks_and_shuffles_once_by_npi(spark, tiny):
    stats = build_provider_stats(spark, tiny)
    bench = broadcast_if_small(build_specialty_benchmarks(spark, tiny, stats))
    mart = features.feature_mart(stats, bench)
    text = plan_text(mart)
    assert "BroadcastHashJoin" in text
    assert text.count("Exchange hashpartitioning(provider_npi") == 1
    assert "SortMergeJoin" not in text and "CartesianProduct" not in text and "ArrowEvalPython" not in text


def test_stored_staging_is_partitioned_by_year(spark, tiny):
    staged = stg_claims_partb(spark, tiny)
    pruned = staged.where("claim_year = 2020")
    assert "PartitionFilters: [isnotnull(claim_year" in plan_text(pruned)
