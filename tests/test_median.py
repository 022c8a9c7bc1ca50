"""Exact medians and ranks against brute force."""

from __future__ import annotations

import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from claimspark.operators.aggregates import exact_median, null_safe_join, ranks


def brute(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: statistics.median(vs) for g, vs in groups.items()}


# Made-up groups: a hot group holding most values, NULL keys and NULL values.
ROWS = st.lists(
    st.tuples(st.sampled_from([None, "hot", "hot", "hot", "a", "b"]), st.one_of(st.none(), st.integers(-50, 50).map(float))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_medians_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    expected = brute(rows)
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    assert got.keys() == expected.keys()
    for g, m in expected.items():
        assert abs(got[g] - m) < 1e-9, (g, got[g], m)


@settings(max_examples=5, deadline=None)
@given(ROWS)
def test_ranks_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = sorted(map(repr, map(tuple, null_safe_join(df, ranks(df, ["g"], "v", "r"), ["g", "v"]).collect())))
    low = float("-inf")
    greater = [sum(h == g and (low if w is None else w) > (low if v is None else v) for h, w in rows) for g, v in rows]
    assert got == sorted(repr((g, v, n + 1)) for (g, v), n in zip(rows, greater))


def test_distributed_median_spreads_a_hot_group(spark):
    rows = [("hot", float(i)) for i in range(5000)] + [("cold", 1.0), ("cold", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    assert got == {"hot": 2499.5, "cold": 1.5}


def test_medians_match_the_built_in_aggregate_on_payments(spark, tiny):
    from pyspark.sql import functions as F

    from claimspark.plans.marts import mart_procedure_benchmarks
    from claimspark.plans.staging import staged_partb
    from matching import diff_rows

    keys = ["hcpcs_code", "claim_year"]
    found = mart_procedure_benchmarks(spark, tiny).where("level = 'national'").select(*keys, "median_payment")
    built_in = staged_partb(spark, tiny).groupBy(*keys).agg(F.percentile(F.col("avg_medicare_payment").cast("double"), 0.5))
    ok, msg = diff_rows([tuple(r) for r in found.collect()], [tuple(r) for r in built_in.collect()])
    assert ok, msg
