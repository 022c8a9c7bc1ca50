"""Approximate medians and distinct counts stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from claimspark.plans.marts import approx_procedure_medians, approx_provider_counts
from claimspark.plans.staging import stg_claims_partb


def test_median_rank_error(spark, small):
    staged = stg_claims_partb(spark, small)
    approx = {(r["hcpcs_code"], r["claim_year"]): r for r in approx_procedure_medians(spark, small).collect()}
    groups = staged.groupBy("hcpcs_code", "claim_year").agg(
        F.sort_array(F.collect_list(F.col("avg_medicare_payment").cast("double"))).alias("v")
    )
    for r in groups.collect():
        values = r["v"]
        n = len(values)
        a = approx[(r["hcpcs_code"], r["claim_year"])]
        assert a["rows_count"] == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == a["approx_median_payment"]]
        assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n
        if n < 100:
            assert a["approx_median_payment"] == values[target - 1]


def test_distinct_provider_error(spark, small):
    staged = stg_claims_partb(spark, small)
    exact = {
        (r["hcpcs_code"], r["claim_year"]): r["n"]
        for r in staged.groupBy("hcpcs_code", "claim_year").agg(F.count_distinct("provider_npi").alias("n")).collect()
    }
    rows = approx_provider_counts(spark, small).collect()
    within5 = 0
    for r in rows:
        e = exact[(r["hcpcs_code"], r["claim_year"])]
        err = abs(r["approx_providers"] - e) / e
        assert err <= 0.10
        within5 += err <= 0.05
        if e == 1:
            assert r["approx_providers"] == 1
    assert within5 >= 0.99 * len(rows)
