"""The feature mart on a hand-worked case, and staging on edge rows."""

from __future__ import annotations

import math

import pytest

from claimspark.plans.features import mart_ml_features, specialty_benchmarks
from claimspark.plans.staging import stg_claims_partb
from tables import part_b_row, success_runs, write_folder


@pytest.fixture()
def golden(spark, tiny, scratch):
    rows = []
    for i in range(1, 6):
        rows.append(part_b_row("part_b_2022_run", 2022, f"P{i}", "A", "10", "5", "100", "125", "250"))
    rows += [
        part_b_row("part_b_2022_run", 2022, "P6", "A", "10", "5", "300", "375", "750"),
        part_b_row("part_b_2022_run", 2022, "P6", "B", "30", "15", "500", "625", "1250"),
        part_b_row("part_b_2021_run", 2021, "P6", "A", "20", "10", "200", "250", "500"),
        part_b_row("part_b_2020_run", 2020, "P1", "A", "10", "5", "100", "125", "250"),
    ]
    return write_folder(spark, scratch, tiny, rows, success_runs([2020, 2021, 2022]))


def by_key(df):
    return {(r["provider_npi"], r["claim_year"]): r for r in df.collect()}


def test_golden_mart(spark, golden):
    mart = by_key(mart_ml_features(spark, golden))
    assert len(mart) == 8
    p6 = mart[("P6", 2022)]
    assert p6["avg_payment"] == 400.0
    assert p6["stddev_payment"] == pytest.approx(141.421356, abs=1e-6)
    assert p6["markup_ratio"] == pytest.approx(2.0)
    assert p6["cost_per_beneficiary"] == pytest.approx(900.0)
    assert p6["payment_z_score"] == pytest.approx(2.041241, abs=1e-6)
    assert p6["is_high_cost_outlier"] is True
    assert p6["yoy_service_growth"] == pytest.approx(1.0)
    assert p6["yoy_payment_growth"] == pytest.approx(1.0)
    assert p6["specialty_avg_payment"] == pytest.approx(150.0)
    assert p6["specialty_median_payment"] == pytest.approx(100.0)
    for i in range(1, 6):
        r = mart[(f"P{i}", 2022)]
        assert r["avg_payment"] == 100.0 and r["stddev_payment"] is None
        assert r["payment_z_score"] == pytest.approx(-0.408248, abs=1e-6)
        assert r["is_high_cost_outlier"] is False
        assert r["yoy_service_growth"] is None and r["yoy_payment_growth"] is None
    single = mart[("P6", 2021)]
    assert single["payment_z_score"] is None and single["is_high_cost_outlier"] is False
    assert mart[("P1", 2020)]["cost_per_beneficiary"] == pytest.approx(200.0)


def test_golden_benchmarks(spark, golden):
    bench = {(r["provider_specialty"], r["claim_year"]): r for r in specialty_benchmarks(spark, golden).collect()}
    peers = bench[("Cardiology", 2022)]
    assert peers["provider_rows"] == 6
    assert peers["specialty_stddev_payment"] == pytest.approx(122.474487, abs=1e-6)
    assert peers["specialty_median_payment"] == pytest.approx(100.0)
    assert bench[("Cardiology", 2021)]["specialty_stddev_payment"] is None


def test_two_states_one_npi(spark, tiny, scratch):
    rows = [
        part_b_row("part_b_2022_run", 2022, "N1", "A", "10", "5", "100", "125", "250", state="CA"),
        part_b_row("part_b_2022_run", 2022, "N1", "A", "10", "5", "120", "125", "250", state="NV"),
    ]
    folder = write_folder(spark, scratch, tiny, rows, success_runs([2022]))
    assert mart_ml_features(spark, folder).count() == 2


def test_staging_edge_rows(spark, tiny, scratch):
    y = "part_b_2013_run"
    rows = [
        part_b_row(y, 2013, "  ", "K1", "5", "2", "10", "12", "20"),
        part_b_row(y, 2013, "1", "K2", "5", "2", "0", "12", "20"),
        part_b_row(y, 2013, None, "K3", "5", "2", "10", "12", "20"),
        part_b_row(y, 2013, "2", None, "5", "2", "10", "12", "20"),
        part_b_row(y, 2013, "3", "K5", "0", "2", "10", "12", "20"),
        part_b_row(y, 2013, "4", "K6", "5", "2", "-0.01", "12", "20"),
        part_b_row(y, 2013, "5", "K7", "12.5", "0", "10", "0", "20"),
        part_b_row(y, 2013, "6", "K8", "abc", "2", "10", "12", "20"),
        part_b_row("part_b_2012_run", 2012, "7", "K9", "5", "2", "10", "12", "20"),
        part_b_row("part_b_2026_run", 2026, "8", "K10", "5", "2", "10", "12", "20"),
    ]
    folder = write_folder(spark, scratch, tiny, rows, success_runs([2012, 2013, 2026]))
    staged = {r["hcpcs_code"]: r for r in stg_claims_partb(spark, folder).collect()}
    assert set(staged) == {"K1", "K2", "K7"}
    assert staged["K1"]["provider_npi"] == ""
    assert staged["K7"]["total_services"] == 13
    mart = {r["provider_npi"]: r for r in mart_ml_features(spark, folder).collect()}
    assert mart["5"]["markup_ratio"] is None
    assert mart["5"]["cost_per_beneficiary"] is None


def test_null_specialty_gets_no_peers(spark, tiny, scratch):
    rows = [part_b_row("part_b_2022_run", 2022, f"S{i}", "A", "10", "5", str(100 + i), "125", "250", specialty=None) for i in range(5)]
    folder = write_folder(spark, scratch, tiny, rows, success_runs([2022]))
    for r in mart_ml_features(spark, folder).collect():
        assert r["specialty_avg_payment"] is None and r["payment_z_score"] is None
        assert r["is_high_cost_outlier"] is False


def test_constant_peers_give_no_z(spark, tiny, scratch):
    rows = [part_b_row("part_b_2022_run", 2022, f"C{i}", "A", "10", "5", "100", "125", "250") for i in range(5)]
    folder = write_folder(spark, scratch, tiny, rows, success_runs([2022]))
    for r in mart_ml_features(spark, folder).collect():
        assert r["payment_z_score"] is None and r["is_high_cost_outlier"] is False
        assert not math.isnan(r["specialty_avg_payment"])
