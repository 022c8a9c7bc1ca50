"""Mistyped provider numbers and drift of features, on rows made up for the tests."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from claimspark.operators.profile import drift
from claimspark.operators.repair import npi_repairs, with_repaired_npis

VALID = "1234567893"
STAGED = "provider_npi string, provider_name string, provider_specialty string, provider_state string, total_services int, avg_medicare_payment decimal(18,2)"


def claims(spark, *reports):
    """One claim of 2 services at 1.50 per (npi, name, specialty, state)."""
    return spark.createDataFrame([(*report, 2, Decimal("1.50")) for report in reports], STAGED)


SLIPS = {
    "replaced": "1234567890",
    "left out": "123456789",
    "left out first": "234567893",
    "added": "12345678933",
    "added letter": "12345x67893",
    "swapped": "2134567893",
    "swapped last": "1234567839",
}
OTHERS = {"two replaced": "1234567001", "moved": "2345167893", "long": "9" * 500, "short": "1", "letters": "none"}


@pytest.mark.parametrize("typed, found", [(n, 1) for n in SLIPS.values()] + [(n, 0) for n in OTHERS.values()] + [("", 1)])
def test_single_slips_are_repaired(spark, typed, found):
    staged = claims(spark, (VALID, "Ames", "Cardiology", "CA"), (typed, "AMES", "cardiology", "CA"), (typed, "AMES", "cardiology", "CA"))
    row = npi_repairs(staged).first()
    assert (row.provider_npi, row.candidates, row.repaired_npi) == (typed, found, VALID if found else None)
    assert (row.claim_rows, str(row.total_payment)) == (2, "6.00")


def test_ambiguous_and_unknown_identities_stay(spark):
    # Two valid numbers, each one digit away from the typed one.
    one, other, typed = "1234567893", "1234567802", "1234567803"
    staged = claims(
        spark,
        (one, "Ames", "Cardiology", "CA"),
        (other, "Ames", "Cardiology", "CA"),
        (typed, "Ames", "Cardiology", "CA"),
        (typed, "Ames", "Cardiology", None),
        (typed, "Ames", "Cardiology", "NV"),
        (one, "Ames", "Cardiology", None),
    )
    repairs = npi_repairs(staged)
    assert {(r.provider_state, r.candidates, r.repaired_npi) for r in repairs.collect()} == {("CA", 2, None), (None, 0, None), ("NV", 0, None)}
    assert sorted(map(str, with_repaired_npis(staged, repairs).collect())) == sorted(map(str, staged.collect()))


def test_repaired_claims_keep_rows_and_columns(spark):
    staged = claims(spark, (VALID, "Ames", "Cardiology", "CA"), ("1234567839", "Ames", "Cardiology", "CA"), ("none", None, None, None))
    repaired = with_repaired_npis(staged, npi_repairs(staged))
    assert repaired.columns == staged.columns
    assert sorted(r.provider_npi for r in repaired.collect()) == [VALID, VALID, "none"]
    assert npi_repairs(staged.limit(0)).count() == 0


def test_drift_of_equal_moved_and_missing_values(spark):
    """Year 2 repeats year 1 in another order and number; year 3 lies above it; year 5 has no year before."""
    values = [float(v) for v in range(100)]
    rows = [(1, v) for v in values] + [(2, v) for v in values[::-1] * 2] + [(3, v + 1000) for v in values] + [(3, None)] * 100 + [(5, 1.0), (6, None)]
    found = {r.claim_year: r for r in drift(spark.createDataFrame(rows, "claim_year int, x double"), ["x"]).collect()}
    assert found.keys() == {2, 3}
    assert found[2].psi == pytest.approx(0, abs=1e-12) and found[2].null_share == 0
    low = 0.0001
    emptied = 9 * (low - 0.1) * math.log(low / 0.1)
    # Nine of the ten bins are empty in year 3: half of its values lie above all edges, half are missing.
    assert found[3].psi == pytest.approx(emptied + (0.5 - 0.1) * math.log(0.5 / 0.1) + (0.5 - low) * math.log(0.5 / low))
    assert found[3].null_share == 0.5
