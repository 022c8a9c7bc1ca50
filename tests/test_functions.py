"""Column functions: number parsing, surrogate keys and NPI validation."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from claimspark.functions import fits_amount, fits_count, npi_check_digit_ok, parse_amount, parse_count, surrogate_key


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_count_parsing(spark):
    cases = {
        "12.5": 13, "-12.5": -13, " 12 ": 12, "57.3": 57, "1,204": None, "abc": None, "N/A": None, "*": None,
        "": None, None: None, "0": 0, "007": 7, "+5": 5, "5.": None, ".5": None, "2147483647": 2147483647,
        "2147483648": None, "2147483647.5": None, "-2147483648.4": -2147483648,
    }
    rows = one_column(spark, list(cases)).select("v", parse_count("v").alias("c"), fits_count("v").alias("f")).collect()
    for r in rows:
        assert r["c"] == cases[r["v"]], r
        assert r["f"] == (cases[r["v"]] is not None)


def test_amount_parsing(spark):
    cases = {
        "12.345": Decimal("12.35"), "12.3449": Decimal("12.34"), "-0.005": Decimal("-0.01"), "$12.00": None, "n/a": None,
        "9999999999999999.994": Decimal("9999999999999999.99"), "9999999999999999.995": None, "0": Decimal("0.00"),
    }
    rows = one_column(spark, list(cases)).select("v", parse_amount("v").alias("a"), fits_amount("v").alias("f")).collect()
    for r in rows:
        assert r["a"] == cases[r["v"]], r
        assert r["f"] == (cases[r["v"]] is not None)


def reference_key(values):
    text = "".join("N;" if v is None else f"{len(str(v))}:{v};" for v in values)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


# Made-up key tuples for the test, including separators, accents and NULLs.
TEXT = st.one_of(st.none(), st.text(alphabet="ab;:é1 ", max_size=6))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=8))
def test_surrogate_key_matches_definition(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select("a", "b", surrogate_key("a", "b").alias("k")).collect()
    for r in got:
        assert r["k"] == reference_key([r["a"], r["b"]])


def test_surrogate_key_separates_null_and_empty(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("a;b", "c"), ("a", "b;c")], "a string, b string")
    keys = [r["k"] for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert len(set(keys)) == 4


def luhn_ok(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2 == 1:
            d *= 2
            d = d - 9 if d > 9 else d
        total += d
    return total % 10 == 0


def test_npi_check_digit(spark):
    npis = ["1234567893", "1234567890", "123456789", "12345678901", "abcdefghij", "", "1245319599"]
    rows = one_column(spark, npis).select("v", npi_check_digit_ok("v").alias("ok")).collect()
    for r in rows:
        expected = len(r["v"]) == 10 and r["v"].isdigit() and luhn_ok("80840" + r["v"])
        assert r["ok"] == expected, r


def test_column_validation(spark, tiny):
    import pytest

    from claimspark.operators.contracts import SchemaValidationError, validate_columns
    from claimspark.session import read_table

    contract = read_table(spark, tiny, "column_contract")
    required = ["rndrng_npi", "rndrng_prvdr_type", "rndrng_prvdr_state_abrvtn", "hcpcs_cd", "tot_srvcs", "avg_mdcr_pymt_amt"]
    assert validate_columns(required + ["extra_col"], contract, "part_b") == ["extra_col"]
    assert validate_columns([c.upper() for c in required], contract, "part_b") == []
    with pytest.raises(SchemaValidationError) as err:
        validate_columns(["rndrng_npi", "hcpcs_cd"], contract, "part_b")
    assert err.value.missing == sorted(["avg_mdcr_pymt_amt", "rndrng_prvdr_state_abrvtn", "rndrng_prvdr_type", "tot_srvcs"])
    with pytest.raises(ValueError):
        validate_columns(required, contract, "part_c")
