"""Identifier functions: surrogate keys and NPI validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the health-industry issuer code that the NPI check digit covers.
NPI_LUHN_PREFIX = "80840"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values, each written as 'N;' when NULL, else '<len>:<value>;'.

    Length prefixes keep values with separators apart ('a;b' + 'c' differs from
    'a' + 'b;c') and NULL differs from ''. Lengths count Unicode code points.
    """
    parts = []
    for col in cols:
        text = _c(col).cast("string")
        parts.append(
            F.when(text.isNull(), F.lit("N;")).otherwise(F.concat(F.char_length(text).cast("string"), F.lit(":"), text, F.lit(";")))
        )
    return F.md5(F.concat(*parts).cast("binary"))


def npi_is_ten_digits(col: Column | str) -> Column:
    return _c(col).rlike(r"^[0-9]{10}\z")


def npi_check_digit_ok(col: Column | str) -> Column:
    """Luhn check over '80840' followed by the ten NPI digits (the last is the check digit).

    Only meaningful for ten-digit text; other input gives false.
    """
    return F.when(npi_is_ten_digits(col), F.call_function("luhn_check", F.concat(F.lit(NPI_LUHN_PREFIX), _c(col)))).otherwise(F.lit(False))
