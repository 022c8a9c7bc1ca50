"""Column functions shared by the operators: parsing, keys, checks and ratios.

All of them build JVM-side expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from claimspark.functions.numbers import (
    fits_amount,
    fits_count,
    is_number,
    parse_amount,
    parse_count,
)
from claimspark.functions.text import trim_spaces
from claimspark.functions.keys import npi_check_digit_ok, surrogate_key
from claimspark.functions.ratios import growth, safe_ratio, z_score

__all__ = [
    "fits_amount",
    "fits_count",
    "growth",
    "is_number",
    "npi_check_digit_ok",
    "parse_amount",
    "parse_count",
    "safe_ratio",
    "surrogate_key",
    "trim_spaces",
    "z_score",
]
