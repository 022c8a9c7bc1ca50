"""Parsing of numeric text from raw extracts.

Raw counts and amounts arrive as text: '57', ' 12 ', '57.3', '1,204', '$12.00',
'N/A'. A number is, once surrounding spaces are gone, an optional sign, digits,
and optionally a dot and more digits. Anything else is not a number.

A number is read exactly as a decimal (no binary floating point on the way) and
rounded half away from zero:

* counts to a whole number; they fit when it lies in the 32-bit signed range
  ('12.5' gives 13, '-12.5' gives -13);
* amounts to cents; they fit ``decimal(18,2)`` when the rounded value has at
  most 16 integer digits.

A value that is not a number or does not fit parses to NULL. Everything is a
built-in expression (``rlike`` and ``try_cast``), evaluated in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col: Column | str) -> Column:
    """True when the text (spaces trimmed) is a plain decimal number; NULL stays NULL."""
    return F.trim(_c(col)).rlike(NUMBER_PATTERN)


def _whole(col: Column | str) -> Column:
    """The number rounded half away from zero to a whole decimal, NULL when not a number
    (or beyond 38 digits)."""
    text = F.trim(_c(col))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,0)"))


def parse_count(col: Column | str) -> Column:
    """Count text to ``int``, rounded half away from zero; NULL when it does not fit."""
    value = _whole(col)
    return F.when(value.between(_INT_MIN, _INT_MAX), value.cast("int"))


def fits_count(col: Column | str) -> Column:
    """True when the text is a number whose rounded value fits a 32-bit int."""
    return F.coalesce(_whole(col).between(_INT_MIN, _INT_MAX), F.lit(False))


def parse_amount(col: Column | str) -> Column:
    """Amount text to ``decimal(18,2)``, rounded half away from zero; NULL when it does not fit."""
    text = F.trim(_c(col))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(18,2)"))


def fits_amount(col: Column | str) -> Column:
    """True when the text is a number that rounds into ``decimal(18,2)``."""
    return F.coalesce(parse_amount(col).isNotNull(), F.lit(False))


def parse_typed(col: Column | str, staged_type: str) -> Column:
    """Parse raw text to a staged type name: 'int', 'decimal(18,2)' or 'string'."""
    if staged_type == "int":
        return parse_count(col)
    if staged_type == "decimal(18,2)":
        return parse_amount(col)
    return F.trim(_c(col))


def fits_type(col: Column | str, staged_type: str) -> Column:
    """True when non-NULL raw text fits a staged type; strings always fit."""
    if staged_type == "int":
        return fits_count(col)
    if staged_type == "decimal(18,2)":
        return fits_amount(col)
    return F.lit(True)
