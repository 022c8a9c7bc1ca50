"""Guarded ratios: growth, z-scores and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of a group that differ by less than this share of their size are equal.
EQUAL_WITHIN = 1e-12


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL unless the denominator is > 0."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous, NULL unless previous > 0."""
    return F.when(previous > 0, (current.cast("double") - previous.cast("double")) / previous.cast("double"))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """(value - mean) / stddev, NULL unless the deviation is > 0."""
    return F.when(stddev > 0, (value.cast("double") - mean) / stddev)


def beyond(z: Column, k: float) -> Column:
    """|z| > k strictly; a NULL z is never beyond."""
    return F.coalesce(F.abs(z) > F.lit(float(k)), F.lit(False))


def deviation(value: Column) -> Column:
    """Sample deviation of a group (an aggregate): exactly 0 when all values are equal.

    Merging partial results of equal values can leave a tiny deviation, which
    would turn rounding noise into outliers. Means of equal amounts can differ in
    their last digit, so values that close count as equal.
    """
    spread = F.max(value) - F.min(value)
    noise = F.greatest(F.abs(F.max(value)), F.abs(F.min(value))) * EQUAL_WITHIN
    return F.when(spread > noise, F.stddev_samp(value)).when(F.count(value) > 1, F.lit(0.0))
