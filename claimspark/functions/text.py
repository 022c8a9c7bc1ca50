"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, case and accents stay.

    Blank text becomes '' rather than NULL, as in the staging layer.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)
