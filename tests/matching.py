"""Order-insensitive comparison of result rows from two engines.

Rows are compared as multisets. Doubles are compared with a relative tolerance,
since the engines sum floating point values in different orders; decimals,
integers, text, booleans and timestamps must be equal.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.4g}")))
        elif isinstance(v, bool):
            key.append((2, int(v)))
        elif isinstance(v, (int, Decimal)):
            key.append((3, float(v)))
        elif isinstance(v, (datetime, date)):
            key.append((4, v.isoformat()))
        else:
            key.append((5, repr(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(left, right, rel: float = 1e-9, limit: int = 5):
    """Return (ok, message) comparing two iterables of row tuples as multisets."""
    lrows = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    rrows = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(lrows) != len(rrows):
        return False, f"row counts differ: {len(lrows)} != {len(rrows)}"
    bad = []
    for a, b in zip(lrows, rrows):
        if len(a) != len(b) or not all(_same(x, y, rel) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= limit:
                break
    if bad:
        lines = "\n".join(f"  left : {a}\n  right: {b}" for a, b in bad)
        return False, f"{len(bad)}+ rows differ:\n{lines}"
    return True, "ok"
