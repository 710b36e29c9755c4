import datetime as dt
import math
from collections import Counter


def norm(v):
    """Comparable form of a cell: floats rounded, NaN as a marker, rows as tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4) if abs(v) < 1e6 else float(f"{v:.7g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(actual, expected, limit=5):
    a, e = bag(actual), bag(expected)
    if a != e:
        missing = list((e - a).items())[:limit]
        extra = list((a - e).items())[:limit]
        raise AssertionError(f"rows differ: {sum((e - a).values())} missing e.g. {missing}; {sum((a - e).values())} extra e.g. {extra}")
