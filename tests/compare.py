"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def norm_value(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v != 0 and abs(v) >= 1e6:
            return float(f"{v:.{places + 3}g}")
        return round(v, places) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    return v


def norm_rows(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm_value(v, places) for v in r) for r in rows)


def assert_same_rows(actual, expected, places: int = 6) -> None:
    a, e = norm_rows(actual, places), norm_rows(expected, places)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
    )
