"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def normalise(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, places):
    """Equal but for numbers that lie on two sides of a rounding boundary."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, places) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1.5 * 10**-places
    return a == b


def assert_same(spark_df, duck_rows, places=6, columns=None):
    cols = columns or spark_df.columns
    got = normalise([tuple(r[c] for c in cols) for r in spark_df.collect()], places)
    want = normalise(duck_rows, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w or _close(g, w, places), f"first difference: {g} != {w}"
