"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2 and not isinstance(value, tuple):
            pass
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if hasattr(value, "isoformat"):
        return value.replace(tzinfo=None).isoformat() if getattr(value, "tzinfo", None) else value.isoformat()
    return value


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    out = []
    for row in rel.fetchall():
        vals = []
        for i in idx:
            v = row[i]
            if isinstance(v, dict) and set(v) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def diff(got, want, limit=5):
    """Rows only in one side, as two lists (empty when the multisets agree)."""
    g, w = Counter(got), Counter(want)
    only_got = list((g - w).elements())[:limit]
    only_want = list((w - g).elements())[:limit]
    return only_got, only_want
