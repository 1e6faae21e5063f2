"""Row comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["trade_log", "candle_log", "feed_frames", "instruments", "watchlists",
          "snapshot_requests", "chart_views"]


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _norm(v):
    if hasattr(v, "timestamp"):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def keyed(rows, key, cols):
    out = {}
    for r in rows:
        k = tuple(_norm(r[c]) for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = tuple(_norm(r[c]) for c in cols)
    return out


def assert_same_rows(expected: dict, got: dict, rel=1e-9, name=""):
    missing = [k for k in expected if k not in got]
    extra = [k for k in got if k not in expected]
    assert not missing and not extra, f"{name}: missing {missing[:3]} extra {extra[:3]}"
    bad = [k for k in expected if not all(_close(a, b, rel) for a, b in zip(expected[k], got[k]))]
    assert not bad, f"{name}: {len(bad)} rows differ, e.g. {[(k, expected[k], got[k]) for k in bad[:2]]}"


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def spark_rows(df):
    return [r.asDict() for r in df.collect()]
