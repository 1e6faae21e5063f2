"""Plain-Python statements of the rules, used as test oracles.

Everything here runs row by row on small inputs; it restates what a job must
return without any Spark, so a job can be compared with it exactly.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

DECIMAL_STRING = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
DIGITS = re.compile(r"^[0-9]+$")
INT64 = (-(2**63), 2**63 - 1)
INTERVALS = {"1s": 1000, "1m": 60000, "1h": 3600000}


def load_json_object(raw):
    """The parsed object, or None when the bytes are not UTF-8 JSON of an object."""
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8") if isinstance(raw, (bytes, bytearray)) else raw
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _finite_number_or_numeric_string(x):
    if _is_num(x):
        return math.isfinite(float(x))
    if isinstance(x, str) and DECIMAL_STRING.match(x):
        return math.isfinite(float(x))
    return False


def _int_or_digits(x):
    if isinstance(x, int) and not isinstance(x, bool):
        return INT64[0] <= x <= INT64[1]
    if isinstance(x, str) and DIGITS.match(x):
        return int(x) <= INT64[1]
    return False


def trade_reason(raw):
    o = load_json_object(raw)
    if o is None:
        return "not_json"
    if any(o.get(k) is None for k in ("s", "p", "q", "E")):
        return "missing_field"
    if not isinstance(o["s"], str):
        return "bad_symbol"
    if not (_finite_number_or_numeric_string(o["p"]) and _finite_number_or_numeric_string(o["q"])):
        return "bad_number"
    if not _int_or_digits(o["E"]):
        return "bad_time"
    return None


def decode_trade(raw):
    if trade_reason(raw) is not None:
        return None
    o = load_json_object(raw)
    return o["s"], float(o["p"]), float(o["q"]), int(o["E"])


def distinct_records(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def trades_of(log_rows):
    """Decoded trades: dicts with topic, partition, offset, ts (micros), symbol, price, size, event_ts."""
    out = []
    for r in distinct_records(x for x in log_rows if x["topic"].startswith("trades.")):
        d = decode_trade(r["value"])
        if d is None:
            continue
        out.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                        ts=r["ts"], symbol=d[0], price=d[1], size=d[2], event_ts=d[3]))
    return out


def arrival(t):
    return (t["ts"], t["topic"], t["offset"], t["partition"])


def candles(trades, intervals=INTERVALS, order=arrival):
    groups = defaultdict(list)
    for t in trades:
        for lab, L in intervals.items():
            ws = t["event_ts"] - t["event_ts"] % L
            groups[(t["symbol"], lab, ws, L)].append(t)
    out = {}
    for (sym, lab, ws, L), ts in groups.items():
        ts = sorted(ts, key=order)
        out[(sym, lab, ws)] = (ws + L, ts[0]["price"], max(t["price"] for t in ts),
                               min(t["price"] for t in ts), ts[-1]["price"], sum(t["size"] for t in ts))
    return out


def late_flags(trades, intervals=INTERVALS, delay=100):
    """{(record id, interval): (late, watermark)} replaying arrival order."""
    res = {}
    m = None
    for t in sorted(trades, key=arrival):
        for lab, L in intervals.items():
            we = t["event_ts"] - t["event_ts"] % L + L
            wm = None if m is None else m - delay
            res[((t["topic"], t["partition"], t["offset"]), lab)] = (wm is not None and we <= wm, wm)
        m = t["event_ts"] if m is None else max(m, t["event_ts"])
    return res


def candle_check(o, require_end=True, intervals=None):
    """Decoded candle tuple when ``o`` (parsed object) is a valid candle, else None."""
    if o is None:
        return None
    keys = ["symbol", "interval", "window_start", "open", "high", "low", "close", "volume"]
    if require_end:
        keys.append("window_end")
    if any(o.get(k) is None for k in keys):
        return None
    if not (isinstance(o["symbol"], str) and isinstance(o["interval"], str)):
        return None
    for k in ("window_start", "window_end") if require_end else ("window_start",):
        if not (isinstance(o[k], int) and not isinstance(o[k], bool) and INT64[0] <= o[k] <= INT64[1]):
            return None
    for k in ("open", "high", "low", "close", "volume"):
        if not (_is_num(o[k]) and math.isfinite(float(o[k]))):
            return None
    if intervals is not None and o["interval"] not in intervals:
        return None
    we = o.get("window_end") if require_end else None
    return (o["symbol"], o["interval"], o["window_start"], we,
            float(o["open"]), float(o["high"]), float(o["low"]), float(o["close"]), float(o["volume"]))


def candle_reason(raw, intervals=tuple(INTERVALS)):
    o = load_json_object(raw)
    if o is None:
        return "not_json"
    keys = ["symbol", "interval", "window_start", "window_end", "open", "high", "low", "close", "volume"]
    if any(o.get(k) is None for k in keys):
        return "missing_field"
    if candle_check(o, True, None) is None:
        return "bad_type"
    if o["interval"] not in intervals:
        return "unknown_interval"
    return None
