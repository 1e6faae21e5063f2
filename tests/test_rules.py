"""Jobs against plain-Python statements of their rules, on the odd tables
(nulls, repeated rows, repeated keys, corrupt messages)."""

import json
import math
import statistics
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute as B
from conftest import data_dir
from helpers import assert_same_rows
from wickline.plans import feed_jobs, indicator_jobs, store_jobs, trade_jobs

SCALE = "odd"


def read(name):
    t = pq.read_table(f"{data_dir(SCALE)}/{name}.parquet")
    rows = t.to_pylist()
    if "timestamp" in t.column_names:
        for r, us in zip(rows, t.column("timestamp").cast(pa.int64()).to_pylist()):
            r["ts"] = us
    return rows


@pytest.fixture(scope="module")
def trades():
    return B.trades_of(read("trade_log"))


@pytest.fixture(scope="module")
def candle_recs():
    return B.distinct_records(r for r in read("candle_log") if r["topic"].startswith("candles."))


def pub(r):
    return (r["ts"], r["topic"], r["offset"], r["partition"])


def first_write(recs, require_end=True, intervals=None):
    best = {}
    for r in recs:
        d = B.candle_check(B.load_json_object(r["value"]), require_end=require_end, intervals=intervals)
        if d and (d[:3] not in best or pub(r) < best[d[:3]][0]):
            best[d[:3]] = (pub(r), d, r)
    return best


def retention(store):
    newest = defaultdict(lambda: -(10**30))
    for s, i, ws in store:
        newest[(s, i)] = max(newest[(s, i)], ws)
    return {k: v for k, v in store.items() if k[2] >= newest[k[:2]] - 150 * B.INTERVALS[k[1]]}


def candle_rows(df):
    return {(r.symbol, r.interval, r.window_start): (r.window_end, r.open, r.high, r.low, r.close, r.volume)
            for r in df.collect()}


def test_trade_reasons(spark):
    recs = B.distinct_records(r for r in read("trade_log") if r["topic"].startswith("trades."))
    exp = {(r["topic"], r["partition"], r["offset"]): (B.trade_reason(r["value"]),) for r in recs}
    exp = {k: v for k, v in exp.items() if v[0]}
    got = {(r.topic, r.partition, r.offset): (r.reason,) for r in feed_jobs.validate_trades(spark, data_dir(SCALE)).collect()}
    assert_same_rows(exp, got, name="validate_trades")


def test_decoded_trades(spark, trades):
    exp = {(t["topic"], t["partition"], t["offset"]): (t["symbol"], t["price"], t["size"], t["event_ts"]) for t in trades}
    got = {(r.topic, r.partition, r.seq): (r.symbol, r.price, r.size, r.event_ts)
           for r in feed_jobs.decode_trades(spark, data_dir(SCALE)).collect()}
    assert_same_rows(exp, got, name="decode_trades")


def test_candle_families(spark, trades):
    base = data_dir(SCALE)
    full = B.candles(trades)
    assert_same_rows(full, candle_rows(trade_jobs.backfill_candles(spark, base)), name="backfill")
    m = max(t["event_ts"] for t in trades)
    assert_same_rows({k: v for k, v in full.items() if v[0] <= m - 100},
                     candle_rows(trade_jobs.closed_candles(spark, base)), name="closed")
    event = B.candles(trades, order=lambda t: (t["event_ts"],) + B.arrival(t))
    assert_same_rows(event, candle_rows(trade_jobs.candles_event_time_order(spark, base)), name="event order")
    coarse = B.candles(trades, {"1m": 60000, "1h": 3600000})
    assert_same_rows(coarse, candle_rows(trade_jobs.merge_candles(spark, base)), name="merge")
    five = B.candles(trades, {"5m": 300000})
    assert_same_rows(five, candle_rows(trade_jobs.custom_interval_candles(spark, base)), name="5m")


def test_late_trades_and_replay(spark, trades):
    base = data_dir(SCALE)
    flags = B.late_flags(trades)
    by_id = {(t["topic"], t["partition"], t["offset"]): t for t in trades}
    late = {rid + (lab,): (wm,) for (rid, lab), (is_late, wm) in flags.items() if is_late}
    got = {(r.topic, r.partition, r.offset, r.interval): (r.watermark,)
           for r in trade_jobs.late_trades(spark, base).collect()}
    assert_same_rows(late, got, name="late_trades")
    counts, lates = Counter(), Counter()
    for (rid, lab), (is_late, _) in flags.items():
        counts[(by_id[rid]["symbol"], lab)] += 1
        lates[(by_id[rid]["symbol"], lab)] += is_late
    got = {(r.symbol, r.interval): (r.trades, r.late) for r in trade_jobs.late_trade_counts(spark, base).collect()}
    assert_same_rows({k: (counts[k], lates[k]) for k in counts}, got, name="late counts")
    m = max(t["event_ts"] for t in trades)
    exp = {}
    for lab, length in B.INTERVALS.items():
        on_time = [t for t in trades if not flags[((t["topic"], t["partition"], t["offset"]), lab)][0]]
        exp.update({k: v for k, v in B.candles(on_time, {lab: length}).items() if v[0] <= m - 100})
    assert_same_rows(exp, candle_rows(trade_jobs.replay_candles(spark, base)), name="replay")


def test_revisions_and_history(spark, candle_recs):
    base = data_dir(SCALE)
    groups, hist = defaultdict(list), defaultdict(set)
    for r in candle_recs:
        d = B.candle_check(B.load_json_object(r["value"]))
        if d:
            groups[d[:3]].append((pub(r), d))
            hist[d[:2]].add((d[2], r["value"], d))
    exp = {}
    for k, lst in groups.items():
        versions = {d[3:] for _, d in lst}
        if len(versions) >= 2:
            lst.sort()
            exp[k] = (len(lst), len(versions), lst[0][1][7], lst[-1][1][7])
    got = {(r.symbol, r.interval, r.window_start): (r.records, r.versions, r.first_close, r.last_close)
           for r in store_jobs.candle_revisions(spark, base).collect()}
    assert_same_rows(exp, got, name="revisions")
    exp = {}
    for k, entries in hist.items():
        for ws, val, d in sorted(entries, key=lambda x: (x[0], x[1]), reverse=True)[:500]:
            exp[k + (val.decode(),)] = d[2:]
    got = {(r.symbol, r.interval, r.value): (r.window_start, r.window_end, r.open, r.high, r.low, r.close, r.volume)
           for r in store_jobs.candle_history(spark, base).collect()}
    assert_same_rows(exp, got, name="history")


def test_candle_reasons(spark, candle_recs):
    exp = {(r["topic"], r["partition"], r["offset"]): (B.candle_reason(r["value"]),) for r in candle_recs}
    exp = {k: v for k, v in exp.items() if v[0]}
    got = {(r.topic, r.partition, r.offset): (r.reason,)
           for r in store_jobs.validate_candle_messages(spark, data_dir(SCALE)).collect()}
    assert_same_rows(exp, got, name="validate candles")


def test_frames(spark):
    base = data_dir(SCALE)
    exp = {}
    for r in read("feed_frames"):
        try:
            o = json.loads(r["value"].strip())
        except ValueError:
            continue
        if isinstance(o, dict) and isinstance(o.get("data"), dict):
            exp[(r["conn_id"], r["frame_no"])] = (o["stream"] if isinstance(o.get("stream"), str) else None, o["data"])
    got = {(r.conn_id, r.frame_no): (r.stream, json.loads(r.payload)) for r in feed_jobs.unwrap_frames(spark, base).collect()}
    assert_same_rows(exp, got, name="unwrap")
    subs = {i["symbol"].lower() for i in read("instruments") if i["subscribed"]}
    exp = {k: ("trades." + d["s"], d["s"], d) for k, (_, d) in exp.items()
           if isinstance(d.get("s"), str) and d["s"].lower() in subs}
    got = {(r.conn_id, r.frame_no): (r.topic, r.key, json.loads(r.value))
           for r in feed_jobs.ingest_trade_feed(spark, base).collect()}
    assert_same_rows(exp, got, name="ingest")


def test_feed_quality_and_republished(spark):
    base = data_dir(SCALE)
    recs = B.distinct_records(r for r in read("trade_log") if r["topic"].startswith("trades."))
    groups = defaultdict(list)
    for r in recs:
        groups[(r["topic"], r["partition"], r["value"])].append(r)
    quality = defaultdict(lambda: [0, 0, 0, 0])
    republished = {}
    for (topic, part, _), lst in groups.items():
        lst.sort(key=lambda r: r["offset"])
        if len(lst) > 1:
            republished[(topic, part, lst[0]["offset"])] = (lst[-1]["offset"], len(lst), lst[0]["ts"], lst[-1]["ts"])
        for i, r in enumerate(lst):
            c = quality[(topic, r["ts"] // 3_600_000_000)]
            c[0] += 1
            c[1] += B.trade_reason(r["value"]) is None
            c[3] += i > 0
    for c in quality.values():
        c[2] = c[0] - c[1]
    got = {(r.topic, int(r.hour.timestamp()) // 3600): (r.records, r.valid, r.rejected, r.republished)
           for r in feed_jobs.trade_feed_quality(spark, base).collect()}
    assert_same_rows({k: tuple(v) for k, v in quality.items()}, got, name="feed quality")
    got = {(r.topic, r.partition, r.first_offset): (r.last_offset, r.copies, round(r.first_timestamp.timestamp() * 1e6),
                                                   round(r.last_timestamp.timestamp() * 1e6))
           for r in feed_jobs.republished_trades(spark, base).collect()}
    assert_same_rows(republished, got, name="republished")


def test_approximate_statistics_stay_within_bounds(spark, trades):
    base = data_dir(SCALE)
    sizes = defaultdict(list)
    for t in trades:
        sizes[(t["symbol"], t["event_ts"] - t["event_ts"] % 3600000)].append(t["size"])
    got = {(r.symbol, r.hour_start): r for r in feed_jobs.approx_size_quantiles(spark, base).collect()}
    assert set(got) == set(sizes)
    for k, s in sizes.items():
        s.sort()
        n = len(s)
        assert got[k].trades == n
        for q, v in ((0.5, got[k].p50_size), (0.99, got[k].p99_size)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)
    users = defaultdict(set)
    for w in read("watchlists"):
        for sym in {x.strip().upper() for x in (w["symbols"] or []) if x is not None}:
            users[sym].add((w["watchlist_id"], w["user_id"]))
    got = {r.symbol: (r.lists, r.approx_users) for r in feed_jobs.approx_watchers_per_symbol(spark, base).collect()}
    assert set(got) == set(users)
    for sym, entries in users.items():
        exact = len({u for _, u in entries})
        assert got[sym][0] == len(entries)
        assert abs(got[sym][1] - exact) <= max(1, 0.05 * exact)


def test_indicators(spark, candle_recs):
    base = data_dir(SCALE)
    store = {k: v[1] for k, v in first_write(candle_recs, False, tuple(B.INTERVALS)).items()}
    series = defaultdict(list)
    for k, d in store.items():
        series[k[:2]].append((k[2], d[7]))
    boll, macd, rsi = {}, {}, {}

    def ema(xs, n):
        a, out, e = 2 / (n + 1), [], None
        for x in xs:
            e = x if e is None else a * x + (1 - a) * e
            out.append(e)
        return out

    for sk, lst in series.items():
        lst.sort()
        closes = [c for _, c in lst]
        fast, slow = ema(closes, 12), ema(closes, 26)
        line = [a - b for a, b in zip(fast, slow)]
        sig = ema(line, 9)
        g = l_ = None
        for i, (ws, c) in enumerate(lst):
            if i >= 19:
                w = closes[i - 19:i + 1]
                mid, sd = sum(w) / 20, statistics.pstdev(w)
                boll[sk + (ws,)] = (c, mid, mid + 2 * sd, mid - 2 * sd)
            else:
                boll[sk + (ws,)] = (c, None, None, None)
            macd[sk + (ws,)] = (c, fast[i], slow[i], line[i], sig[i], line[i] - sig[i])
            t = i + 1
            if t == 15:
                ch = [closes[j] - closes[j - 1] for j in range(1, 15)]
                g, l_ = sum(max(x, 0) for x in ch) / 14, sum(max(-x, 0) for x in ch) / 14
            elif t > 15:
                ch = closes[i] - closes[i - 1]
                g, l_ = (13 * g + max(ch, 0)) / 14, (13 * l_ + max(-ch, 0)) / 14
            rsi[sk + (ws,)] = (c, None if t < 15 else (50.0 if g + l_ == 0 else 100 * g / (g + l_)))
    got = {(r.symbol, r.interval, r.window_start): (r.close, r.mid, r.upper, r.lower)
           for r in indicator_jobs.bollinger_bands(spark, base).collect()}
    assert_same_rows(boll, got, rel=1e-9, name="bollinger")
    got = {(r.symbol, r.interval, r.window_start): (r.close, r.ema_fast, r.ema_slow, r.macd, r.signal, r.hist)
           for r in indicator_jobs.macd(spark, base).collect()}
    assert_same_rows(macd, got, rel=1e-9, name="macd")
    got = {(r.symbol, r.interval, r.window_start): (r.close, r.rsi) for r in indicator_jobs.rsi(spark, base).collect()}
    assert_same_rows(rsi, got, rel=1e-9, name="rsi")
