"""Worked examples: small hand-built inputs with known answers."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wickline.operators import candles as C
from wickline.operators import decode as D
from wickline.operators import lateness as L
from wickline.operators import serving as V
from wickline.operators import store as S
from wickline.sources.logs import LOG_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def log_df(spark, rows):
    """Log records from ``(topic, partition, offset, broker_ms, value)``; dict values become JSON."""
    recs = []
    for topic, part, off, ms, value in rows:
        if isinstance(value, dict):
            value = json.dumps(value)
        raw = value.encode("utf-8") if isinstance(value, str) else value
        recs.append((topic, part, off, None, raw, ts(ms), 0))
    return spark.createDataFrame(recs, LOG_SCHEMA)


def trade(s, p, q, e, **extra):
    return {"e": "trade", "E": e, "s": s, "p": p, "q": q, **extra}


def candles_by_key(df):
    return {(r.symbol, r.interval, r.window_start): (r.window_end, r.open, r.high, r.low, r.close, r.volume)
            for r in df.collect()}


def test_reject_reasons_follow_check_order(spark):
    # Messages made up for the test; most are corrupted on purpose.
    bom = b"\xef\xbb\xbf" + json.dumps(trade("A", "1", "1", 5)).encode()
    rows = [
        ("trades.A", 0, 1, 1, '{"e":"trade","E":1,"s":"A"'),            # cut off
        ("trades.A", 0, 2, 1, bom),                                      # byte-order mark
        ("trades.A", 0, 3, 1, {"s": None, "p": "1", "q": "1", "E": 5}),  # null symbol
        ("trades.A", 0, 4, 1, {"s": 12, "p": "1", "q": "1", "E": 5}),    # numeric symbol
        ("trades.A", 0, 5, 1, trade("A", "NaN", "1", 5)),
        ("trades.A", 0, 6, 1, trade("A", "1,2", "1", 5)),
        ("trades.A", 0, 7, 1, trade("A", "", "1", 5)),
        ("trades.A", 0, 8, 1, trade("A", "1", "1", 5.5)),                # fractional E
        ("trades.A", 0, 9, 1, trade("A", 2.5, "1", "17")),               # valid variants
        ("trades.A", 0, 10, 1, '{"e":"trade","E":5,"s":"A","p":"Infinity","q":"1"}'),
        ("trades.A", 0, 11, 1, "n/a"),
        ("trades-dlq", 0, 12, 1, "garbage"),                             # other topic: ignored
    ]
    got = {r.offset: r.reason for r in D.trade_rejects(log_df(spark, rows)).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "missing_field", 4: "bad_symbol",
                   5: "bad_number", 6: "bad_number", 7: "bad_number", 8: "bad_time",
                   10: "bad_number", 11: "not_json"}
    ok = D.valid_trades(log_df(spark, rows)).collect()
    assert [(r.offset, r.price, r.event_ts) for r in ok] == [(9, 2.5, 17)]


def test_arrival_order_against_event_time(spark):
    # (offset = arrival, event_ts, price); one 1s window.
    rows = [("trades.A", 0, off, off, trade("A", str(p), "1", e)) for off, e, p in
            [(1, 10800, 5), (2, 10200, 3), (3, 10500, 4)]]
    t = D.valid_trades(log_df(spark, rows))
    arrival = candles_by_key(C.ohlcv(t, ["1s"]))[("A", "1s", 10000)]
    event = candles_by_key(C.ohlcv_event_time(t, ["1s"]))[("A", "1s", 10000)]
    assert (arrival[1], arrival[4]) == (5.0, 4.0)
    assert (event[1], event[4]) == (3.0, 5.0)


WATERMARK_ROWS = [  # (offset = arrival and price, broker ms, event_ts)
    (1, 1, 10500), (2, 2, 11100), (3, 3, 10600), (4, 4, 10700), (5, 5, 11900), (6, 6, 11200), (7, 7, 200000)]


def watermark_trades(spark):
    rows = [("trades.W", 0, off, ms, trade("W", str(off), "1", e)) for off, ms, e in WATERMARK_ROWS]
    return D.valid_trades(log_df(spark, rows))


def test_plain_batch_counts_every_trade(spark):
    got = candles_by_key(C.ohlcv(watermark_trades(spark)))
    assert got[("W", "1s", 10000)][1::3] == (1.0, 4.0) and got[("W", "1s", 10000)][5] == 3.0
    assert (got[("W", "1s", 11000)][1], got[("W", "1s", 11000)][4], got[("W", "1s", 11000)][5]) == (2.0, 6.0, 3.0)
    assert (got[("W", "1m", 0)][1], got[("W", "1m", 0)][4], got[("W", "1m", 0)][5]) == (1.0, 6.0, 6.0)


def test_trades_dealt_by_hour_give_the_same_candles(spark):
    # Event times at the borders of hours, also before 1970; windows of 7 minutes and of a day reach over hours.
    times = [-3600001, -3600000, -3599999, -1, 0, 1, 3599999, 3600000, 7200000]
    t = D.valid_trades(log_df(spark, [("trades.H", 0, i, i, trade("H", str(i + 1), "1", e)) for i, e in enumerate(times)]))
    for intervals in (["1s", "1m", "1h"], ["7m", "1h"], ["1d"]):
        for candles in (C.ohlcv, C.ohlcv_event_time):
            expected = candles_by_key(candles(t, intervals))
            assert candles_by_key(candles(C.by_hour(t, 5), intervals)) == expected and len(expected) > 1


def test_watermark_replay_drops_late_trades_per_interval(spark):
    marked = L.mark_late(watermark_trades(spark), delay_ms=100)
    late = sorted((r.offset, r.interval) for r in marked.where("late").collect())
    assert late == [(3, "1s"), (4, "1s")]
    on_time = C.replay_aggregate(marked.where(~F.col("late")))
    got = candles_by_key(on_time)
    assert (got[("W", "1s", 10000)][1], got[("W", "1s", 10000)][4], got[("W", "1s", 10000)][5]) == (1.0, 1.0, 1.0)
    assert (got[("W", "1m", 0)][1], got[("W", "1m", 0)][4], got[("W", "1m", 0)][5]) == (1.0, 6.0, 6.0)


def candle_msg(ws, close, interval="1s", symbol="S"):
    L_ = {"1s": 1000, "1m": 60000, "1h": 3600000, "5m": 300000}[interval]
    return {"symbol": symbol, "interval": interval, "window_start": ws, "window_end": ws + L_,
            "open": 1.0, "high": max(1.0, close), "low": 1.0, "close": close, "volume": 1.0}


def duplicate_log(spark):
    writes = [(1, 1000, 10.0), (2, 2000, 20.0), (3, 2000, 20.0), (4, 1000, 11.0)]
    return log_df(spark, [("candles.1s", 0, off, off, candle_msg(ws, c)) for off, ws, c in writes])


def test_first_write_last_write_history_and_current(spark):
    c = D.valid_candles(duplicate_log(spark))
    first = {r.window_start: r.close for r in S.keep_first_write(c).collect()}
    last = {r.window_start: r.close for r in S.keep_last_write(c).collect()}
    assert first == {1000: 10.0, 2000: 20.0}
    assert last == {1000: 11.0, 2000: 20.0}
    hist = sorted((r.window_start, r.close) for r in
                  S.candle_history(D.valid_candles(duplicate_log(spark), keep_text=True)).collect())
    assert hist == [(1000, 10.0), (1000, 11.0), (2000, 20.0)]
    cur = S.current_candle(c).collect()
    assert [(r.window_start, r.close) for r in cur] == [(1000, 11.0)]


def test_retention_is_a_time_span_from_the_newest_window(spark):
    rows = [("candles.1s", 0, i, i, candle_msg(ws, 1.0)) for i, ws in enumerate([49000, 50000, 200000])]
    kept = S.apply_retention(S.keep_first_write(D.valid_candles(log_df(spark, rows))))
    assert sorted(r.window_start for r in kept.collect()) == [50000, 200000]


def test_ragged_snapshot(spark):
    samples = [("A", "1s", "open", ws, 1.0) for ws in (1000, 2000, 3000)]
    samples += [("A", "1s", f, ws, 2.0) for f in ("high", "low", "close", "volume") for ws in (1000, 2000)]
    store = spark.createDataFrame(samples, "symbol string, interval string, field string, window_start bigint, value double")
    req = spark.createDataFrame([(1, ["A", "A", "B"], 2)], "request_id bigint, symbols array<string>, count int")
    got = {(r.symbol, r.interval): r.candles for r in V.snapshot(req, store).collect()}
    assert set(got) == {(s, i) for s in "AB" for i in ("1s", "1m", "1h")}
    a = [tuple(c) for c in got[("A", "1s")]]
    assert a == [(1000, None, 2.0, 2.0, 2.0, 2.0), (2000, 1.0, 2.0, 2.0, 2.0, 2.0),
                 (3000, 1.0, None, None, None, None)]
    assert all(got[k] == [] for k in got if k != ("A", "1s"))
    bad = spark.createDataFrame([(2, ["A"], 0)], "request_id bigint, symbols array<string>, count int")
    assert V.snapshot(bad, store).count() == 0


def test_chart_points_direction(spark):
    c = spark.createDataFrame([("A", "1m", 60500, 2.0, 3.0, 1.0, 2.0), ("A", "1m", 120000, 2.0, 3.0, 1.0, 1.5)],
                              "symbol string, interval string, window_start bigint, open double, high double, low double, close double")
    got = [(r.time, r.direction) for r in V.chart_points(c).orderBy("time").collect()]
    assert got == [(60, "up"), (120, "down")]


def test_chart_filter_keeps_one_symbol_at_chosen_intervals(spark):
    c = spark.createDataFrame([("A", "1m"), ("A", "5m"), ("a", "1m"), ("B", "1h"), ("A", "1h")],
                              "symbol string, interval string")
    got = sorted(tuple(r) for r in V.filter_candles(c, "A").collect())
    assert got == [("A", "1h"), ("A", "1m")]
