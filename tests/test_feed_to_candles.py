"""Jobs that go from feed and logs to candles, against plain Python on the odd tables and on rows made up here."""

import bisect
import datetime as dt
import json
import re
from collections import defaultdict

import pytest

import brute as B
from conftest import data_dir
from helpers import assert_same_rows
from test_rules import candle_rows, read
from wickline.operators.gaps import candle_gaps
from wickline.operators.running import following, numbered, running
from wickline.plans import feed_jobs, pipeline_jobs, trade_jobs
from wickline.session import new_checkpoint_path
from wickline.sources.logs import LOG_SCHEMA
from wickline.sources.publications import committed, publish, published

SCALE = "odd"


def micros(value):
    return round((value - dt.datetime(1970, 1, 1, tzinfo=value.tzinfo)) / dt.timedelta(microseconds=1))


def replayed(trades):
    """Closed candles of the on-time trades, and all late trades by candle."""
    late, flags = defaultdict(int), B.late_flags(trades)
    on_time = {i: [t for t in trades if not flags[(t["topic"], t["partition"], t["offset"]), i][0]] for i in B.INTERVALS}
    end = max(t["event_ts"] for t in trades) - 100
    out = {k: v for i in B.INTERVALS for k, v in B.candles(on_time[i], {i: B.INTERVALS[i]}).items() if v[0] <= end}
    for t in trades:
        for i, length in B.INTERVALS.items():
            if flags[(t["topic"], t["partition"], t["offset"]), i][0]:
                late[t["symbol"], i, t["event_ts"] - t["event_ts"] % length] += 1
    return out, late


def test_frames_become_candles_through_the_log(spark):
    served = {r["symbol"].lower() for r in read("instruments") if r["subscribed"]}
    trades, seen = [], defaultdict(int)
    for r in sorted(read("feed_frames"), key=lambda r: (r["received_at"], r["conn_id"], r["frame_no"])):
        frame = B.load_json_object(r["value"].strip(" \t\r\n"))
        data = frame.get("data") if frame else None
        if isinstance(data, dict) and isinstance(data.get("s"), str) and data["s"].lower() in served:
            seen[data["s"]] += 1
            trade = B.decode_trade(json.dumps(data))
            if trade:
                trades.append(dict(topic=f"{r['conn_id']:020d}", partition=0, offset=r["frame_no"], ts=micros(r["received_at"]),
                                   symbol=trade[0], price=trade[1], size=trade[2], event_ts=trade[3]))
    out = new_checkpoint_path(spark, "test-feed")
    got = candle_rows(pipeline_jobs.frames_to_candles(spark, data_dir(SCALE), out))
    assert_same_rows(replayed(trades)[0], got, name="frames_to_candles")
    # Both logs have every message once, numbered without gaps.
    for name in ("trades", "candles"):
        offsets = defaultdict(list)
        for r in published(spark, out, name, LOG_SCHEMA).collect():
            offsets[r.topic].append(r.offset)
        assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
        if name == "trades":
            assert {t: len(o) for t, o in offsets.items()} == {f"trades.{s}": n for s, n in seen.items()}
    assert candle_rows(pipeline_jobs.frames_to_candles(spark, data_dir(SCALE), out)) == got


def test_corrections_complete_the_replayed_candles(spark):
    base, trades = data_dir(SCALE), B.trades_of(read("trade_log"))
    on_time, late = replayed(trades)
    whole = B.candles(trades)
    rows = trade_jobs.correct_late_candles(spark, base).collect()
    corrections = {(r.symbol, r.interval, r.window_start): tuple(r)[3:9] for r in rows}
    assert late and {(r.symbol, r.interval, r.window_start): r.late_trades for r in rows} == late
    assert_same_rows({k: whole[k] for k in late}, corrections, name="corrections")
    assert {(r.symbol, r.interval, r.window_start) for r in rows if r.published} == {k for k in late if k in on_time}
    assert_same_rows(candle_rows(trade_jobs.closed_candles(spark, base)), on_time | corrections, name="replayed and corrected")


def gaps_of(trades):
    out = {}
    for interval, length in B.INTERVALS.items():
        by_symbol = defaultdict(set)
        for t in trades:
            by_symbol[t["symbol"]].add(t["event_ts"] // length)
        busy = sorted(set().union(*by_symbol.values()))
        for symbol, windows in by_symbol.items():
            windows = sorted(windows)
            for a, b in zip(windows, windows[1:]):
                if b > a + 1:
                    inside = bisect.bisect_left(busy, b) - bisect.bisect_right(busy, a)
                    out[symbol, interval, (a + 1) * length] = (b * length, b - a - 1, b - a - 1 - inside)
    return out


def gap_rows(df):
    return {(r.symbol, r.interval, r.gap_start): tuple(r)[3:] for r in df.collect()}


def test_gaps_of_the_trade_log(spark):
    trades = [t for t in B.trades_of(read("trade_log")) if t["symbol"] < "F"]
    got = gap_rows(candle_gaps(trade_jobs.trades(spark, data_dir(SCALE)).where("symbol < 'F'")))
    assert got == gaps_of(trades)
    assert set(gap_rows(trade_jobs.candle_gaps(spark, data_dir(SCALE)))) >= set(got)


def test_a_gap_of_a_year_is_one_row(spark):
    year = 365 * 86_400_000
    rows = [("A", 0), ("A", year), ("B", 5_000), ("B", 5_500), ("B", year - 1), ("A", -7_000)]
    trades = spark.createDataFrame(rows, "symbol string, event_ts bigint")
    assert gap_rows(candle_gaps(trades, ["1s"])) == gaps_of_rows(rows)
    assert candle_gaps(trades.limit(0)).count() == 0


def gaps_of_rows(rows):
    return {k: v for k, v in gaps_of([{"symbol": s, "event_ts": e} for s, e in rows]).items() if k[1] == "1s"}


def test_routed_trades_keep_topic_key_and_members(spark):
    got = {(r.conn_id, r.frame_no): (r.topic, bytes(r.key).decode(), json.loads(bytes(r.value))) for r in feed_jobs.route_trades(spark, data_dir(SCALE)).collect()}
    want = {}
    for r in read("feed_frames"):
        frame = B.load_json_object(r["value"].strip(" \t\r\n"))
        data = frame.get("data") if frame else None
        if isinstance(data, dict) and isinstance(data.get("s"), str):
            want[r["conn_id"], r["frame_no"]] = ("trades." + data["s"], data["s"], data)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert all(set(got[k][2]) == set(v[2]) for k, v in want.items())


def test_a_publication_appears_whole_or_not_at_all(spark):
    folder = new_checkpoint_path(spark, "test-publication")
    one, two = spark.range(3), spark.range(3).selectExpr("assert_true(id < 2) is null as ok")
    with pytest.raises(Exception):
        publish(spark, folder, "first", {"one": one, "two": two})  # stops between the two tables
    assert published(spark, folder, "one", "id bigint").count() == 0 and not committed(spark, folder)
    assert publish(spark, folder, "first", {"one": one, "two": spark.range(5)})
    assert not publish(spark, folder, "first", {"one": one, "two": spark.range(5)})
    assert publish(spark, folder, "second", {"one": one})
    assert (published(spark, folder, "one", "id bigint").count(), published(spark, folder, "two", "id bigint").count()) == (6, 5)


def test_running_values_equal_plain_ones(spark):
    rows = [(k, i, (i * 7919) % 101) for k in ("a", "b") for i in range(-20, 60, 3)]
    df = spark.createDataFrame(rows, "k string, i bigint, v bigint")
    for step, plain in (("sum", sum), ("max", max), ("min", min)):
        for descending in (False, True):
            for own in (False, True):
                got = {(r.k, r.i): r.out for r in running(df, "v", "i", "out", step, ["k"], descending, own, block=8).collect()}
                for k, i, _ in rows:
                    before = [v for x, j, v in rows if x == k and (j > i if descending else j < i) or (x, j) == (k, i) and own]
                    assert got[k, i] == (plain(before) if before else 0 if step == "sum" else None)
    assert {(r.k, r.i): r.out for r in following(df, "i", "out", ["k"], block=8).collect()} == {(k, i): i + 3 if i < 58 else None for k, i, _ in rows}
    times = df.selectExpr("k", "v", "timestamp_seconds(v div 3) t", "i")
    order = {(r.k, r.i): r.n for r in numbered(times, "n", ["k"], "t", ["i"], slice_us=5_000_000).collect()}
    for k in ("a", "b"):
        assert [i for _, i in sorted((order[k, i], i) for x, i, _ in rows if x == k)] == [i for _, i in sorted((v // 3, i) for x, i, v in rows if x == k)]
