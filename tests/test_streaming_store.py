"""Streaming store, overlay, ingestion and view feed against their batch forms."""

import datetime as dt
import json
import os

import pytest
from wickline.operators.candles import ohlcv
from wickline.plans.tables import table
from wickline.streaming import store_stream as SS

SCALE = "odd"


def trade(offset, event_ts, price):
    """A log record of a trade that this test makes up."""
    body = json.dumps({"s": "AAA", "p": price, "q": 1, "E": event_ts})
    return ("trades.AAA", 0, offset, dt.datetime(2024, 1, 1, 0, 0, offset), None, bytearray(body.encode()))


def test_earlier_publication_wins_across_batches(spark):
    def candle(close, second):
        return ("AAA", "1s", 0, 1000, close, close, close, close, 1.0, dt.datetime(2024, 1, 1, 0, 0, second), "candles.1s", second, 0)

    later, earlier = (spark.createDataFrame([candle(*c)], "symbol string, interval string, window_start long, window_end long, "
                      "open double, high double, low double, close double, volume double, timestamp timestamp, topic string, "
                      "offset long, partition int") for c in [(2.0, 9), (1.0, 3)])
    state = SS.store_step(SS.store_step(None, later), earlier)
    assert [r.close for r in state.collect()] == [1.0]


def test_event_times_at_the_end_of_the_range_have_no_candle(spark):
    rows = spark.createDataFrame([("trades.AAA", 0, 0, dt.datetime(2024, 1, 1), "AAA", 1.0, 1.0, e) for e in (5, 2**63 - 1)],
                                 "topic string, partition int, offset long, timestamp timestamp, symbol string, price double, size double, event_ts long")
    assert {r.window_start for r in ohlcv(rows).collect()} == {0}
