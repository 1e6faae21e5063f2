"""Messages with text behind their JSON object are rejected wherever messages are read."""

import datetime

import pytest

from wickline.operators import decode, ingest
from wickline.sources.logs import LOG_SCHEMA

NOW = datetime.datetime(2030, 1, 1)
#: What stands behind the object, and whether the whole is still one object.
ENDINGS = {"": True, " \n": True, "}": False, " }": False, "]}": False, ",}": False, "}}": False, ' {"a":1}': False, ',{"a":1}': False,
           "],[{}": False, ',"y":{}': False, ',"y":{}}': False, "]": False, " words": False, " words}": False}
TRADE = '{"s":"ABCDUSDZ","p":"1.5","q":"2","E":1000%s}'
CANDLE = '{"symbol":"ABCDUSDZ","interval":"1m","window_start":0,"window_end":60000,"open":1,"high":2,"low":1,"close":2,"volume":3%s}'
#: Further members: none, nested ones, and braces inside a string.
EXTRA = ["", ',"note":{"a":[{"b":{}}]}', ',"note":"}{ ]}"']


def log(spark, topic, texts):
    return spark.createDataFrame([(topic, 0, i, None, bytearray(t.encode()), NOW, 0) for i, t in enumerate(texts)], LOG_SCHEMA)


@pytest.mark.parametrize("extra", EXTRA)
def test_only_whole_objects_are_trades_and_candles(spark, extra):
    want = [i for i, ok in enumerate(ENDINGS.values()) if ok]
    for topic, text, valid, rejects in (("trades.ABCDUSDZ", TRADE, decode.valid_trades, decode.trade_rejects),
                                        ("candles.1m", CANDLE, decode.valid_candles, decode.candle_rejects)):
        messages = log(spark, topic, [text % extra + ending for ending in ENDINGS])
        assert sorted(r.offset for r in valid(messages).collect()) == want
        bad = {r.offset: r.reason for r in rejects(messages).collect()}
        assert bad == {i: "not_json" for i, ok in enumerate(ENDINGS.values()) if not ok}


def test_only_whole_objects_are_frames(spark):
    rows = [(1, i, NOW, '{"stream":"abcdusdz@trade","data":' + TRADE % "" + "}" + ending) for i, ending in enumerate(ENDINGS)]
    frames = spark.createDataFrame(rows, "conn_id bigint, frame_no bigint, received_at timestamp, value string")
    assert sorted(r.frame_no for r in ingest.route(ingest.unwrap(frames)).collect()) == [i for i, ok in enumerate(ENDINGS.values()) if ok]
