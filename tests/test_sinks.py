"""Sinks: the published replay, quarantine tables and Kafka wiring."""

import json
import os

from conftest import data_dir
from wickline.plans import feed_jobs, trade_jobs
from wickline.session import new_checkpoint_path
from wickline.sources.logs import kafka_options
from wickline.sources.publications import published
from wickline.sources.sinks import kafka_sink_options, write_candles


def test_published_replay_holds_each_candle_once_with_its_rejects(spark):
    base = data_dir("odd")
    out = new_checkpoint_path(spark, "test-publish")
    assert trade_jobs.publish_replay(spark, base, out)
    candles = published(spark, out, "candles", "topic string, key binary, value binary")
    msgs = [(r.topic, bytes(r.key).decode(), json.loads(bytes(r.value))) for r in candles.collect()]
    keys = [(t, m["symbol"], m["window_start"]) for t, _, m in msgs]
    assert len(keys) == len(set(keys))
    assert all(t == f"candles.{m['interval']}" and k == m["symbol"] for t, k, m in msgs)
    exp = {(f"candles.{r.interval}", r.symbol, r.window_start): r.close
           for r in trade_jobs.replay_candles(spark, base).collect()}
    assert {k: m["close"] for k, (_, _, m) in zip(keys, msgs)} == exp
    q = published(spark, out, "quarantine", "topic string, partition int, offset bigint, reason string, value string")
    got = {(r.topic, r.partition, r.offset, r.reason) for r in q.collect()}
    assert got == {(r.topic, r.partition, r.offset, r.reason) for r in feed_jobs.validate_trades(spark, base).collect()}
    # Running again adds nothing.
    assert not trade_jobs.publish_replay(spark, base, out)
    assert published(spark, out, "candles", "topic string").count() == len(keys)


def test_candle_table_is_partitioned_by_interval(spark):
    out = new_checkpoint_path(spark, "test-candles")
    write_candles(trade_jobs.backfill_candles(spark, data_dir("sf0.001")), out)
    assert sorted(d for d in os.listdir(out) if d.startswith("interval=")) == [
        "interval=1h", "interval=1m", "interval=1s"]


def test_kafka_wiring():
    o = kafka_options("broker:9092", r"trades\..*")
    assert o["subscribePattern"] == r"trades\..*" and o["startingOffsets"] == "earliest"
    assert kafka_options("b:1", r"candles\..*", "latest")["startingOffsets"] == "latest"
    assert kafka_sink_options("b:1", "/ckpt")["checkpointLocation"] == "/ckpt"
