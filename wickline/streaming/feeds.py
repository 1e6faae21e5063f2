"""Streaming feed jobs: frames into the trade log, candle messages to chart views.

* ``start_ingest``: captured or live WebSocket frames are unwrapped, routed
  to ``trades.<s>`` keyed by symbol and filtered to the subscription list
  (a stream-static semi join against the instruments), then appended to the
  trade log (Kafka, or a file log partitioned by topic).
* ``start_view_feed``: candle messages joined, as they arrive, to the chart
  views of their exact symbol and interval that are open at the message's
  publication time; a view therefore only receives messages from the
  moment it opens (the latest offset at opening) until it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wickline.operators import ingest as G
from wickline.operators.decode import CANDLE_FIELDS

FRAME_SCHEMA = T.StructType([
    T.StructField("conn_id", T.LongType()),
    T.StructField("frame_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def ingest_records(frames: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trade frames of subscribed symbols as ``conn_id, frame_no, topic, key, value`` (text)."""
    routed = G.route(G.unwrap(frames))
    kept = G.keep_subscribed(routed, "symbol", instruments)
    return kept.select("conn_id", "frame_no", "topic", F.col("symbol").alias("key"),
                       F.col("payload").alias("value"))


def start_ingest(frames: DataFrame, instruments: DataFrame, checkpoint: str, sink: str | None = None,
                 kafka_bootstrap: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append keyed trade records from a frame stream to the trade log."""
    recs = ingest_records(frames, instruments)
    w = recs.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    if kafka_bootstrap:
        out = recs.select("topic", F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"))
        w = out.writeStream.option("checkpointLocation", checkpoint)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.format("kafka").option("kafka.bootstrap.servers", kafka_bootstrap).start()
    return w.format("parquet").partitionBy("topic").start(sink)


def view_messages(candles: DataFrame, views: DataFrame) -> DataFrame:
    """Messages of each view's exact series published while the view is open."""
    v = views.select("view_id", "symbol", "interval", "opened_at", "closed_at")
    j = candles.join(v, ["symbol", "interval"])
    open_then = (F.col("timestamp") >= F.col("opened_at")) & (
        F.col("closed_at").isNull() | (F.col("timestamp") < F.col("closed_at")))
    return j.where(open_then).select("view_id", "topic", "partition", "offset", "timestamp", "window_start",
                                     *CANDLE_FIELDS)


def start_view_feed(candles: DataFrame, views: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Deliver each candle message to the open views of its series (stream-static join)."""
    w = view_messages(candles, views).writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.format("parquet").start(sink)
