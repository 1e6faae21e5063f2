"""From exchange feed frames to keyed trade-log records.

Each captured WebSocket frame is ``{"stream": "<symbol>@trade", "data":
{...one trade...}}``.  Unwrapping takes the ``data`` object unchanged;
routing gives it the topic ``trades.<s>`` and the key ``s``; ingestion keeps
only trades of subscribed symbols.  Frames that are acknowledgements,
cut off, not JSON, or lack a ``data`` object are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import json as J
from wickline.operators.running import numbered
from wickline.sources.logs import TRADE_PREFIX

FRAME_WIRE = f"stream variant, data variant, {J.CORRUPT} string"


def unwrap(frames: DataFrame) -> DataFrame:
    """Frames whose value is a JSON object with a ``data`` object.

    Columns: ``conn_id, frame_no, received_at, stream, payload`` (payload is the
    data object as JSON text; ``stream`` null when not a string) and ``_data``
    (the parsed object, for routing).
    """
    parsed = frames.withColumn("_m", F.explode(F.array(F.from_json("value", FRAME_WIRE, J.json_options()))))
    payload = F.to_json(F.col("_m.data"))
    ok = J.is_json_object_text(F.col("value"), F.col(f"_m.{J.CORRUPT}")) & F.coalesce(
        payload.startswith("{"), F.lit(False))
    return parsed.where(ok).select(
        "conn_id", "frame_no", "received_at",
        F.when(J.is_string(F.col("_m.stream")), J.as_string(F.col("_m.stream"))).alias("stream"),
        payload.alias("payload"),
        F.col("_m.data").alias("_data"),
    )


def trade_symbol(data: Column) -> Column:
    """The payload's ``s`` when it is a JSON string, else null."""
    s = F.try_variant_get(data, "$.s", "variant")
    return F.when(J.is_string(s), J.as_string(s))


def route(unwrapped: DataFrame) -> DataFrame:
    """Give each trade payload its topic ``trades.<s>`` (case kept) and key ``s``."""
    s = trade_symbol(F.col("_data"))
    return (
        unwrapped.withColumn("_s", s).where(F.col("_s").isNotNull())
        .select("conn_id", "frame_no", "received_at",
                F.concat(F.lit(TRADE_PREFIX), F.col("_s")).alias("topic"),
                F.col("_s").alias("symbol"), "payload")
    )


def subscribed_symbols(instruments: DataFrame) -> DataFrame:
    """Lower-cased symbols of the configured subscription list."""
    return (instruments.where(F.col("subscribed"))
            .select(F.lower("symbol").alias("_sym")).distinct())


def keep_subscribed(df: DataFrame, symbol_col: str, instruments: DataFrame) -> DataFrame:
    """Rows whose symbol, ignoring case, is on the subscription list (semi join)."""
    subs = subscribed_symbols(instruments)
    return (df.withColumn("_sym", F.lower(F.col(symbol_col)))
            .join(subs, "_sym", "left_semi").drop("_sym"))


def as_log_records(messages: DataFrame, order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Messages (``topic, key, value, timestamp``) as records of a log that other jobs can read.

    Every topic has one partition.  Its offsets count from 0 without gaps, by
    timestamp and then ``order``.  ``keep`` names further columns that stay.
    """
    return numbered(messages, "offset", ["topic"], "timestamp", order).select(
        "topic", F.lit(0).alias("partition"), "offset", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "timestamp", F.lit(0).alias("timestampType"), *keep)
