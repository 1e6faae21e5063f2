"""Several jobs as one batch: feed frames to candles, and trades to history snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.operators import decode as D
from wickline.operators import ingest as G
from wickline.operators import serving as V
from wickline.operators import store as S
from wickline.operators.candles import CANDLE_COLUMNS
from wickline.plans.feed_jobs import subscribed_records
from wickline.plans.tables import table
from wickline.plans.trade_jobs import replay, replay_candles
from wickline.session import new_checkpoint_path, staged
from wickline.sources.logs import LOG_SCHEMA
from wickline.sources.publications import publish, published


def trades_to_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Replay the trade log into closed candles (late trades dropped), load them
    into the field store with retention, and answer every snapshot request.

    The replayed candles are unique per window, so the store's first-write
    rule keeps each of them.  They are written once: retention reads them
    twice, and would otherwise replay the log twice.
    """
    candles = staged(replay_candles(spark, base), "candles")
    return V.snapshot_candles(table(spark, base, "snapshot_requests"), S.apply_retention(candles))


#: The trade log that the feed writes: records of a log, and the frame each came in.
FEED_LOG = T.StructType([*LOG_SCHEMA.fields, T.StructField("conn_id", T.LongType()), T.StructField("frame_no", T.LongType())])


def frames_to_candles(spark: SparkSession, base: str, out: str | None = None, delay_ms: int = 100) -> DataFrame:
    """Closed candles from the captured frames of subscribed symbols.

    The frames' trades are appended to the log ``trades`` under ``out``, the
    candle job reads that log, and its candles are published to the log
    ``candles``, each once; both can feed further jobs.  Trades arrive in the
    order of their frames: by time, connection and number.  Without ``out``
    the logs lie in the shared folder for checkpoints.
    """
    out = out or new_checkpoint_path(spark, "feed")
    publish(spark, out, "feed", {"trades": subscribed_records(spark, base)})
    parsed = D.parse_trades(published(spark, out, "trades", FEED_LOG)).where(F.col("reason").isNull())
    # Connections take the place of topics in the order of arrival: frames of one moment follow their numbers.
    connection = F.lpad(F.hex(F.col("conn_id").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    trades = parsed.select(connection.alias("topic"), F.lit(0).alias("partition"), F.col("frame_no").alias("offset"), "timestamp", "symbol", "price", "size", "event_ts")
    candles = replay(trades, delay_ms)
    messages = S.as_candle_messages(candles, F.timestamp_millis(F.col("window_end") + delay_ms).alias("timestamp"))
    publish(spark, out, "candles", {"candles": G.as_log_records(messages, ["key"])})
    return D.valid_candles(published(spark, out, "candles", LOG_SCHEMA), dedupe=False).select(*CANDLE_COLUMNS)
