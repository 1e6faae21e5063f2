"""Batch jobs over the trade log: decoding, candles, late data and feed metrics.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.intervals import interval_ms, window_start
from wickline.operators import candles as C
from wickline.operators import decode as D
from wickline.operators import lateness as L
from wickline.operators.gaps import candle_gaps as find_gaps
from wickline.operators.serving import latest_n
from wickline.operators.store import as_candle_messages
from wickline.session import cut_lineage, staged
from wickline.plans.tables import log_table, small_parts, table_path
from wickline.sources.logs import distinct_records, read_log
from wickline.sources.publications import publish

HISTORY_CANDLES = 150


def trades(spark: SparkSession, base: str) -> DataFrame:
    return D.valid_trades(log_table(spark, base, "trade_log"))


def trades_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """The same trades, those of each symbol and hour together: copies and candles need no shuffle of their own."""
    log = log_table(spark, base, "trade_log")
    parts = small_parts(read_log(spark, table_path(base, "trade_log")))
    return distinct_records(C.by_hour(D.valid_trades(log, dedupe=False), parts))


def latest_hourly_candles(spark: SparkSession, base: str, n: int = HISTORY_CANDLES) -> DataFrame:
    """The newest ``n`` hourly candles of every symbol, from all valid trades."""
    hourly = C.ohlcv(trades(spark, base), ["1h"])
    return latest_n(hourly, ["symbol"], n, pos=None).select(*C.CANDLE_COLUMNS)


def backfill_candles(spark: SparkSession, base: str) -> DataFrame:
    """1s, 1m and 1h candles from every valid trade, late or not, open windows included."""
    return C.ohlcv(trades_by_hour(spark, base))


def closed_candles(spark: SparkSession, base: str, delay_ms: int = 100) -> DataFrame:
    """Candles of all valid trades whose window a ``delay_ms`` watermark has closed."""
    return C.closed_only(C.ohlcv(trades(spark, base), keep_max_event=True), delay_ms)


def custom_interval_candles(spark: SparkSession, base: str, interval: str = "5m") -> DataFrame:
    """Candles at one caller-chosen interval (``<n>s|m|h|d``)."""
    return C.ohlcv(trades(spark, base), [interval])


def candles_event_time_order(spark: SparkSession, base: str) -> DataFrame:
    """Candles whose open and close follow event time instead of arrival."""
    return C.ohlcv_event_time(trades_by_hour(spark, base)).drop("max_event_ts")


def merge_candles(spark: SparkSession, base: str) -> DataFrame:
    """1s partials with first/last arrival, merged into 1m and 1h candles."""
    parts = C.candle_partials(trades(spark, base), ["1s"])
    coarse = []
    for lab in ("1m", "1h"):
        n = interval_ms(lab)
        p = (parts.withColumn("interval", F.lit(lab))
             .withColumn("length_ms", F.lit(n))
             .withColumn("window_start", window_start(F.col("window_start"), F.lit(n))))
        coarse.append(p)
    merged = C.merge_partials(coarse[0].unionByName(coarse[1]))
    return C.finish_candles(merged)


def late_trades(spark: SparkSession, base: str, delay_ms: int = 100) -> DataFrame:
    """Per interval, the trades a watermark replay drops, with the watermark they met."""
    t = staged(trades(spark, base), "trades")
    late = L.mark_late(t, delay_ms=delay_ms).where(F.col("late"))
    # The watermark value is needed only for the late rows; attach it by key.
    wm = L.watermark_before(t, delay_ms).select("topic", "partition", "offset", "watermark")
    return late.join(wm, ["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", "interval", "symbol", "event_ts", "window_end", "watermark")


def late_trade_counts(spark: SparkSession, base: str, delay_ms: int = 100) -> DataFrame:
    """Per symbol and interval: all valid trades and those a watermark replay drops."""
    marked = L.mark_late(staged(trades(spark, base), "trades"), delay_ms=delay_ms)
    return marked.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )


def replay(t: DataFrame, delay_ms: int = 100) -> DataFrame:
    """Closed candles of decoded trades as a watermarked stream emits them.

    Late trades are dropped per interval; a window is returned when it holds
    an on-time trade and the final watermark (``max(event_ts) - delay``) has
    passed its end.
    """
    t = staged(t, "trades")
    thr = cut_lineage(L.thresholds(t, delay_ms=delay_ms))
    marked = C.by_hour(L.mark_on_time(t, delay_ms=delay_ms, thr=thr), small_parts(t))
    wm = t.agg(F.max("event_ts")).scalar() - F.lit(delay_ms)
    on_time = C.expand_intervals(marked).where(F.array_contains("on_time", F.col("interval")))
    return C.replay_aggregate(on_time).where(F.col("window_end") <= wm)


def replay_candles(spark: SparkSession, base: str, delay_ms: int = 100) -> DataFrame:
    """Closed 1s, 1m and 1h candles of the trade log, without its late trades."""
    return replay(trades(spark, base), delay_ms)


def correct_late_candles(spark: SparkSession, base: str, delay_ms: int = 100) -> DataFrame:
    """The closed candles that late trades left incomplete or unpublished, with all their trades.

    Put over the candles of ``replay_candles``, they give ``closed_candles``.
    """
    t = staged(trades(spark, base), "trades")
    return L.corrected_candles(t, delay_ms, cut_lineage(L.thresholds(t, delay_ms=delay_ms)))


def candle_gaps(spark: SparkSession, base: str) -> DataFrame:
    """The runs of windows without a trade in every candle series, and how much of each was silent everywhere."""
    return find_gaps(trades(spark, base))


def publish_replay(spark: SparkSession, base: str, out: str, run: str = "replay", delay_ms: int = 100) -> bool:
    """Publish the replayed candles as messages, and set rejected trade messages aside, in one commit.

    ``candles`` under ``out`` then has each closed candle once, as nine-member
    JSON for ``candles.<interval>`` keyed by symbol, and ``quarantine`` the
    rejects.  A run that was stopped has published neither; False if this run
    has published before.
    """
    rejects = D.trade_rejects(log_table(spark, base, "trade_log"))
    return publish(spark, out, run, {"candles": as_candle_messages(replay_candles(spark, base, delay_ms)), "quarantine": rejects})


def publish_corrections(spark: SparkSession, base: str, out: str, run: str = "corrections", delay_ms: int = 100) -> bool:
    """Publish the corrected candles behind the replayed ones."""
    return publish(spark, out, run, {"candles": as_candle_messages(correct_late_candles(spark, base, delay_ms))})
