"""OHLCV candles from trades.

A candle of symbol ``s`` and interval ``L`` covers ``[start, start + L)``
with ``start = event_ts - event_ts mod L``.  Open and close are the prices of
the first and last trade in *arrival* order ``(timestamp, topic, offset)``
(or in event-time order on request), high and low are the extreme prices and
volume is the summed quantity.  Empty windows give no candle.

All intervals are built from one scan: each trade is expanded once per
interval and a single aggregation groups by ``(symbol, interval,
window_start)``.  The aggregation is done in two steps so that it stays
hash-based with map-side partial aggregation:

1. per ``(symbol, interval, window_start, topic, partition)`` with a packed
   decimal order key (see ``wickline.functions.ordering``), which reduces
   the trades to about one row per candle;
2. per candle, choosing open and close across topics with the full
   ``(timestamp, topic, offset)`` order over that small result.

Partial aggregation also keeps a hot symbol from landing on one task: each
map task emits one row per candle it saw, never the raw trades.

Trades that ``by_hour`` has dealt out skip the shuffles of both steps: the
trades of a symbol's hour are in one place, and its candles are made there.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import ordering as O
from wickline.functions.intervals import STANDARD_INTERVALS, UNIT_MS, interval_ms, window_start

CANDLE_COLUMNS = ["symbol", "interval", "window_start", "window_end",
                  "open", "high", "low", "close", "volume"]
GROUP = ["symbol", "interval", "window_start"]


def by_hour(trades: DataFrame, parts: int) -> DataFrame:
    """Bring the trades of each symbol and hour of event time together, and add ``hour``, its number.

    One shuffle of plain trades then serves for removing copies and for the
    candles of all intervals that divide an hour.  Without it, most rows are
    shuffled again for every interval, since few trades share a second.  The
    number of ``parts`` must grow with the trades, so that a task's share doesn't.
    """
    hour = F.lit(UNIT_MS["h"])
    number = F.call_function("div", F.col("event_ts"), hour) - (F.col("event_ts") % hour < 0).cast("bigint")
    return trades.withColumn("hour", number).repartition(parts, "symbol", "hour")


def _candle_key(df: DataFrame) -> list[str]:
    return [*GROUP, "length_ms", *(c for c in ("hour",) if c in df.columns)]


def expand_intervals(trades: DataFrame, intervals: Iterable[str] = STANDARD_INTERVALS) -> DataFrame:
    """One row per trade and interval, with ``interval``, ``length_ms`` and ``window_start``.

    An event time so far out that the bounds of its window exceed 64 bits has none.
    """
    intervals = list(intervals)
    if any(UNIT_MS["h"] % interval_ms(lab) for lab in intervals):
        trades = trades.drop("hour")  # windows reach over the hours of ``by_hour``
    specs = [F.struct(F.lit(lab).alias("interval"), F.lit(interval_ms(lab)).alias("length_ms"))
             for lab in intervals]
    return (
        trades.withColumn("_iv", F.explode(F.array(*specs)))
        .withColumn("interval", F.col("_iv.interval"))
        .withColumn("length_ms", F.col("_iv.length_ms"))
        .where(F.try_add("event_ts", "length_ms").isNotNull() & F.try_subtract("event_ts", "length_ms").isNotNull())
        .withColumn("window_start", window_start(F.col("event_ts"), F.col("length_ms")))
        .drop("_iv")
    )


def finish_candles(df: DataFrame, keep=()) -> DataFrame:
    return df.select(*GROUP, (F.col("window_start") + F.col("length_ms")).alias("window_end"),
                     "open", "high", "low", "close", "volume", *keep)


def _partials_by_topic(x: DataFrame, key: Column) -> DataFrame:
    return x.groupBy(*_candle_key(x), "topic", "partition").agg(
        F.min_by("price", key).alias("open"),
        F.max_by("price", key).alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").alias("volume"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        F.max("event_ts").alias("max_event_ts"),
        F.count("*").alias("trades"),
        *([F.count_if("late").alias("late_trades")] if "late" in x.columns else []),
    )


def aggregate_expanded(x: DataFrame) -> DataFrame:
    """Partial candles from trades already expanded per interval.

    ``x`` holds ``symbol, interval, length_ms, window_start`` plus the trade
    columns.  Columns out: the candle key, ``length_ms``, open, high, low,
    close, volume, ``max_event_ts``, ``trades`` (their number) and
    ``first_pos``/``last_pos`` structs ``(ts, topic, offset, partition)``.
    A column ``late`` in ``x`` adds ``late_trades``, the number of rows where it is true.
    """
    by_topic = _partials_by_topic(x, O.packed_key(F.col("timestamp"), F.col("offset")))
    first = O.arrival_struct(F.col("first_key"), F.col("topic"), F.col("partition"))
    last = O.arrival_struct(F.col("last_key"), F.col("topic"), F.col("partition"))
    return merge_partials(by_topic.withColumn("first_pos", first).withColumn("last_pos", last))


def candle_partials(trades: DataFrame, intervals: Iterable[str] = STANDARD_INTERVALS) -> DataFrame:
    """Mergeable partial candles that remember their first and last arrival."""
    return aggregate_expanded(expand_intervals(trades, intervals))


def replay_aggregate(expanded: DataFrame) -> DataFrame:
    """Finished candles from per-interval trade rows (e.g. the on-time ones)."""
    return finish_candles(aggregate_expanded(expanded))


def merge_partials(parts: DataFrame) -> DataFrame:
    """Merge partial candles: open of the earliest first arrival, close of the
    latest last arrival, max of highs, min of lows, sum of volumes.

    Associative but not commutative in open/close, which the positions
    resolve; an empty side is the identity.  The positions are compared over
    the short list of partials of each candle (one per topic partition, or
    per finer window when resampling), which keeps the aggregate hash-based
    (``ObjectHashAggregate``) instead of sorting every partial.
    """
    first = F.struct(F.col("first_pos").alias("pos"), F.col("open").alias("price"))
    last = F.struct(F.col("last_pos").alias("pos"), F.col("close").alias("price"))
    counted = [c for c in ("trades", "late_trades") if c in parts.columns]
    g = parts.groupBy(*_candle_key(parts)).agg(
        F.array_min(F.collect_list(first)).alias("_first"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.array_max(F.collect_list(last)).alias("_last"),
        F.sum("volume").alias("volume"),
        F.max("max_event_ts").alias("max_event_ts"),
        *(F.sum(c).alias(c) for c in counted),
    )
    return g.select(
        *GROUP, "length_ms",
        F.col("_first.price").alias("open"), "high", "low", F.col("_last.price").alias("close"), "volume",
        F.col("_first.pos").alias("first_pos"), F.col("_last.pos").alias("last_pos"), "max_event_ts", *counted,
    )


def ohlcv(trades: DataFrame, intervals: Iterable[str] = STANDARD_INTERVALS,
          keep_max_event: bool = False) -> DataFrame:
    """Candles in arrival order for every interval, open windows included.

    ``keep_max_event`` adds ``max_event_ts`` (latest event time in the candle),
    from which ``closed_only`` derives the watermark.
    """
    return finish_candles(candle_partials(trades, intervals), ("max_event_ts",) if keep_max_event else ())


def ohlcv_event_time(trades: DataFrame, intervals: Iterable[str] = STANDARD_INTERVALS) -> DataFrame:
    """Candles whose open and close follow event time.

    Trade order is ``(event_ts, timestamp, topic, offset)``.  Step 1 packs
    ``(event_ts, timestamp)`` per topic partition and keeps the offset of the
    extreme trade; step 2 compares full positions across topics.
    """
    x = expand_intervals(trades, intervals)
    pos = F.struct(
        F.col("event_ts").alias("event_ts"),
        O.ts_micros(F.col("timestamp")).alias("ts"),
        F.col("topic").alias("topic"),
        F.col("offset").alias("offset"),
        F.col("partition").alias("partition"),
    )
    agg = x.groupBy(*_candle_key(x)).agg(
        F.min_by("price", pos).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", pos).alias("close"),
        F.sum("size").alias("volume"),
        F.max("event_ts").alias("max_event_ts"),
    )
    return finish_candles(agg, ("max_event_ts",))


def closed_only(candles: DataFrame, delay_ms: int = 100) -> DataFrame:
    """Keep windows that a watermark of ``max(event_ts) - delay`` has closed.

    ``candles`` must carry ``max_event_ts``; the global maximum is a scalar
    subquery over the candles themselves, whose shuffle Spark reuses, so the
    trades are not scanned a second time.  The column is dropped.
    """
    wm = candles.agg(F.max("max_event_ts")).scalar() - F.lit(delay_ms)
    # The test reads the candle's own max_event_ts (never null), which keeps
    # it above the aggregate: pushed below, the main plan would no longer
    # share the subquery's shuffles and the trades would be decoded twice.
    end = F.when(F.col("max_event_ts").isNotNull(), F.col("window_end"))
    return candles.where(end <= wm).drop("max_event_ts")


def rollup(candles: DataFrame, target: str) -> DataFrame:
    """Resample stored candles into a coarser interval without the trades.

    Input candles carry no arrival positions, so open and close follow
    ``window_start`` (one stored candle per window).  Output windows are
    epoch-aligned to ``target``.
    """
    L = interval_ms(target)
    return (
        candles.withColumn("_ws", window_start(F.col("window_start"), F.lit(L)))
        .groupBy("symbol", "_ws").agg(
            F.min_by("open", "window_start").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "window_start").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select("symbol", F.lit(target).alias("interval"), F.col("_ws").alias("window_start"),
                (F.col("_ws") + F.lit(L)).alias("window_end"), "open", "high", "low", "close", "volume")
    )
