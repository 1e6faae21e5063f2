"""Late trades under a bounded-disorder watermark, replayed exactly in batch.

A streaming job with a watermark of ``delay`` drops a trade when its window
has already closed, i.e. when ``window_end <= M - delay`` with ``M`` the
largest event time among trades that *arrived before it* (arrival order
``(timestamp, topic, offset)``, shared by all symbols).  The watermark is one
running maximum over the whole log, which a window function could only
compute in a single task.  This module computes the same decision with
aggregations and a lookup instead:

    late(i)  <=>  some trade j arrived before i with  E_j >= window_end_i + delay

For interval ``L`` the thresholds are ``k*L + delay``.  With
``u_j = floor((E_j - delay) / L)``, trade ``j`` reaches threshold ``k`` iff
``u_j >= k``.  So ``A_k``, the earliest arrival reaching threshold ``k``, is a
suffix minimum over ``u`` of the earliest arrival per ``u`` -- one row per
window index, not per trade.  A trade in window ``w`` is late iff
``A_(w+1)`` arrived before it.

All intervals share their minima: trades are grouped once, by the longest unit
of time that divides every interval, and the few rows of the units are grouped
further.  A trade is then looked up once, by its unit, for all intervals.
"""

from __future__ import annotations

import math
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import ordering as O
from wickline.functions.intervals import STANDARD_INTERVALS, interval_ms
from wickline.operators.candles import aggregate_expanded, finish_candles
from wickline.operators.running import running


def _interval_specs(intervals: Iterable[str]) -> Column:
    return F.array(*[F.struct(F.lit(lab).alias("interval"), F.lit(interval_ms(lab)).cast("bigint").alias("len"))
                     for lab in intervals])


def _index(time: Column, length: int | Column) -> Column:
    """The number of the stretch of ``length`` that holds a time, counted from the epoch."""
    length = F.lit(length)
    return F.call_function("div", time - F.pmod(time, length), length).cast("bigint")


def _asked(trades: DataFrame, intervals: Iterable[str], unit: int) -> DataFrame:
    """``unit, interval, len, k``: for every unit of time with a trade, the thresholds its trades ask about."""
    units = trades.select(_index(F.col("event_ts"), unit).alias("unit")).distinct()
    return units.select("unit", F.inline(_interval_specs(intervals))).withColumn(
        "k", _index(F.col("unit") * unit, F.col("len")) + 1)


def _unit_ms(intervals: Iterable[str]) -> int:
    return math.gcd(*(interval_ms(lab) for lab in intervals))


def thresholds(trades: DataFrame, intervals: Iterable[str] = STANDARD_INTERVALS,
               delay_ms: int = 100) -> DataFrame:
    """``(interval, k) -> first_reaching``: the earliest arrival whose event time
    reaches ``k * L + delay``, for every window index a trade may ask about.
    """
    unit = _unit_ms(intervals)
    per_unit = trades.groupBy(_index(F.col("event_ts") - F.lit(delay_ms), unit).alias("unit")).agg(F.min(_arrival()).alias("first"))
    reached = per_unit.select("first", "unit", F.inline(_interval_specs(intervals))).select(
        "interval", _index(F.col("unit") * unit, F.col("len")).alias("k"), "first")
    asked = _asked(trades, intervals, unit).select("interval", "k").distinct()
    per_k = reached.unionByName(asked, allowMissingColumns=True).groupBy("interval", "k").agg(F.min("first").alias("first"))
    # Suffix minimum over k, per interval: one row per window index.
    return running(per_k, "first", "k", "first_reaching", "min", ["interval"], descending=True).select(
        "interval", "k", "first_reaching")


def _with_thresholds(trades: DataFrame, intervals: Iterable[str], delay_ms: int, thr: DataFrame | None) -> DataFrame:
    """``trades`` with ``_asked``: for each interval ``interval, length_ms, first_reaching``.

    The thresholds of all intervals are gathered for each unit of time (a
    second, for the standard intervals), so a trade is joined before it is
    repeated for its intervals.  Adaptive execution broadcasts the table if it
    is small, and splits units with very many trades.
    """
    thr = thresholds(trades, intervals, delay_ms) if thr is None else thr
    unit = _unit_ms(intervals)
    lookup = (_asked(trades, intervals, unit).join(thr, ["interval", "k"], "left")
              .groupBy("unit").agg(F.collect_list(F.struct("interval", F.col("len").alias("length_ms"), "first_reaching")).alias("_asked")))
    return trades.withColumn("unit", _index(F.col("event_ts"), unit)).join(lookup, "unit")


def _arrival() -> Column:
    return O.arrival_struct_of(F.col("timestamp"), F.col("topic"), F.col("offset"), F.col("partition"))


def mark_on_time(trades: DataFrame, intervals: Iterable[str] = STANDARD_INTERVALS,
                 delay_ms: int = 100, thr: DataFrame | None = None) -> DataFrame:
    """``trades`` with ``on_time``, the intervals for which a trade is not late.

    The narrow form of ``mark_late``: still one row per trade, to be shuffled
    before it is repeated for its intervals.
    """
    kept = F.filter("_asked", lambda w: ~F.coalesce(w["first_reaching"] < _arrival(), F.lit(False)))
    return _with_thresholds(trades, intervals, delay_ms, thr).select(*trades.columns, kept["interval"].alias("on_time"))


def mark_late(trades: DataFrame, intervals: Iterable[str] = STANDARD_INTERVALS,
              delay_ms: int = 100, thr: DataFrame | None = None) -> DataFrame:
    """One row per trade and interval with ``window_start``, ``window_end`` and ``late``.

    ``trades`` are decoded, de-duplicated trades (``topic, partition, offset,
    timestamp, symbol, price, size, event_ts``).  ``thr`` may pass in the
    (already measured) thresholds table.
    """
    t = _with_thresholds(trades, intervals, delay_ms, thr)
    return (t.select(*trades.columns, F.inline("_asked"))
            .withColumn("window_start", F.col("event_ts") - F.pmod(F.col("event_ts"), F.col("length_ms")))
            .withColumn("window_end", F.col("window_start") + F.col("length_ms"))
            .withColumn("late", F.coalesce(F.col("first_reaching") < _arrival(), F.lit(False)))
            .drop("first_reaching"))


def watermark_before(trades: DataFrame, delay_ms: int = 100) -> DataFrame:
    """Every trade with ``watermark``: ``max(E of earlier arrivals) - delay``.

    A running maximum in arrival order, decomposed by broker time so no task
    holds more than one millisecond of arrivals:

    1. per millisecond block, the largest event time (one row per busy ms);
    2. per second, a prefix over earlier seconds (block by block), and
       inside each second a prefix over its earlier milliseconds (at most
       1,000 rows per window);
    3. inside each millisecond, a window over the arrivals themselves.
    """
    us = O.ts_micros(F.col("timestamp"))
    t = (trades.withColumn("_ms", F.floor(us / F.lit(1_000)).cast("bigint"))
         .withColumn("_sec", F.floor(us / F.lit(1_000_000)).cast("bigint")))
    per_ms = t.groupBy("_sec", "_ms").agg(F.max("event_ts").alias("_mmax"))
    per_sec = per_ms.groupBy("_sec").agg(F.max("_mmax").alias("_smax"))
    before_sec = running(per_sec, "_smax", "_sec", "_before_sec", "max", with_own=False).drop("_smax")
    in_sec = Window.partitionBy("_sec").orderBy("_ms").rowsBetween(Window.unboundedPreceding, -1)
    before_ms = (per_ms.select("_sec", "_ms", F.max("_mmax").over(in_sec).alias("_before_ms_in_sec"))
                 .join(before_sec, "_sec", "left")
                 .select("_ms", F.greatest("_before_sec", "_before_ms_in_sec").alias("_before_ms")))
    order = [F.col("timestamp"), F.col("topic"), F.col("offset"), F.col("partition")]
    in_ms = Window.partitionBy("_ms").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    t = t.join(before_ms, "_ms", "left").withColumn("_in_ms", F.max("event_ts").over(in_ms))
    m = F.greatest(F.col("_before_ms"), F.col("_in_ms"))
    return t.withColumn("watermark", m - F.lit(delay_ms)).drop("_ms", "_sec", "_before_ms", "_in_ms")


def corrected_candles(trades: DataFrame, delay_ms: int = 100, thr: DataFrame | None = None) -> DataFrame:
    """The candles that late trades belong to, as they are with them.

    Adds ``late_trades`` and ``published``: whether the window had a candle
    without its late trades.
    """
    candles = aggregate_expanded(mark_late(trades, delay_ms=delay_ms, thr=thr)).where(F.col("late_trades") > 0)
    return finish_candles(candles.withColumn("published", F.col("trades") > F.col("late_trades")), ("late_trades", "published"))
