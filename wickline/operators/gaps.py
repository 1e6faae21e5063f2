"""Gaps in candle series: windows in which a symbol had no trade."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.intervals import STANDARD_INTERVALS
from wickline.operators.candles import expand_intervals
from wickline.operators.running import following, running


def candle_gaps(trades: DataFrame, intervals: Iterable[str] = STANDARD_INTERVALS) -> DataFrame:
    """Every run of windows without a trade of a symbol, between two that have one.

    ``silent_windows`` counts those in which no symbol at all was traded: many
    of them point to a missing feed, few to a quiet market.  They follow from a
    running count of busy windows at both ends of the gap, so a gap costs one
    row however long it is.
    """
    windows = expand_intervals(trades, intervals).select(
        "symbol", "interval", "length_ms", F.expr("window_start div length_ms").alias("w")).distinct()
    gaps = following(windows, "w", "next", ["symbol", "interval"]).where(F.col("next") > F.col("w") + 1)
    busy = running(windows.select("interval", "w").distinct().withColumn("_one", F.lit(1)), "_one", "w", "busy", "sum", ["interval"]).drop("_one")
    gaps = (gaps.join(busy.withColumnRenamed("busy", "_from"), ["interval", "w"])
            .join(busy.select("interval", F.col("w").alias("next"), F.col("busy").alias("_to")), ["interval", "next"]))
    length = F.col("next") - F.col("w") - 1
    return gaps.select("symbol", "interval", ((F.col("w") + 1) * F.col("length_ms")).alias("gap_start"), (F.col("next") * F.col("length_ms")).alias("gap_end"),
                       length.alias("windows"), (length - (F.col("_to") - F.col("_from") - 1)).alias("silent_windows"))
