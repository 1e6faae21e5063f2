"""Indicator jobs over the stored candle series, and the watchlist board.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import indicators as I
from wickline.operators.serving import watchlist_entries
from wickline.plans.store_jobs import stored_candles
from wickline.plans.tables import table


def series(spark: SparkSession, base: str, intervals=("1s", "1m", "1h")) -> DataFrame:
    """Stored candle series: first write per window, no retention."""
    return stored_candles(spark, base, require_end=False, intervals=intervals, retention=False)


def bollinger_bands(spark: SparkSession, base: str, n: int = 20, k: float = 2.0) -> DataFrame:
    return I.bollinger(series(spark, base), n, k)


def macd(spark: SparkSession, base: str) -> DataFrame:
    return I.macd(series(spark, base))


def rsi(spark: SparkSession, base: str, n: int = 14) -> DataFrame:
    return I.rsi(series(spark, base), n)


def watchlist_indicator_board(spark: SparkSession, base: str) -> DataFrame:
    """Per watchlist symbol: newest hourly close with its RSI and Bollinger bands."""
    hourly = series(spark, base, intervals=("1h",))
    bands = I.bollinger(hourly)
    strength = I.rsi(hourly).select("symbol", "window_start", "rsi")
    newest = hourly.groupBy("symbol").agg(F.max("window_start").alias("window_start"))
    latest = (bands.join(newest, ["symbol", "window_start"])
              .join(strength, ["symbol", "window_start"])
              .select("symbol", "window_start", "close", "mid", "upper", "lower", "rsi"))
    entries = watchlist_entries(table(spark, base, "watchlists")).select("watchlist_id", "symbol").distinct()
    return entries.join(latest, "symbol", "left").select(
        "watchlist_id", "symbol", "window_start", "close", "mid", "upper", "lower", "rsi")
