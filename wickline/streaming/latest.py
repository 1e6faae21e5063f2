"""The newest candle of every symbol and interval, kept live as trades stream in.

Each micro-batch turns its trades into partial candles that remember their
first and last arrival, and merges them into a small table holding, per
``(symbol, interval)``, only the newest window: a partial of a newer window
replaces it, one of the same window merges into it, an older one is
ignored.  State is one row per series, whatever the stream's length.

The table is kept in versions, one for each batch (``wickline.streaming.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.intervals import STANDARD_INTERVALS
from wickline.operators.candles import candle_partials, finish_candles, merge_partials
from wickline.streaming.versions import maintain, read_version

STATE_COLUMNS = ["symbol", "interval", "window_start", "length_ms", "open", "high", "low", "close",
                 "volume", "first_pos", "last_pos", "max_event_ts"]


def merge_newest(current: DataFrame | None, update: DataFrame) -> DataFrame:
    """Per series keep the newest window, merging partials of that window."""
    windows = merge_partials(update if current is None else current.unionByName(update))
    newest = windows.groupBy("symbol", "interval").agg(F.max_by(F.struct(*STATE_COLUMNS), "window_start").alias("_newest"))
    return newest.select("_newest.*")


def start_latest_candles(trades: DataFrame, table_dir: str, checkpoint: str,
                         intervals=STANDARD_INTERVALS, available_now: bool = True) -> StreamingQuery:
    """Maintain the newest-window candle table from a stream of decoded trades."""

    def step(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        return merge_newest(current, candle_partials(batch, intervals).select(*STATE_COLUMNS))

    return maintain(trades, table_dir, checkpoint, step, available_now)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    state = read_version(spark, table_dir)
    if state is None:
        raise RuntimeError(f"no complete version in {table_dir}")
    return finish_candles(state)
