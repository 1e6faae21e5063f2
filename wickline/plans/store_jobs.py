"""Batch jobs over the candle log: decoding, quarantine and the candle store.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.intervals import STANDARD_INTERVALS
from wickline.operators import candles as C
from wickline.operators import decode as D
from wickline.operators import store as S
from wickline.plans.tables import log_table
from wickline.session import new_checkpoint_path
from wickline.sources import candle_table


def candle_log(spark: SparkSession, base: str) -> DataFrame:
    return log_table(spark, base, "candle_log")


def read_candle_log(spark: SparkSession, base: str) -> DataFrame:
    """Valid candle messages of the candle topics, typed, each record once."""
    return D.valid_candles(candle_log(spark, base), require_end=True)


def validate_candle_messages(spark: SparkSession, base: str) -> DataFrame:
    """Candle messages the store cannot take, with the first check they fail."""
    return D.candle_rejects(candle_log(spark, base))


def keep_first_write(spark: SparkSession, base: str) -> DataFrame:
    """The first published version of every candle (any interval label)."""
    c = D.valid_candles(candle_log(spark, base), require_end=True, dedupe=False)
    return S.keep_first_write(c)


def stored_candles(spark: SparkSession, base: str, require_end: bool = False,
                   intervals=STANDARD_INTERVALS, retention: bool = True) -> DataFrame:
    """The candle store: first write per window, 150 intervals kept per series.

    Without ``require_end`` a message needs no window_end (the field store
    keeps only the five numbers), and ``window_end`` may be null.
    """
    c = D.valid_candles(candle_log(spark, base), require_end=require_end, intervals=intervals,
                        dedupe=False)
    first = S.keep_first_write(c)
    return S.apply_retention(first) if retention else first


def apply_retention(spark: SparkSession, base: str) -> DataFrame:
    """Stored candles within 150 intervals of their series' newest window."""
    return stored_candles(spark, base, require_end=True).select(*C.CANDLE_COLUMNS)


def to_field_series(spark: SparkSession, base: str) -> DataFrame:
    """One sample per field of every valid candle message, copies and revisions included."""
    c = D.valid_candles(candle_log(spark, base), require_end=False, intervals=STANDARD_INTERVALS)
    return S.to_field_series(c, carry=("topic", "partition", "offset")).select(
        "topic", "partition", "offset", "symbol", "interval", "field", "window_start", "value")


def load_candle_table(spark: SparkSession, base: str, store: str) -> str | None:
    """Merge the published candles into the candle table in ``store``; returns its new version."""
    return candle_table.merge_candles(D.valid_candles(candle_log(spark, base), require_end=False, intervals=STANDARD_INTERVALS, dedupe=False), store)


def store_candle_series(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The field series of the candle table after loading the candle log into it.

    First write per sample, 150 intervals per series.  Without ``store`` a new
    table is made in the shared folder for checkpoints.
    """
    store = store or new_checkpoint_path(spark, "candle-table")
    load_candle_table(spark, base, store)
    return S.to_field_series(candle_table.read_candles(spark, store)).select(
        "symbol", "interval", "field", "window_start", "value")


def candle_history(spark: SparkSession, base: str, size: int = S.HISTORY_SIZE) -> DataFrame:
    """Newest distinct candle messages per series; revisions coexist."""
    c = D.valid_candles(candle_log(spark, base), require_end=True, dedupe=False, keep_text=True)
    return S.candle_history(c, size)


def current_candle(spark: SparkSession, base: str) -> DataFrame:
    """The last candle written per symbol and interval."""
    c = D.valid_candles(candle_log(spark, base), require_end=True, dedupe=False)
    return S.current_candle(c)


def candle_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Windows published in several versions, with first and last close."""
    return S.candle_revisions(D.valid_candles(candle_log(spark, base), require_end=True))


def encode_candles(spark: SparkSession, base: str) -> DataFrame:
    """Valid candle messages re-serialised as nine-member JSON in field order."""
    return S.encode_candles(D.valid_candles(candle_log(spark, base), require_end=True))


def rollup_candles(spark: SparkSession, base: str) -> DataFrame:
    """Stored 1m candles resampled to hourly ones without the trades."""
    first = stored_candles(spark, base, require_end=True, intervals=("1m",), retention=False)
    return C.rollup(first, "1h")
