"""Candle store maintenance: duplicates, revisions, retention and field series.

Published candles arrive as a log of JSON messages that can repeat (the
same message again), be revised (another version of the same window) or
come late.  A store resolves them by publication order ``(timestamp, topic,
offset)`` with one of three policies:

* first write wins (``keep_first_write``): the field store refuses a second
  sample for a key;
* last write wins (``keep_last_write``, ``current_candle``): a live view or
  the current-candle cache takes every update;
* history (``candle_history``): identical messages collapse, revisions
  coexist.

Retention is a time span measured from each series' newest window, never
from the wall clock.  All of it is aggregation and top-N per key; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.intervals import RETENTION_INTERVALS, STANDARD_INTERVALS, interval_ms_col
from wickline.operators.decode import CANDLE_FIELDS, CANDLE_MEMBERS

KEY = ["symbol", "interval", "window_start"]
SERIES = ["symbol", "interval"]
HISTORY_SIZE = 500


def publication_order() -> Column:
    return F.struct(
        F.col("timestamp").alias("timestamp"),
        F.col("topic").alias("topic"),
        F.col("offset").alias("offset"),
        F.col("partition").alias("partition"),
    )


def _resolve(candles: DataFrame, keys, first: bool, keep=()) -> DataFrame:
    """One row per ``keys``: the members of the first or last published record.

    A single aggregate picks the record by full publication order
    ``(timestamp, topic, offset, partition)``.  Candle keys are nearly unique,
    so a pre-aggregation would not reduce anything; the struct order makes
    this a sort-based aggregate, which streams each key with constant state
    however often a candle is republished.  ``keep`` may add columns of the
    chosen record (``timestamp``, ``topic``, ``partition``).
    """
    members = [c for c in CANDLE_MEMBERS if c not in keys] + ["offset", *keep]
    payload = F.struct(*[F.col(c) for c in members])
    pick = F.min_by if first else F.max_by
    rec = pick(payload, publication_order()).alias("_rec")
    return candles.groupBy(*keys).agg(rec).select(*keys, *[F.col(f"_rec.{c}").alias(c) for c in members])


def keep_first_write(candles: DataFrame, keys=KEY, keep=()) -> DataFrame:
    """Earliest-published record per key; later copies and revisions are ignored."""
    return _resolve(candles, keys, True, keep)


def keep_last_write(candles: DataFrame, keys=KEY, keep=()) -> DataFrame:
    """Last-published record per key (an upsert in publication order)."""
    return _resolve(candles, keys, False, keep)


def current_candle(candles: DataFrame) -> DataFrame:
    """Last record written per series, whatever its window (a late candle of an
    older window becomes current)."""
    return keep_last_write(candles, SERIES)


def apply_retention(stored: DataFrame, series=SERIES, keep_intervals: int = RETENTION_INTERVALS,
                    intervals=STANDARD_INTERVALS) -> DataFrame:
    """Keep rows with ``window_start >= newest - keep_intervals * L`` per series.

    The bound is inclusive, so a dense series keeps ``keep_intervals + 1``
    windows.  The newest window per series is a hash aggregate (one row per
    series) joined back, broadcast when its measured size allows.
    """
    newest = stored.groupBy(*series).agg(F.max("window_start").alias("_newest"))
    span = interval_ms_col(F.col("interval"), intervals) * F.lit(keep_intervals)
    return (
        stored.join(newest, list(series))
        .where(F.col("window_start") >= F.col("_newest") - span)
        .drop("_newest")
    )


def to_field_series(candles: DataFrame, keys=("symbol", "interval", "window_start"),
                    carry=()) -> DataFrame:
    """One sample per price/volume field: ``..., field, window_start, value``."""
    ids = [*carry, *keys]
    return candles.unpivot(ids, CANDLE_FIELDS, "field", "value")


def candle_history(candles_with_text: DataFrame, size: int = HISTORY_SIZE) -> DataFrame:
    """Newest ``size`` distinct messages per series, by window_start then value bytes.

    ``candles_with_text`` holds decoded valid records with their ``value``
    text.  Identical texts collapse; revisions are separate entries.  Top-N
    per series plans as a ``WindowGroupLimit``, so each map task forwards at
    most ``size`` entries per series.
    """
    entries = candles_with_text.select(*SERIES, "value", *[c for c in CANDLE_MEMBERS if c not in SERIES]).distinct()
    w = Window.partitionBy(*SERIES).orderBy(F.col("window_start").desc(),
                                             F.col("value").cast("binary").desc())
    return (
        entries.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= size).drop("_rn")
        .select(*SERIES, "value", "window_start", "window_end", *CANDLE_FIELDS)
    )


def candle_revisions(candles: DataFrame) -> DataFrame:
    """Windows published in more than one version, with first and last published close."""
    version = F.struct(*[F.col(c) for c in ["window_end", *CANDLE_FIELDS]])
    return (
        candles.groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(version).alias("versions"),
            F.min_by("close", publication_order()).alias("first_close"),
            F.max_by("close", publication_order()).alias("last_close"),
        )
        .where(F.col("versions") >= 2)
    )


def encode_candles(candles: DataFrame) -> DataFrame:
    """The nine-member candle JSON message, members in field order, nulls kept."""
    body = F.struct(*[F.col(c) for c in CANDLE_MEMBERS])
    return candles.select("topic", "partition", "offset",
                          F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def as_candle_messages(candles: DataFrame, *more: Column) -> DataFrame:
    """Messages for the candle topics: ``topic, key, value`` (JSON text), and columns of your own."""
    body = F.struct(*[F.col(c) for c in CANDLE_MEMBERS])
    return candles.select(
        F.concat(F.lit("candles."), F.col("interval")).alias("topic"),
        F.col("symbol").cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"), *more,
    )
