"""Serving queries over stored candles and field samples.

These answer what a chart asks for: the newest N samples of a series, the
five fields aligned back into candles, history snapshots per request, live
overlays, crosshair lookups and chart points.  Top-N per series is written as
``row_number() <= n`` so Spark plans a ``WindowGroupLimit``: every map task
keeps at most N rows per series before the shuffle, so a hot series never
reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.decode import CANDLE_FIELDS

SNAPSHOT_DEFAULT_COUNT = 150


def latest_n(df: DataFrame, series, n: int, order: str = "window_start",
             pos: str | None = "pos") -> DataFrame:
    """Newest ``n`` rows of each series; ``pos`` numbers them oldest first (1..)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*series).orderBy(F.col(order).desc())
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if pos is None:
        return top.drop("_rn")
    # Within the kept rows (at most n per series) number them oldest first.
    w2 = Window.partitionBy(*series).orderBy(F.col(order).asc())
    return top.drop("_rn").withColumn(pos, F.row_number().over(w2))


def union_timestamps(samples: DataFrame, series=("symbol", "interval")) -> DataFrame:
    """Sorted distinct window starts of each series over all fields, ranked from 1."""
    d = samples.select(*series, "window_start").distinct()
    w = Window.partitionBy(*series).orderBy("window_start")
    return d.withColumn("pos", F.row_number().over(w))


def align_fields(samples: DataFrame, series=("symbol", "interval")) -> DataFrame:
    """Pivot long field samples back to wide candles: a full outer join of the
    five fields on window_start, null where a field has no sample."""
    return (
        samples.groupBy(*series, "window_start")
        .pivot("field", CANDLE_FIELDS)
        .agg(F.first("value"))
        .select(*series, "window_start", *CANDLE_FIELDS)
    )


def filter_candles(candles: DataFrame, symbol: str, intervals=("1s", "1m", "1h")) -> DataFrame:
    """The candles a chart shows: one symbol (exact match) at the chosen intervals."""
    return candles.where((F.col("symbol") == F.lit(symbol)) & F.col("interval").isin(*intervals))


def chart_points(candles: DataFrame) -> DataFrame:
    """Chart points: whole-second time, OHLC and an up/down direction (up when close >= open)."""
    return candles.select(
        "symbol", "interval",
        F.floor(F.col("window_start") / 1000).cast("bigint").alias("time"),
        "open", "high", "low", "close",
        F.when(F.col("close") >= F.col("open"), "up").otherwise("down").alias("direction"),
    )


def snapshot(requests: DataFrame, samples: DataFrame, intervals=("1s", "1m", "1h"),
             default_count: int = SNAPSHOT_DEFAULT_COUNT) -> DataFrame:
    """Answer history requests from the field store.

    Per request, each distinct requested symbol (exact match) and each
    interval get the newest ``count`` samples of every field series, aligned
    on window_start in ascending order; a field without a sample at a
    window is null, so ragged fields can give more than ``count`` windows.
    ``count`` null means the default; a count below 1 is rejected (no rows).
    An unknown symbol gets an empty list.

    The samples are ranked once per field series; each request then joins at
    most its own ``count`` samples per series.  The ranked store is bounded
    by retention and broadcast when its measured size allows.
    """
    n = F.coalesce(F.col("count"), F.lit(default_count))
    req = (
        requests.select("request_id", n.alias("_n"), F.explode("symbols").alias("symbol"))
        .where((F.col("_n") >= 1) & F.col("symbol").isNotNull())
        .distinct()
        .withColumn("interval", F.explode(F.array(*[F.lit(i) for i in intervals])))
    )
    w = Window.partitionBy("symbol", "interval", "field").orderBy(F.col("window_start").desc())
    ranked = samples.select("symbol", "interval", "field", "window_start", "value").withColumn(
        "_rank", F.row_number().over(w))
    cond = ((req["symbol"] == ranked["symbol"]) & (req["interval"] == ranked["interval"])
            & (ranked["_rank"] <= req["_n"]))
    j = req.join(ranked, cond, "left").select(
        req["request_id"], req["symbol"], req["interval"],
        ranked["field"], ranked["window_start"], ranked["value"])
    per_window = j.groupBy("request_id", "symbol", "interval", "window_start").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in CANDLE_FIELDS])
    candle = F.when(F.col("window_start").isNotNull(), F.struct("window_start", *CANDLE_FIELDS))
    return per_window.groupBy("request_id", "symbol", "interval").agg(
        F.sort_array(F.collect_list(candle)).alias("candles"))


def snapshot_candles(requests: DataFrame, stored: DataFrame, intervals=("1s", "1m", "1h"),
                     default_count: int = SNAPSHOT_DEFAULT_COUNT) -> DataFrame:
    """Answer history requests from whole stored candles, as ``snapshot`` does from field samples.

    Each series becomes one row with its candles in order, which its
    retention bounds; a request takes the end of that list.  So a request joins
    one row for each of its series, and series that nobody asks for are not
    gathered.
    """
    n = F.coalesce(F.col("count"), F.lit(default_count))
    asked = (requests.select("request_id", n.alias("_n"), F.explode(F.array_distinct("symbols")).alias("symbol"))
             .where((F.col("_n") >= 1) & F.col("symbol").isNotNull())
             .withColumn("interval", F.explode(F.array(*[F.lit(i) for i in intervals]))))
    series = (stored.join(asked.select("symbol").distinct(), "symbol", "left_semi")
              .groupBy("symbol", "interval").agg(F.sort_array(F.collect_list(F.struct("window_start", *CANDLE_FIELDS))).alias("_all")))
    have = F.size("_all")
    newest = F.when(have > 0, F.slice("_all", F.greatest(have - F.col("_n") + 1, F.lit(1)), F.least(have, F.col("_n"))))
    return asked.join(series, ["symbol", "interval"], "left").select(
        "request_id", "symbol", "interval", F.coalesce(newest, F.array().cast(series.schema["_all"].dataType)).alias("candles"))


def lookup(views: DataFrame, stored: DataFrame) -> DataFrame:
    """Exact-match crosshair lookups: the stored candle starting at each hover second.

    ``stored`` may be a whole history.  Its size is unknown before it is
    decoded, so it is merged with the lookups and never broadcast.
    """
    probes = views.select("view_id", "symbol", "interval",
                          F.posexplode("hover_seconds").alias("_p", "hover_second"))
    probes = probes.withColumn("pos", (F.col("_p") + 1).cast("int")).withColumn(
        "window_start", F.col("hover_second") * F.lit(1000))
    c = stored.select("symbol", "interval", "window_start", *CANDLE_FIELDS)
    j = probes.join(c.hint("merge"), ["symbol", "interval", "window_start"], "left")
    return j.select("view_id", "pos", "hover_second",
                    F.when(F.col("open").isNotNull(), F.col("window_start")).alias("window_start"),
                    *CANDLE_FIELDS)


def normalize_symbol(c):
    """A typed list entry as a symbol: surrounding white space removed, upper case."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def watchlist_entries(lists: DataFrame) -> DataFrame:
    """Distinct ``(watchlist_id, user_id, symbol)`` named by each list; null entries ignored."""
    e = lists.select("watchlist_id", "user_id", F.explode("symbols").alias("_raw"))
    return (
        e.where(F.col("_raw").isNotNull())
        .select("watchlist_id", "user_id", normalize_symbol(F.col("_raw")).alias("symbol"))
        .distinct()
    )
