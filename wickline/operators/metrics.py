"""Feed monitoring and market statistics.

All of these are grouped aggregations with map-side partial aggregation, so
a hot symbol or topic is reduced on every map task before the shuffle.
Approximate statistics use Spark's mergeable sketches (quantile summaries,
HyperLogLog++) with exact counts beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.serving import normalize_symbol

HOUR_MS = 3_600_000


def hour_start(ts_ms: Column) -> Column:
    return ts_ms - F.pmod(ts_ms, F.lit(HOUR_MS))


def size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of trade size per symbol and hour."""
    q = F.percentile_approx("size", [0.5, 0.99], accuracy)
    return (
        trades.withColumn("hour_start", hour_start(F.col("event_ts")))
        .groupBy("symbol", "hour_start")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
        .select("symbol", "hour_start", "trades", F.col("_q")[0].alias("p50_size"),
                F.col("_q")[1].alias("p99_size"))
    )


def watchers(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol: exact number of lists naming it, estimated distinct users.

    ``entries`` has one row per (watchlist, symbol).
    """
    return entries.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("lists"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def top_symbols(trades: DataFrame, k: int = 10) -> DataFrame:
    """Per hour, the ``k`` symbols with most trades (ties by symbol), with volume."""
    per = (trades.withColumn("hour_start", hour_start(F.col("event_ts")))
           .groupBy("hour_start", "symbol")
           .agg(F.count(F.lit(1)).alias("trades"), F.sum("size").alias("volume")))
    w = Window.partitionBy("hour_start").orderBy(F.col("trades").desc(), F.col("symbol").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("hour_start", "rank", "symbol", "trades", "volume"))


def value_digest(value: Column) -> Column:
    """Content key for byte-identical values: SHA-256 of the bytes plus their length.

    Grouping by the digest instead of the raw value keeps the shuffle narrow.
    """
    return F.concat(F.sha2(value, 256), F.lit(":"), F.length(value).cast("string"))


def republished(records: DataFrame) -> DataFrame:
    """Values delivered more than once to one topic partition at different offsets.

    ``records`` hold one row per record with ``topic, partition, offset,
    timestamp, value`` (bytes).
    """
    g = records.withColumn("_d", value_digest(F.col("value"))).groupBy("topic", "partition", "_d").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("timestamp", "offset").alias("first_timestamp"),
        F.max_by("timestamp", "offset").alias("last_timestamp"),
    )
    return g.where(F.col("copies") > 1).drop("_d")


def feed_quality(parsed: DataFrame) -> DataFrame:
    """Hourly per-topic counts of records, valid trades, rejects and republished messages.

    ``parsed`` has one row per record with ``topic, partition, offset,
    timestamp, value`` and ``reason`` (null when valid).  A record is
    republished when an earlier offset of its topic partition holds the same
    bytes; per hour that is the record count minus the first occurrences.
    """
    x = parsed.withColumn("hour", F.date_trunc("hour", F.col("timestamp")))
    counts = x.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
    )
    firsts = (x.withColumn("_d", value_digest(F.col("value")))
              .groupBy("topic", "partition", "_d")
              .agg(F.min_by(F.unix_micros("hour"), "offset").alias("_h"))
              .groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_firsts"))
              .select("topic", F.timestamp_micros("_h").alias("hour"), "_firsts"))
    return (counts.join(firsts, ["topic", "hour"], "left")
            .select("topic", "hour", "records", "valid",
                    (F.col("records") - F.col("valid")).alias("rejected"),
                    (F.col("records") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("republished")))


def market_overview(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Last price, change, high, low and volume of every symbol over the newest ``hours`` hours.

    ``hourly`` has one candle per symbol and hour.  The day ends with the
    newest hour of any symbol; symbols without a candle in it have no row.
    """
    newest = hourly.agg(F.max("window_start")).scalar()
    day = hourly.where(F.col("window_start") > newest - hours * HOUR_MS).groupBy("symbol").agg(
        F.min_by("open", "window_start").alias("open"), F.max_by("close", "window_start").alias("last"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"))
    change = F.when(F.col("open") != 0, 100 * (F.col("last") - F.col("open")) / F.col("open"))
    return day.select("symbol", "open", "last", change.alias("change_pct"), "high", "low", "volume")


def unserved_symbols(watchlists: DataFrame, requests: DataFrame, views: DataFrame, instruments: DataFrame) -> DataFrame:
    """Symbols that users ask for but the feed is not subscribed to, with their demand.

    Symbols are compared without surrounding white space and in upper case;
    blank ones are ignored.  ``users`` counts the users whose watchlists name
    the symbol, ``requests`` and ``views`` the rows that do.
    """
    named = lambda df, entries, *ids: df.select(F.explode(F.array_distinct(F.transform(entries, normalize_symbol))).alias("symbol"), *ids)
    demand = (named(watchlists, F.col("symbols"), "user_id").distinct().withColumn("_in", F.lit("users"))
              .unionByName(named(requests, F.col("symbols")).withColumn("_in", F.lit("requests")), allowMissingColumns=True)
              .unionByName(named(views, F.array("symbol")).withColumn("_in", F.lit("views")), allowMissingColumns=True))
    counts = demand.where("symbol <> ''").groupBy("symbol").agg(*(F.count_if(F.col("_in") == c).alias(c) for c in ("users", "requests", "views")))
    listed = instruments.groupBy(normalize_symbol(F.col("symbol")).alias("symbol")).agg(F.coalesce(F.bool_or("subscribed"), F.lit(False)).alias("_served"))
    return (counts.join(listed, "symbol", "left").where(~F.coalesce("_served", F.lit(False)))
            .select("symbol", F.col("_served").isNotNull().alias("listed"), "users", "requests", "views"))
