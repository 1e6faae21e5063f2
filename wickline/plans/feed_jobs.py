"""Feed jobs: frames to trade-log records, trade-log selection and decoding,
feed monitoring and market statistics.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import decode as D
from wickline.operators import ingest as G
from wickline.operators import metrics as M
from wickline.operators.serving import watchlist_entries
from wickline.plans.tables import log_table, spread, table
from wickline.plans.trade_jobs import trades
from wickline.sources.logs import TRADE_PREFIX, distinct_records, select_topics


def frames(spark: SparkSession, base: str) -> DataFrame:
    return spread(table(spark, base, "feed_frames"))


def unwrap_frames(spark: SparkSession, base: str) -> DataFrame:
    """The trade payload and stream name of every captured frame that carries one."""
    return G.unwrap(frames(spark, base)).select("conn_id", "frame_no", "stream", "payload")


def route_trades(spark: SparkSession, base: str) -> DataFrame:
    """Each unwrapped trade payload with its trade-log topic and key (as bytes)."""
    routed = G.route(G.unwrap(frames(spark, base)))
    return routed.select("conn_id", "frame_no", "topic", F.col("symbol").cast("binary").alias("key"),
                         F.col("payload").cast("binary").alias("value"))


def subscribed_records(spark: SparkSession, base: str) -> DataFrame:
    """Trade frames of subscribed symbols as records of the trade log, with the frame each came in."""
    kept = G.keep_subscribed(G.route(G.unwrap(frames(spark, base))), "symbol", table(spark, base, "instruments"))
    messages = kept.select("topic", F.col("symbol").alias("key"), F.col("payload").alias("value"), F.col("received_at").alias("timestamp"), "conn_id", "frame_no")
    return G.as_log_records(messages, ["conn_id", "frame_no"], ["conn_id", "frame_no"])


def ingest_trade_feed(spark: SparkSession, base: str) -> DataFrame:
    """Trade frames of subscribed symbols as keyed trade-log records."""
    routed = G.route(G.unwrap(frames(spark, base)))
    kept = G.keep_subscribed(routed, "symbol", table(spark, base, "instruments"))
    return kept.select("conn_id", "frame_no", "topic", F.col("symbol").alias("key"),
                       F.col("payload").alias("value"))


def select_trade_topics(spark: SparkSession, base: str) -> DataFrame:
    """Records of the ``trades.`` topics, each once, key and value as text."""
    log = select_topics(log_table(spark, base, "trade_log"), TRADE_PREFIX)
    return distinct_records(log.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp"))


def decode_trades(spark: SparkSession, base: str) -> DataFrame:
    """Valid trade messages as typed trades with their arrival position."""
    return D.as_trade_rows(trades(spark, base))


def validate_trades(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine: trade messages that cannot be decoded, with the first failed check."""
    return D.trade_rejects(log_table(spark, base, "trade_log"))


def filter_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Valid trades of subscribed symbols, matched without regard to case."""
    kept = G.keep_subscribed(trades(spark, base), "symbol", table(spark, base, "instruments"))
    return D.as_trade_rows(kept)


def republished_trades(spark: SparkSession, base: str) -> DataFrame:
    """Trade messages delivered more than once to one topic partition."""
    recs = D.trade_records(log_table(spark, base, "trade_log"))
    return M.republished(recs).select("topic", "partition", "first_offset", "last_offset", "copies",
                                      "first_timestamp", "last_timestamp")


def trade_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """Hourly per-topic record, valid, reject and republished counts."""
    recs = D.trade_records(log_table(spark, base, "trade_log"))
    parsed = D.parse_trades(recs).select("topic", "partition", "offset", "timestamp", "value", "reason")
    return M.feed_quality(parsed)


def approx_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and p99 trade size per symbol and hour, exact counts."""
    return M.size_quantiles(trades(spark, base))


def top_symbols_by_trades(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, the ten symbols with most valid trades and their volume."""
    return M.top_symbols(trades(spark, base))


def approx_watchers_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Per watched symbol: exact list count and estimated distinct users."""
    # One row per (watchlist, symbol); watchlist ids are unique, so each row
    # carries its list's single user.
    return M.watchers(watchlist_entries(table(spark, base, "watchlists")))
