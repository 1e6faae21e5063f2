"""Message logs with Kafka's record columns.

A log is a table or stream of ``topic, partition, offset, key, value,
timestamp, timestampType``.  The same readers serve a captured log stored as
files (Parquet by default) and a live Kafka topic set; the operators only see
the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_ID = ["topic", "partition", "offset"]

TRADE_PREFIX = "trades."
CANDLE_PREFIX = "candles."


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a captured log with an explicit schema (never inferred)."""
    return spark.read.schema(LOG_SCHEMA).format(fmt).load(path)


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of captured log files as a stream."""
    r = spark.readStream.schema(LOG_SCHEMA).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def kafka_options(bootstrap: str, pattern: str, starting: str = "earliest") -> dict:
    """Options for Spark's Kafka source following every topic matching a pattern.

    A pattern subscription also picks up topics created after start-up.
    ``starting`` is ``earliest`` for the candle job and the store loader and
    ``latest`` for live views.
    """
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribePattern": pattern,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }


def read_kafka_stream(spark: SparkSession, bootstrap: str, pattern: str,
                      starting: str = "earliest") -> DataFrame:
    r = spark.readStream.format("kafka")
    for k, v in kafka_options(bootstrap, pattern, starting).items():
        r = r.option(k, v)
    return r.load()


def offsets_before(log: DataFrame, time: Column) -> DataFrame:
    """``topic, partition, last``: the largest offset that each partition had at a time.

    Partitions without an earlier record have no row.
    """
    return log.where(F.col("timestamp") < time).groupBy("topic", "partition").agg(F.max("offset").alias("last"))


def tail(records: DataFrame, starts: DataFrame) -> DataFrame:
    """The records behind ``starts`` (``topic, partition, last``), from a table or a stream.

    Other partitions are read from their beginning.
    """
    return (records.join(F.broadcast(starts), ["topic", "partition"], "left")
            .where(F.col("last").isNull() | (F.col("offset") > F.col("last"))).drop("last"))


def tail_kafka_candles(spark: SparkSession, bootstrap: str) -> DataFrame:
    """Follow new candle messages of every interval from the latest offset."""
    return read_kafka_stream(spark, bootstrap, r"candles\..*", starting="latest")


def topic_prefix_filter(prefix: str) -> Column:
    """Exact, case-sensitive topic prefix; pushed to the scan as StartsWith."""
    return F.col("topic").startswith(prefix)


def select_topics(log: DataFrame, prefix: str) -> DataFrame:
    return log.where(topic_prefix_filter(prefix))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Rows equal in those columns are copies of one record, identical in every
    column, and ``df`` holds only the record id and columns derived from the
    record, so a plain ``distinct`` is exact.  It plans as a hash aggregate
    keyed on the whole row (no sort, no per-column buffers) and hashes on
    the offset too, which spreads a hot topic partition evenly.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()

