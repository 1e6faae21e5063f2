"""How many trades the candle stream drops as late, by micro-batch and interval.

A batch closes the windows that end by its watermark: the latest event time of
earlier batches less the allowed delay.  Spark drops a trade if its window was
closed by the batch before, so by the watermark of that batch.  Spark's own
progress counts such rows only after grouping them within tasks.  This stream
reads the same micro-batches and counts the trades themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.intervals import STANDARD_INTERVALS
from wickline.operators.candles import expand_intervals
from wickline.streaming.versions import complete_versions, read_version

#: ``closed_until`` is what the batch before had closed, ``watermark`` what this batch closes.
METRICS = "batch bigint, interval string, trades bigint, dropped bigint, closed_until bigint, watermark bigint, next_watermark bigint"


def drop_counts(trades: DataFrame, batch: int, closed_until: int | None, watermark: int | None, delay_ms: int = 100,
                intervals=STANDARD_INTERVALS) -> DataFrame:
    """One row per interval for a batch; times in milliseconds, None before the first watermark."""
    closed, own = F.lit(closed_until).cast("bigint"), F.lit(watermark).cast("bigint")
    late = F.coalesce(F.col("window_start") + F.col("length_ms") <= closed, F.lit(False))
    return expand_intervals(trades, intervals).groupBy("interval").agg(
        F.count("*").alias("trades"), F.count_if(late).alias("dropped"), F.max("event_ts").alias("_last")).select(
        F.lit(batch).cast("bigint").alias("batch"), "interval", "trades", "dropped", closed.alias("closed_until"), own.alias("watermark"),
        F.greatest(F.col("_last") - delay_ms, own).alias("next_watermark"))


def start_drop_metrics(trades: DataFrame, folder: str, checkpoint: str, delay_ms: int = 100, available_now: bool = True) -> StreamingQuery:
    """Write the counts of every micro-batch of a trade stream into a folder of its own."""

    def count(batch: DataFrame, number: int) -> None:
        name = f"batch-{number:012d}"
        before = read_version(batch.sparkSession, folder, before=name)
        marks = (None, None) if before is None else before.agg(F.max("watermark"), F.max("next_watermark")).first()
        drop_counts(batch, number, *marks, delay_ms).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")

    writer = trades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_drop_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all batches."""
    paths = [f"{folder}/{name}" for name in complete_versions(spark, folder)]
    return spark.read.schema(METRICS).parquet(*paths) if paths else spark.createDataFrame([], METRICS)
