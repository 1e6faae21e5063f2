"""Sinks: candles as a folder partitioned by interval, and Kafka topics.

Readers that ask for one interval prune the others.  The folder is replaced
whole (``overwrite``), which makes a re-run after a failure idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_candles(candles: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Candles partitioned by interval and sorted by series within files."""
    (candles.repartition("interval", "symbol")
     .sortWithinPartitions("symbol", "window_start")
     .write.mode(mode).partitionBy("interval").parquet(path))


def kafka_sink_options(bootstrap: str, checkpoint: str) -> dict:
    """Options for writing ``topic, key, value`` records to Kafka from a stream."""
    return {"kafka.bootstrap.servers": bootstrap, "checkpointLocation": checkpoint}
