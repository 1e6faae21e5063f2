"""A small table kept in whole versions, one for each micro-batch.

Every batch writes the new state into a folder named by its batch id, so a
batch re-run after a failure rewrites the same folder, and a restart goes on
from the newest complete version.  Folders are listed through Spark's file
systems, so the table may lie wherever Spark can write.  A run removes its own
versions once two newer ones are complete; readers of the newest are safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.sources.files import file_system


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the versions that were written to their end, oldest first."""
    files, path = file_system(spark, folder)
    if not files.exists(path(folder)):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path(folder))]
    return sorted(n for n in names if n.startswith("batch-") and files.exists(path(f"{folder}/{n}/_SUCCESS")))


def read_version(spark: SparkSession, folder: str, before: str | None = None) -> DataFrame | None:
    """The newest complete version, or the newest one ahead of ``before``; None if there is none."""
    done = [n for n in complete_versions(spark, folder) if before is None or n < before]
    return spark.read.parquet(f"{folder}/{done[-1]}") if done else None


def maintain(stream: DataFrame, folder: str, checkpoint: str,
             step: Callable[[DataFrame | None, DataFrame], DataFrame], available_now: bool = True,
             partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Write ``step(previous version, batch)`` as the next version for every micro-batch."""
    made: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch-{batch_id:012d}"
        state = step(read_version(spark, folder, before=name), batch)
        state.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/{name}")
        made.append(name)
        if len(made) > 2:
            files, path = file_system(spark, folder)
            files.delete(path(f"{folder}/{made.pop(0)}"), True)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
