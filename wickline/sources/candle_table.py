"""The stored candles as a table that is merged in place and read by parts.

A part holds the candles of one interval and of the symbols whose hash falls
into one of ``BUCKETS`` buckets, sorted by symbol.  Merging new candles reads
and rewrites only the parts they belong to.  Each merge ends by writing a
version: the list of the folders that make up the table from then on.  A merge
that fails leaves the last version as it was, and running it again gives the
same table, since the first published candle of a window wins whatever the order.

    <folder>/parts/<merge>/of=1m/bucket=3/...    candles
    <folder>/versions/v000000000007/...          the parts of a version

Readers name the intervals and symbols they want and open no other parts.
Folders that no version names any more are listed by ``unused_parts``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.decode import CANDLE_FIELDS
from wickline.operators.store import apply_retention, keep_first_write
from wickline.session import cut_lineage
from wickline.sources.files import file_system

BUCKETS = 16
PARTS = "interval string, bucket int, path string"
STORED = ("symbol string, interval string, window_start bigint, window_end bigint, " + ", ".join(f"{c} double" for c in CANDLE_FIELDS)
          + ", timestamp timestamp, topic string, partition int, offset bigint")
COLUMNS = [column.split()[0] for column in STORED.split(", ")]


def bucket_of(symbol: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def versions(spark: SparkSession, folder: str, complete: bool = True) -> list[str]:
    """Names of the versions, oldest first; with ``complete=False`` also those of merges that were stopped."""
    files, path = file_system(spark, folder)
    root = path(f"{folder}/versions")
    names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
    return sorted(n for n in names if not complete or files.exists(path(f"{folder}/versions/{n}/_SUCCESS")))


def parts(spark: SparkSession, folder: str, version: str | None = None) -> list:
    """Interval, bucket and path of every part of a version, by default the newest; at most a few per bucket."""
    names = versions(spark, folder)
    if version is None and not names:
        return []
    return spark.read.schema(PARTS).json(f"{folder}/versions/{version or names[-1]}").collect()


def _read(spark: SparkSession, folder: str, found: list) -> DataFrame:
    paths = [f"{folder}/parts/{p.path}" for p in found]
    return spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)


def read_candles(spark: SparkSession, folder: str, intervals: tuple[str, ...] | None = None, symbols: DataFrame | None = None) -> DataFrame:
    """The stored candles, of some intervals or of the symbols in the column ``symbol`` of a table only."""
    found = [p for p in parts(spark, folder) if intervals is None or p.interval in intervals]
    if symbols is None:
        return _read(spark, folder, found)
    wanted = {r[0] for r in symbols.select(bucket_of(F.col("symbol"))).distinct().collect()}
    return _read(spark, folder, [p for p in found if p.bucket in wanted]).join(symbols.select("symbol"), "symbol", "left_semi").select(*COLUMNS)


def merge_candles(candles: DataFrame, folder: str) -> str | None:
    """Merge decoded candle records into the table; returns the new version, or None if there is nothing to merge.

    Of each window the first published candle stays, and each series keeps its
    retention.  Other merges must not run at the same time: the second one to
    finish fails, as its version exists.
    """
    spark = candles.sparkSession
    new = cut_lineage(keep_first_write(candles.select(*COLUMNS), keep=("timestamp", "topic", "partition")).select(*COLUMNS))
    touched = {(r[0], r[1]) for r in new.select("interval", bucket_of(F.col("symbol"))).distinct().collect()}
    if not touched:
        return None
    names, before = versions(spark, folder, complete=False), parts(spark, folder)
    old = _read(spark, folder, [p for p in before if (p.interval, p.bucket) in touched])
    merged = apply_retention(keep_first_write(old.unionByName(new), keep=("timestamp", "topic", "partition"))).select(*COLUMNS)
    merge = uuid.uuid4().hex
    (merged.withColumns({"of": F.col("interval"), "bucket": bucket_of(F.col("symbol"))}).repartition("of", "bucket")
     .sortWithinPartitions("of", "bucket", "symbol", "window_start").write.partitionBy("of", "bucket").parquet(f"{folder}/parts/{merge}"))
    kept = [(p.interval, p.bucket, p.path) for p in before if (p.interval, p.bucket) not in touched]
    made = [(interval, bucket, f"{merge}/of={interval}/bucket={bucket}") for interval, bucket in sorted(touched)]
    version = f"v{int(names[-1][1:]) + 1 if names else 1:012d}"
    spark.createDataFrame(kept + made, PARTS).coalesce(1).write.mode("error").json(f"{folder}/versions/{version}")
    return version


def unused_parts(spark: SparkSession, folder: str, keep: int = 2) -> list[str]:
    """Merges of which none of the last ``keep`` versions uses a part; nobody reads them any more."""
    used = {p.path.split("/")[0] for v in versions(spark, folder)[-keep:] for p in parts(spark, folder, v)}
    files, path = file_system(spark, folder)
    return sorted(f"{folder}/parts/{n}" for n in (s.getPath().getName() for s in files.listStatus(path(f"{folder}/parts"))) if n not in used)
