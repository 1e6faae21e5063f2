"""Loading the named tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wickline.session import LOG_CONF, configure
from wickline.sources.logs import read_log


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    A large log arrives in many row groups and is left alone; a small capture
    in one row group would otherwise be decoded by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def small_parts(scan: DataFrame) -> int:
    """Into how many parts the trades of a scan are dealt for hash tables: four for each split of it."""
    return max(4 * scan.rdd.getNumPartitions(), scan.sparkSession.sparkContext.defaultParallelism)


def log_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A captured message log (``trade_log``, ``candle_log``) with its explicit schema."""
    configure(configure(spark), LOG_CONF)
    return spread(read_log(spark, table_path(base, name)))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(base, name))
