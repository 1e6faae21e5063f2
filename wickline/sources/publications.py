"""Outputs of a job that appear together or not at all.

A job writes its tables into folders of its own and ends with a commit that
names them.  Readers see committed folders only.  A job that stops half way has
published nothing; running it again under the same name publishes everything
once, and running it after its commit changes nothing.

    <folder>/<table>/<run>-<attempt>/...    written rows
    <folder>/commits/<run>-<attempt>/...    tables and folders of the run
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.sources.files import file_system

COMMIT = "name string, path string"


def committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """The runs that have published, by name, with the folder of their commit."""
    files, path = file_system(spark, folder)
    root = path(f"{folder}/commits")
    names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
    done = [n for n in names if files.exists(path(f"{folder}/commits/{n}/_SUCCESS"))]
    # Of two attempts that ended at the same time, the first by name counts.
    return {n.rsplit("-", 1)[0]: f"{folder}/commits/{n}" for n in sorted(done, reverse=True)}


def publish(spark: SparkSession, folder: str, run: str, tables: dict[str, DataFrame]) -> bool:
    """Write all ``tables`` and commit them as ``run``; False if that run has published before."""
    if run in committed(spark, folder):
        return False
    attempt = uuid.uuid4().hex
    paths = [(name, f"{name}/{run}-{attempt}") for name in tables]
    for name, path in paths:
        tables[name].write.parquet(f"{folder}/{path}")
    spark.createDataFrame(paths, COMMIT).coalesce(1).write.json(f"{folder}/commits/{run}-{attempt}")
    return True


def published(spark: SparkSession, folder: str, name: str, schema: str | T.StructType) -> DataFrame:
    """The rows of a table from all committed runs."""
    commits = sorted(committed(spark, folder).values())
    found = spark.read.schema(COMMIT).json(commits).where(F.col("name") == name).collect() if commits else []
    paths = [f"{folder}/{r.path}" for r in found]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
