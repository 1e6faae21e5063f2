"""Helpers that several corpus operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.session import configure, new_checkpoint_path

#: The characters that separate words: space and the range from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK, SOLID = "[\\x20\\x09-\\x0D]", "[^\\x20\\x09-\\x0D]"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)  # texts can be long
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Several later steps can then read one expensive intermediate, and a lost
    executor costs a re-read.
    """
    path = new_checkpoint_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array: runs of characters other than white space.

    Null and blank texts have an empty array.
    """
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"{BLANK}+")).otherwise(
        F.array().cast("array<string>"))


def labelled_sample(docs: DataFrame, labels: DataFrame, id: str, label: str, per_class: int) -> DataFrame:
    """Rows of ``docs`` for a bounded number of labelled ids of each of the classes 0 and 1.

    The ids with the smallest hashes are taken, so reruns agree.  The chosen
    ids number at most ``2 * per_class`` and are broadcast; the texts are not
    shuffled.  Rows with a null label or id are passed over.
    """
    ids = labels.where(F.col(id).isNotNull()).select(id, F.col(label).cast("int").alias("_label")).distinct()
    chosen = None
    for value in (0, 1):
        part = (ids.where(F.col("_label") == value)
                .orderBy(F.xxhash64(F.col(id).cast("string")), id).limit(per_class))
        chosen = part if chosen is None else chosen.union(part)
    return docs.join(F.broadcast(chosen), id)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column one after another, and the ``n + 1`` text boundaries.

    Null texts count as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
