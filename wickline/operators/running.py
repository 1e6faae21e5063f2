"""Running totals and positions along a sorted column, without one task for all of it.

A running value over a long range is taken in two steps: over blocks of the
range, which are few, and inside each block.  The columns that order the rows
are whole numbers; rows with equal ones are not expected unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring numbers that make a block.
BLOCK = 4096
MINUTE_US = 60_000_000

_STEPS = {"sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))), "max": (F.max, F.greatest), "min": (F.min, F.least)}


def running(df: DataFrame, value: str, order: str, name: str, step: str, keys: Sequence[str] = (),
            descending: bool = False, with_own: bool = True, block: int = BLOCK) -> DataFrame:
    """Add ``name``: the sum, max or min of ``value`` over all rows up to each row, per ``keys``.

    ``with_own=False`` leaves out the row itself.  Sums start at 0, the others at null.
    """
    over, join = _STEPS[step]
    by = lambda c: F.desc(c) if descending else F.asc(c)
    df = df.withColumn("_block", F.floor(F.col(order) / block).cast("bigint"))
    blocks = df.groupBy(*keys, "_block").agg(over(value).alias("_whole"))
    earlier = Window.partitionBy(*keys).orderBy(by("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_block", over("_whole").over(earlier).alias("_earlier"))
    inside = Window.partitionBy(*keys, "_block").orderBy(by(order)).rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    df = df.withColumn("_inside", over(value).over(inside)).join(blocks, [*keys, "_block"])
    return df.withColumn(name, join(F.col("_earlier"), F.col("_inside"))).drop("_block", "_inside", "_earlier")


def following(df: DataFrame, order: str, name: str, keys: Sequence[str], block: int = BLOCK) -> DataFrame:
    """Add ``name``: the next larger ``order`` among the rows with the same ``keys``, null for the last."""
    df = df.withColumn("_block", F.floor(F.col(order) / block).cast("bigint"))
    blocks = df.groupBy(*keys, "_block").agg(F.min(order).alias("_first"))
    blocks = blocks.select(*keys, "_block", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block")).alias("_later"))
    df = df.withColumn("_next", F.lead(order).over(Window.partitionBy(*keys, "_block").orderBy(order))).join(blocks, [*keys, "_block"])
    return df.withColumn(name, F.coalesce("_next", "_later")).drop("_block", "_next", "_later")


def numbered(df: DataFrame, name: str, keys: Sequence[str], time: str, order: Sequence[str], slice_us: int = MINUTE_US) -> DataFrame:
    """Add ``name``: the position of every row among those with the same ``keys``, from 0 and without gaps.

    Rows are ordered by ``time`` and then ``order``.  Slices of time are
    counted first, so each is numbered on its own; a slice has to fit one task.
    """
    df = df.withColumn("_slice", F.floor(F.unix_micros(time) / slice_us).cast("bigint"))
    counts = running(df.groupBy(*keys, "_slice").agg(F.count("*").alias("_n")), "_n", "_slice", "_before", "sum", keys, with_own=False)
    place = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(time, *order)) - 1
    return df.withColumn("_place", place).join(counts.drop("_n"), [*keys, "_slice"]).withColumn(name, F.col("_before") + F.col("_place")).drop("_slice", "_before", "_place")
