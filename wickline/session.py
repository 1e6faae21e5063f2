"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job needs: UTC so millisecond conversions are exact,
# adaptive execution for runtime re-planning and skew splitting.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# Message logs shrink to a few bytes a record in files and shuffles, and take
# some twenty times that in the hash tables of a task.  Small parts keep a task
# small, however long the log is.
LOG_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def configure(spark: SparkSession, conf: dict[str, str] = REQUIRED_CONF) -> SparkSession:
    """Apply the session-level settings the jobs depend on (idempotent)."""
    for k, v in conf.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


@contextmanager
def one_part_per_core(spark: SparkSession):
    """Streams started inside keep their state in as many parts as the cluster has cores.

    Every micro-batch saves every part, which takes longer than the work on a
    small state.  A stream takes its settings along when it starts, and a
    restarted one keeps the number of parts in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def build_session(master: str = "local[*]", app: str = "wickline", **conf) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in {**REQUIRED_CONF, **conf}.items():
        b = b.config(k, v)
    return configure(b.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Streaming state, landed replays and lineage cuts live there so that they
    survive the loss of an executor.  On a cluster the setting is required.
    A local session (tests, a laptop) without one gets a fresh folder of its
    own, since there every task shares the one machine.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="wickline-ckpt-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def new_checkpoint_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where several downstream passes read one expensive intermediate: the
    passes read the checkpoint files instead of recomputing the plan, and a
    lost executor costs a re-read, not a recomputation from the raw log.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def staged(df, name: str):
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Like ``cut_lineage``, for tables of which the passes read a few columns.
    """
    path = new_checkpoint_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
