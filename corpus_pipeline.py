"""From raw documents to training tokens, in stages that each write their result.

Toxic documents go, repeated line runs are cut out, one document of each group
of near copies stays, the sources are mixed to their target weights, and the
mixed texts are encoded.  Every stage takes ``(spark, docs, folder)`` and works
on all rows that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import pieces, toxicity
from wickline.llm.common import SOLID, labelled_sample, read, written
from wickline.llm.line_runs import drop_repeated_runs
from wickline.llm.mixing import mix
from wickline.llm.near_duplicates import near_duplicate_groups
from wickline.llm.queries import SAMPLE, read_model


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier scores below 0.5; it is fitted on a bounded labelled sample."""
    sample = labelled_sample(docs, read(spark, folder, "labels"), "doc_id", "toxic", SAMPLE)
    return toxicity.toxicity_score(docs, toxicity.fit_sample(sample)).where("score < 0.5").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of line runs; those of which no word is left go."""
    short = drop_repeated_runs(docs).where((F.col("n_removed_words") == 0) | F.col("text").rlike(SOLID))
    return short.withColumn("n_chars", F.when(F.col("n_removed_words") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    gone = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all sources by weight; a document comes, whole, as often as the mix takes it."""
    return mix(docs, whole=True).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the piece ids of their texts."""
    return pieces.encode(docs, read_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the stages between are written to the shared folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
