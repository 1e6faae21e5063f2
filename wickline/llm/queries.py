"""Corpus jobs over the tables of a data folder, each a function of ``(spark, folder)``.

The tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import byte_cnn, languages, pieces, toxicity
from wickline.llm.common import labelled_sample, read, words
from wickline.llm.divergence import source_divergence
from wickline.llm.fill_middle import fill_in_middle, restore_order
from wickline.llm.licence_templates import LICENCES, PHRASES, match_templates
from wickline.llm.line_runs import drop_repeated_runs
from wickline.llm.mixing import mix_plan
from wickline.llm.near_duplicates import near_duplicate_groups
from wickline.llm.neighbours import search
from wickline.llm.ngram_rules import quality_rules
from wickline.llm.page_text import extract_pages

#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE = 2000


def score_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics, n-gram likelihood ratio and verdict.

    The trusted target corpus is all documents labelled good.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").where(F.col("quality").cast("int") == 1)
    return quality_rules(docs, good).drop("text")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, and the shards they go to."""
    docs = read(spark, folder, "documents").select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    return mix_plan(docs)


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the later copies of passages of 50 words or more."""
    return drop_repeated_runs(read(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from the fit."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    sample = labelled_sample(docs, read(spark, folder, "labels").where(~held_out), "doc_id", "toxic", SAMPLE)
    scored = toxicity.toxicity_score(docs, toxicity.fit_sample(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the byte network; a quarter of the documents is held out from the fit."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(4) == 2
    sample = labelled_sample(docs, read(spark, folder, "labels").where(~held_out), "doc_id", "quality", SAMPLE)
    scored = byte_cnn.quality_score(docs, byte_cnn.fit_sample(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from the fit."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(3) == 1
    found = languages.identify(docs.drop("lang"), languages.fit_sample(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _remainder(parts: int) -> Column:
    """Deals documents into ``parts`` parts by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def encode_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text.

    The SentencePiece model is ``model_path``, or ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = read_model(model_path)
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it stays."""
    return near_duplicate_groups(read(spark, folder, "documents").select("doc_id", "text"))


def read_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other surroundings."""
    return extract_pages(read(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = read(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document mentions or is put under, and where it mentions them.

    ``base_labels`` come from plain mentions, ``labels`` also from whole
    notices and licence texts; ``score`` is the share of the document's words
    inside any of them.
    """
    mention = "mentions "
    templates = [(mention + label, phrase) for label, phrase in PHRASES.items()] + [(label, wording) for label, wordings in LICENCES.items() for wording in wordings]
    found = match_templates(read(spark, folder, "documents").select("doc_id", "text"), templates)
    mentions = F.filter("places", lambda p: p["label"].startswith(mention))
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.regexp_replace(p["label"], "^" + mention, "")))), ",")
    return found.withColumn("_mentions", mentions).select(
        "doc_id", "n_words", F.size("_mentions").cast("long").alias("n_base"), F.array_min("_mentions.first").alias("first_word"), F.array_max("_mentions.first").alias("last_word"),
        names(F.col("_mentions")).alias("base_labels"), names(F.col("places")).alias("labels"),
        (F.col("covered") / F.greatest("n_words", F.lit(1))).alias("score"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far every source's vocabulary lies from the other sources of its language, and by which terms."""
    return source_divergence(read(spark, folder, "documents"))


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle form and of the text restored from it."""
    done = restore_order(fill_in_middle(read(spark, folder, "documents").select("doc_id", "text")))
    checksum = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", checksum("output").alias("output_sha256"), checksum("restored").alias("restored_sha256"))
