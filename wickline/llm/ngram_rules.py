"""Quality rules: base statistics of a text and a likelihood ratio of its n-grams.

A text's n-grams are its pairs of neighbouring words, each word standing for
its last three characters, so that the counts carry over to words not seen
before.  They are hashed into a fixed number of buckets.  The share of each
bucket in a trusted target corpus and in the whole raw corpus gives a
log-likelihood ratio; its mean over a text's n-grams says how much likelier
the text is as target text.  Texts below a fixed threshold are rejected, so
the verdict on a text never depends on chance.

Everything is DataFrame work.  The bucket table has a fixed size and is read
as a scalar subquery; texts are neither shuffled nor joined, only their
buckets are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import SOLID, words

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"


def ngram_buckets(tokens: Column, buckets: int) -> Column:
    """Bucket of every word with the word after it, one fewer than there are words."""
    pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, F.lit(1), pairs), F.slice(tokens, F.lit(2), pairs),
                      lambda a, b: F.hash(F.substring(a, -3, 3), F.substring(b, -3, 3)).bitwiseAND(F.lit(buckets - 1)))


def bucket_counts(docs: DataFrame, trusted: DataFrame, id: str, text: str, buckets: int) -> DataFrame:
    """``bucket, t, r``: how many n-grams of the trusted and of all texts fall into each bucket.

    ``trusted`` holds the ids of trusted texts.  Only ids and buckets meet
    them; the texts stay where they are read.
    """
    grams = docs.select(id, ngram_buckets(words(F.col(text)), buckets).cast("array<smallint>" if buckets <= 1 << 15 else "array<int>").alias("_grams"))
    ids = trusted.select(id).distinct().withColumn("_trusted", F.lit(True))
    return (grams.join(ids.hint("shuffle_hash"), id, "left").select("_trusted", F.explode("_grams").alias("bucket"))
            .groupBy(F.col("bucket").cast("int").alias("bucket")).agg(F.count("_trusted").alias("t"), F.count("*").alias("r")))


def log_ratios(counts: DataFrame, buckets: int) -> DataFrame:
    """One row with ``weights``: per bucket, the log of its share in trusted texts over its share in all.

    One is added to every count, so that unseen buckets stay finite.
    """
    every = counts.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    one = every.agg(F.sort_array(F.collect_list(F.struct("bucket", (F.col("t") + 1).alias("t"), (F.col("r") + 1).alias("r")))).alias("b"),
                    F.log(F.sum("t") + buckets).alias("t"), F.log(F.sum("r") + buckets).alias("r"))
    return one.select(F.transform("b", lambda x: F.log(x["t"]) - F.log(x["r"]) - F.col("t") + F.col("r")).alias("weights"))


def stretches(hashes: Column, width: int) -> Column:
    """Hash of every stretch of ``width`` words; null for a shorter text."""
    n = F.size(hashes)
    return F.when(n >= width, F.transform(F.sequence(F.lit(0), n - width), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])))


def text_statistics(docs: DataFrame, text: str, width: int = 5) -> DataFrame:
    """Add the base statistics, all as long, and the word array ``_words``; a null text has zeros.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside a stretch of ``width`` words that the
    text has at least twice, the first one included.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_words", words(F.col(text)))
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    docs = docs.withColumn("_runs", stretches(F.col("_hashes"), width))
    # Sort the stretches by hash, keep those that have an equal neighbour, and measure what they cover.
    found = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), found))
    same = lambda x, other: F.coalesce(x["h"] == F.get("_sorted", other)["h"], F.lit(False))
    docs = docs.withColumn("_starts", F.array_sort(F.transform(
        F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    covered = F.aggregate("_starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, i: F.struct(
        (a["n"] + i + width - F.greatest(a["end"], i)).alias("n"), (i + width).alias("end")))["n"]
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(SOLID))
    return docs.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(t, f"[^{SYMBOLS}]++", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_hashes", "_runs", "_sorted", "_starts")


def quality_rules(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text", buckets: int = 1 << 14,
                  threshold: float = -0.25, min_words: int = 10, repeat_percent: int = 20) -> DataFrame:
    """Add base statistics, ``ratio``, ``base_failed`` and ``kept`` to every row of ``docs``.

    ``trusted`` holds the ids of the texts that make up the target corpus.
    ``ratio`` is the mean log-likelihood ratio of the text's n-grams, 0 for a
    text without any.
    ``base_failed`` marks texts of fewer than ``min_words`` words, or with more
    than ``repeat_percent`` percent of their words in repeated stretches.
    ``kept`` holds if the base rules pass and ``ratio`` reaches ``threshold``.
    Rows are judged one by one: repeated rows get equal results, null texts
    fail the base rules, other columns stay (those of the added names are
    replaced), whole texts count, and an empty table gives an empty one.  ``buckets`` is a power
    of two.
    """
    weights = log_ratios(bucket_counts(docs, trusted, id, text, buckets), buckets).scalar()
    docs = text_statistics(docs, text).withColumn("_buckets", ngram_buckets(F.col("_words"), buckets)).withColumn("_weights", weights)
    total = F.aggregate("_buckets", F.lit(0.0), lambda a, b: a + F.coalesce(F.get("_weights", b), F.lit(0.0)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    docs = docs.withColumn("ratio", F.when(F.col("n_words") > 1, total / (F.col("n_words") - 1)).otherwise(0.0))
    return docs.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= threshold)).drop("_words", "_buckets", "_weights")
