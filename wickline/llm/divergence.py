"""How far the vocabularies of a corpus's sources lie apart, language by language.

The share of every term in a source, in billionths, is compared with its share
in each other source of the language and in the language as a whole.

A pair of sources needs no more than its joint table: how many terms occur
``a`` times in one and ``b`` times in the other.  For all pairs at once these
tables come from one matrix product.  Every source has an indicator column for
each count that occurs in it, a one where a term has that count; the product of
this matrix's transpose with itself holds the joint tables of all pairs.  Terms
are split into blocks that are multiplied on their own, each block's tables are
priced, and the prices add up.

All arithmetic is exact: counts in the products stay far below the numbers
that their floating-point type can hold, everything else is integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.common import written
from wickline.llm.tokens import byte_set, lower_words

#: Bytes of terms: letters, and whatever lies outside ASCII.
LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Shares are counted in parts of this number.
WHOLE = 1_000_000_000
#: Terms in a block of the product, and sources in a tile of it.
BLOCK_TERMS, TILE_SOURCES = 512, 64
#: Columns of the indicator matrix that are multiplied at once.
PANEL = 2048
#: Text that is counted at once in a task.
_CHUNK_BYTES = 16 << 20

_COUNTS = "lang string, source string, term string, docs bigint, n bigint"


def _counted(batch: pa.Table) -> pa.RecordBatch:
    """Occurrences and documents of each term in each group of a few documents."""
    words, firsts = lower_words(batch["text"].combine_chunks(), LETTERS)
    groups = pa.StructArray.from_arrays([batch[c].combine_chunks() for c in ("lang", "source")], ["lang", "source"])
    names = pd.MultiIndex.from_arrays([groups.field(0).to_pandas(), groups.field(1).to_pandas()])
    codes, distinct = pd.factorize(names)
    size = max(1, len(words.dictionary))
    owner = np.repeat(np.arange(len(codes)), np.diff(firsts))
    pairs, n = np.unique(owner * size + words.indices.to_numpy(zero_copy_only=False), return_counts=True)
    keys, place = np.unique(codes[pairs // size] * size + pairs % size, return_inverse=True)
    name = pa.array([x[0] for x in distinct], pa.string()), pa.array([x[1] for x in distinct], pa.string())
    of_group = pa.array(keys // size)
    return pa.RecordBatch.from_arrays([
        name[0].take(of_group), name[1].take(of_group), words.dictionary.take(pa.array(keys % size)).cast(pa.string()),
        pa.array(np.bincount(place, minlength=len(keys)).astype(np.int64)),
        pa.array(np.bincount(place, weights=n, minlength=len(keys)).astype(np.int64))], ["lang", "source", "term", "docs", "n"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= _CHUNK_BYTES:
            yield _counted(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if size:
        yield _counted(pa.Table.from_batches(waiting))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, docs, n``: documents of the group that hold the term, and its occurrences there."""
    return docs.mapInArrow(_count_batches, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def share(n: Column, total: Column) -> Column:
    """One more than the share of ``n + 2`` in ``total``, in whole billionths."""
    return F.call_function("div", (n.cast("decimal(20,0)") + 2) * WHOLE, total.cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    return np.array([(int(n) + 2) * WHOLE // total + 1 for n in counts], dtype=np.int64)


def joint_prices(counts: np.ndarray, totals: list[int]) -> np.ndarray:
    """For every pair of rows of ``counts`` (sources by terms) the summed distance of their terms' shares.

    The product of the indicator matrix with its transpose, in panels of
    columns, gives how many terms have each pair of counts.
    """
    ones, shares, begins = [], [], [0]
    for row, total in zip(counts, totals, strict=True):
        levels, place = np.unique(row, return_inverse=True)
        ones.append((place == np.arange(len(levels))[:, None]).astype(np.float32))
        shares.append(_shares(levels, total))
        begins.append(begins[-1] + len(levels))
    ones, p, begins = np.concatenate(ones), np.concatenate(shares), np.array(begins)
    prices = np.zeros((len(p), len(counts)), dtype=np.int64)
    source = np.repeat(np.arange(len(counts)), np.diff(begins))
    for a in range(0, len(p), PANEL):
        for b in range(0, len(p), PANEL):
            terms = ones[a : a + PANEL] @ ones[b : b + PANEL].T
            x, y = np.nonzero(terms)
            px, py = p[x + a], p[y + b]
            np.add.at(prices, (x + a, source[y + b]), terms[x, y].astype(np.int64) * ((px - py) ** 2 // (px + py)))
    return np.add.reduceat(prices, begins[:-1], axis=0)


def _price_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Prices of all pairs of sources of a tile pair over the terms of one block."""
    sources = rows[rows["term"].isna()].drop_duplicates("source")
    place = pd.Series(np.arange(len(sources)), index=sources["source"])
    rows = rows[rows["term"].notna()]
    terms, distinct = pd.factorize(rows["term"])
    counts = np.zeros((len(sources), len(distinct)), dtype=np.int64)
    counts[place[rows["source"]].to_numpy(), terms] = rows["n"]
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    if len({key[2], key[3]}) == 2:  # two tiles: pairs inside one of them belong to its own block
        tile = sources["tile"].to_numpy()
        a, b = a[tile[a] != tile[b]], b[tile[a] != tile[b]]
    prices = joint_prices(counts, sources["total"].tolist()) if len(distinct) else np.zeros((len(sources),) * 2, dtype=np.int64)
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": key[0], "source": names[a], "item": names[b], "value": prices[a, b], "terms": len(distinct)})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets every source of a language apart.

    The vocabulary of a language is the terms in at least ``min_docs`` of its
    documents; a term is a run of letters or characters outside ASCII, with
    A-Z lower-cased.  Part ``pair`` has a row for each other source of the
    language, with the distance between both over the whole vocabulary.  Part
    ``term`` has the ``top`` terms whose share in the source exceeds that in
    the language, with their distance.  Ranks run by falling value, then by
    item.

    Null languages, sources and texts count as empty strings.  Sources without
    any term take part with empty counts, and in a language without vocabulary
    all pairs have the value 0.  Whole texts count, repeated rows count again,
    an empty table gives an empty one, and other columns are not read.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = written(term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("_docs"), F.sum("n").alias("lang_n")).where(F.col("_docs") >= min_docs).drop("_docs")
    kept = written(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-terms")

    sizes = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n")).groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    order = Window.partitionBy("lang").orderBy("source")
    groups = (docs.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", "v", (F.coalesce("total", F.lit(0)) + 2 * F.col("v")).alias("total"), (F.col("lang_total") + 2 * F.col("v")).alias("lang_total"),
                      F.floor((F.row_number().over(order) - 1) / TILE_SOURCES).cast("int").alias("tile"), F.count("*").over(Window.partitionBy("lang")).alias("_sources")))
    groups = written(groups.withColumn("tiles", F.ceil(F.col("_sources") / TILE_SOURCES).cast("int"))
                     .withColumn("blocks", F.ceil(F.col("v") / BLOCK_TERMS).cast("int")).drop("_sources"), "sources")

    distinct = kept.join(groups, ["lang", "source"]).withColumns({"p": share(F.col("n"), F.col("total")), "q": share(F.col("lang_n"), F.col("lang_total"))})
    distinct = distinct.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))

    # Every block gets the terms of its sources, and a row without a term for each source.
    rows = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", "total", "tile", "tiles", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))
    heads = groups.where("blocks > 0").select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("n"), "total", "tile", "tiles",
                                              F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    rows = rows.unionByName(heads).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.withColumns({"one": F.least("tile", "_other"), "two": F.greatest("tile", "_other")}).drop("tiles", "_other")
    priced = (rows.groupBy("lang", "block", "one", "two").applyInPandas(_price_block, "lang string, source string, item string, value bigint, terms bigint")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms")))

    # Terms that neither tile of a pair holds were in none of its blocks: their counts are 0 on both sides.
    one = groups.select("lang", "source", "v", "total")
    two = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("_total"))
    absent = distance(share(F.lit(0), F.col("total")), share(F.lit(0), F.col("_total"))) * (F.col("v") - F.coalesce("terms", F.lit(0)))
    pairs = one.join(two, "lang").where("source <> item").join(priced, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("value", F.lit(0)) + F.coalesce(absent, F.lit(0))).alias("value"))

    by_value = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = distinct.withColumn("rank", by_value).where(F.col("rank") <= top)
    return pairs.withColumn("rank", by_value).unionByName(best)
