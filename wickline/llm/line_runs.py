"""Remove runs of words that occurred earlier in the corpus.

A run is repeated if each stretch of ``min_words`` words in it occurred
earlier, so runs are found word by word: they may start and end anywhere in a
sentence or line, in any script that parts words by white space.

Comparing all stretches of a corpus would take a row a word.  Winnowing gives
fingerprints that need few rows and miss nothing:

1. One word in eight is an anchor, by its hash.  Every stretch has a mark, the
   smallest hash among the groups of eight words that begin at an anchor inside
   it.  Equal stretches always share a mark, and neighbouring stretches mostly
   have the same one; they make one row, a *span*.  The few stretches without
   an anchor are spans of their own.
2. Spans are joined by their marks.  Where a whole span occurred earlier, it
   goes as a whole.
3. Spans with the same mark and other words around it hold the edges of runs.
   Only these are compared stretch by stretch, which extends the match both
   ways up to the last equal word.

Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import BLANK, BLANKS, SOLID, written

#: Words in a group that is hashed for the marks, at most.
GROUP = 8
#: One word in so many is an anchor; a power of two.
ANCHORS = 8
#: Anchors on each side that a group is compared with.  Further ones can only make spans overlap.
NEIGHBOURS = 4

_RUNS = "array<struct<a:int,b:int>>"


def with_spacing(df: DataFrame, text: str) -> DataFrame:
    """Add ``_spaced``, the text with spaces for line ends, and ``_plain``: whether single spaces part its words then."""
    df = df.withColumn("_spaced", F.replace(F.col(text), F.lit("\n"), F.lit(" ")))
    odd = F.col("_spaced").contains("  ") | F.col("_spaced").startswith(" ") | F.col("_spaced").endswith(" ") | F.col("_spaced").rlike("[\\x09-\\x0D]")
    return df.withColumn("_plain", ~odd)


def with_words(df: DataFrame, text: str) -> DataFrame:
    """Add the array ``_words``, null for texts without words.  Splitting at single spaces is several times faster than at a pattern."""
    df = with_spacing(df, text)
    spaced = F.when(F.col("_plain"), F.col("_spaced")).otherwise(F.regexp_replace(F.btrim("_spaced", F.lit(BLANKS)), f"{BLANK}+", " "))
    return df.withColumn("_spaced", spaced).withColumn("_words", F.when(F.col("_spaced") != "", F.split("_spaced", " "))).drop("_spaced", "_plain")


def words_hash(first: Column, n: Column | int) -> Column:
    """The hash of ``n`` words from the word ``first`` on."""
    return F.xxhash64(F.slice("_words", first + 1, n))


def marked_spans(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    """The spans of all texts: ``_id, _text, mark, span`` (a hash of all its words), ``first`` and ``last`` (its stretches).

    Where a text has a mark again, ``span`` also depends on the place, so that
    those spans are compared stretch by stretch.
    """
    group = min(GROUP, min_words)
    reach = min_words - group + 1
    n = F.size("_words")
    df = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("_id"), F.hash(text).alias("_text"), F.col(text).alias("_own"))
    df = with_words(df, "_own").drop("_own")
    anchors = F.filter(F.transform("_words", lambda w, i: F.when(F.hash(w).bitwiseAND(ANCHORS - 1) == 0, i)), lambda i: i <= n - group)
    # The place behind the last group closes the list, so that stretches behind the last anchor are seen as well.
    df = df.withColumn("_at", F.concat(anchors, F.array(n - group + 1)))

    def alone(at: Column, k: Column) -> Column:
        """Stretches between two anchors that hold neither."""
        begin = F.coalesce(F.get("_at", k - 1), F.lit(-1)) + 1
        return F.when(begin <= at - reach, F.sequence(begin, at - reach)).otherwise(F.array().cast("array<int>"))

    hashes = F.transform("_at", lambda at: F.when(at <= n - group, F.xxhash64(*(F.get("_words", at + j) for j in range(group)))))
    df = df.withColumn("_marks", hashes).withColumn("_alone", F.flatten(F.transform("_at", alone)))
    df = df.withColumn("_again", F.size(F.array_distinct("_marks")) < F.size("_marks")).withColumn("_at", F.concat("_at", "_alone")).drop("_alone")
    df = df.select("*", F.posexplode_outer("_at").alias("_k", "_here"))

    at, k, mark = F.col("_here"), F.col("_k"), F.get("_marks", F.col("_k"))
    before = F.coalesce(*(F.when(F.get("_marks", k - j) <= F.col("mark"), F.get("_at", k - j)) for j in range(1, NEIGHBOURS + 1)))
    behind = F.coalesce(*(F.when(F.get("_marks", k + j) < F.col("mark"), F.get("_at", k + j)) for j in range(1, NEIGHBOURS + 1)))
    df = df.withColumn("mark", mark)
    df = df.withColumn("first", F.when(F.col("mark").isNull(), at).otherwise(F.greatest(F.lit(0), at - reach + 1, before + 1)))
    df = df.withColumn("last", F.least(at, n - min_words, behind - reach)).where("first <= last")
    df = df.select("_id", "_text", "_again", "mark", "first", "last", words_hash(F.col("first"), F.col("last") - F.col("first") + min_words).alias("span"))
    place = F.when(F.col("_again") | F.col("mark").isNull(), F.xxhash64("span", "first")).otherwise(F.col("span"))
    return df.select("_id", "_text", F.coalesce("mark", "span").alias("mark"), place.alias("span"), "first", "last")


def repeated_spans(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    """Stretches that occurred earlier, one row per text: ``_id, _text, _gone`` (their ranges ``first`` to ``last``).

    A stretch goes if an equal one lies in a document with a smaller id, or
    earlier in the same document without sharing a word with it.
    """
    own = F.struct("_id", "_text")
    spans = written(marked_spans(docs, id, text, min_words), "spans")
    shared = spans.groupBy("mark").agg(F.count("*").alias("_n")).where("_n > 1").select("mark")
    spans = written(spans.join(shared, "mark", "left_semi"), "shared-spans")

    heads = written(spans.groupBy("mark", "span").agg(F.min(F.struct("_id", "_text", "first", "last")).alias("_head"), F.count("*").alias("_n")), "first-spans")
    whole = spans.join(heads.where("_n > 1"), ["mark", "span"]).where(own > F.struct("_head._id", "_head._text"))

    edges = heads.join(heads.groupBy("mark").agg(F.count("*").alias("_k")).where("_k > 1"), "mark", "left_semi").select("_head.*")
    edges = edges.groupBy("_id", "_text").agg(F.flatten(F.collect_list(F.sequence("first", "last"))).alias("_at"))
    runs = docs.select(id, F.col(text).alias("_own")).join(edges, (F.col(id) == F.col("_id")) & (F.hash("_own") == F.col("_text")))
    runs = with_words(runs.select("_id", "_text", "_at", "_own"), "_own").select("_id", "_text", "_words", F.explode_outer("_at").alias("at"))
    runs = written(runs.select("_id", "_text", words_hash(F.col("at"), min_words).alias("run"), "at"), "stretches")
    first = runs.groupBy("run").agg(F.min(F.struct("_id", "_text", "at")).alias("_origin"), F.count("*").alias("_n")).where("_n > 1")
    origin = F.struct("_origin._id", "_origin._text")
    single = runs.join(first, "run").where((own > origin) | ((own == origin) & (F.col("at") >= F.col("_origin.at") + min_words)))

    gone = whole.select("_id", "_text", "first", "last").unionByName(single.select("_id", "_text", F.col("at").alias("first"), F.col("at").alias("last")))
    return gone.groupBy("_id", "_text").agg(F.collect_list(F.struct("first", "last")).alias("_gone"))


def merged(ranges: str, min_words: int) -> Column:
    """Ranges of stretches as runs of words from ``a`` up to ``b``; runs that touch are one."""
    def close(x: Column) -> Column:
        return F.when(x["a"].isNull(), x["runs"]).otherwise(F.concat(x["runs"], F.array(F.struct(x["a"].alias("a"), x["b"].alias("b")))))

    def add(x: Column, r: Column) -> Column:
        end, joins = r["last"] + min_words, r["first"] <= x["b"]
        return F.struct(F.when(joins, x["runs"]).otherwise(close(x)).alias("runs"), F.when(joins, x["a"]).otherwise(r["first"]).alias("a"),
                        F.when(joins, F.greatest(x["b"], end)).otherwise(end).alias("b"))

    none = F.lit(None).cast("int")
    return F.aggregate(F.sort_array(ranges), F.struct(F.array().cast(_RUNS).alias("runs"), none.alias("a"), none.alias("b")), add, close)


def without_runs(df: DataFrame, text: str) -> DataFrame:
    """Take the runs of words in ``_runs`` out of ``text``; where that is null, the text stays.

    White space behind a run goes along, but line ends stay unless nothing is
    left of the line.
    """
    df = with_spacing(df.withColumn("_own", F.when(F.col("_runs").isNotNull(), F.col(text))), "_own").drop("_spaced")
    # A part is a word with the white space behind it; in plain texts single spaces are left out and put back with ``gap``.
    # White space at the beginning is a part of its own.
    plain = F.split(F.replace("_own", F.lit("\n"), F.lit("\n ")), " ")
    df = df.withColumn("_parts", F.when(F.col("_plain"), plain).otherwise(F.split("_own", f"(?<={BLANK})(?={SOLID})")))
    gap, lead = F.when(F.col("_plain"), " ").otherwise(""), F.col("_own").rlike(f"^{BLANK}").cast("int")
    df = df.withColumn("_gap", gap).withColumn("_cuts", F.transform("_runs", lambda r: F.struct((r["a"] + lead).alias("a"), (r["b"] + lead).alias("b"))))

    def opens_line(run: Column) -> Column:
        return (run["a"] == 0) | F.get("_parts", run["a"] - 1).contains("\n")

    def between(begin: Column, end: Column) -> Column:
        kept = F.call_function("array_join", F.slice("_parts", begin + 1, end - begin), F.col("_gap"))
        return F.when(begin < end, F.concat(kept, "_gap")).otherwise("")

    def behind(run: Column, k: Column) -> Column:
        """What stays from behind a run up to the next, without the line end of a line that is gone."""
        rest = F.regexp_extract(F.get("_parts", run["b"] - 1), r"(?s)\n.*", 0)
        rest = F.when(opens_line(run), F.substring(rest, 2, 1 << 30)).otherwise(rest)
        return F.concat(rest, between(run["b"], F.coalesce(F.get("_cuts", k + 1)["a"], F.size("_parts"))))

    last = F.element_at("_cuts", -1)
    to_end = last["b"] == F.size("_parts")
    df = df.withColumn("_kept", F.concat(between(F.lit(0), F.get("_cuts", 0)["a"]), F.array_join(F.transform("_cuts", behind), "")))
    # If the last line is gone, so is the line end before it.
    kept = (F.when(to_end & opens_line(last) & ~F.element_at("_parts", -1).contains("\n"), F.regexp_replace("_kept", "\n[ \\t\\x0B\\f\\r]*\\z", ""))
            .when(~to_end & F.col("_plain"), F.expr("left(_kept, length(_kept) - 1)")).otherwise(F.col("_kept")))
    kept = F.when(F.col("_plain"), F.replace(kept, F.lit("\n "), F.lit("\n"))).otherwise(kept)
    return df.withColumn(text, F.when(F.col("_runs").isNotNull(), kept).otherwise(F.col(text))).drop("_own", "_plain", "_parts", "_gap", "_cuts", "_kept")


def drop_repeated_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated runs taken out of ``text``.

    Adds ``n_removed_words``.  Every run of ``min_words`` or more words that
    occurred earlier is found and goes from its first to its last word;
    shorter repeats stay.  "Earlier" follows the ids.  Rows that are equal in
    id and text are one document and get the same result.  Null texts, and
    rows with a null id, stay as they are; a text of which every word goes
    becomes empty.  An empty table gives an empty one.
    """
    docs = docs.drop("n_removed_words")
    gone = repeated_spans(docs, id, text, min_words).select("_id", "_text", merged("_gone", min_words).alias("_runs"))
    joined = docs.join(gone, (F.col(id) == F.col("_id")) & (F.hash(text) == F.col("_text")), "left").drop("_id", "_text")
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["b"] - r["a"])
    return without_runs(joined.withColumn("n_removed_words", F.coalesce(removed, F.lit(0))), text).drop("_runs")
