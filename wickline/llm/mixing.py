"""Mix text sources to target weights with exact quotas per output shard.

Each source gets a target number of words.  Its documents are put in a random
order that reruns repeat, and the mix takes words from that order until the
target is reached, starting over when the source is used up.  The words of a
source fall into blocks of equal size.  A splitting tree deals the blocks out
to the output shards: every node divides its blocks between its two halves by
a draw without replacement over all sources at once (a multivariate
hypergeometric draw), so that every shard gets its exact share of blocks and
no block twice.  Inside a shard, rows are ordered by a hash.

Everything is DataFrame work: no document passes through the driver or
through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.common import BLANK, BLANKS, SOLID, words, written

#: A source's order is cut into ``2 ** RANGE_BITS`` hash ranges, so that prefix sums over one source run in parallel.
RANGE_BITS = 12

#: Columns that the mix adds.
MIX_COLUMNS = ("size", "source_size", "target", "copy", "copy_words", "shard", "place")


def source_targets(sizes: DataFrame, source: str = "source", weights: tuple[int, ...] = (1, 2, 3),
                   most: int = 3) -> DataFrame:
    """Target words per source: ``source, source_size, target, quota``.

    ``sizes`` has rows with a source and a ``size`` in words.  Sources in
    code point order, null last, weigh ``weights`` in turn and share the total
    of all sizes.  No target exceeds ``most`` times its source's size; the
    excess goes to the other sources by weight until none is above.  ``quota``
    is the target as a whole number of words.
    """
    per = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    per = (per.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
           .withColumn("_cap", most * F.col("source_size")))
    # Sources reach their cap in this order as the common level rises.
    rising = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col(source).asc_nulls_last())
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    per = per.withColumn("_level", level).withColumn("_capped", F.col("_cap") <= F.col("_level") * F.col("_weight"))
    common = F.max(F.when(~F.col("_capped"), F.col("_level"))).over(Window.partitionBy())
    target = F.when(F.col("_capped"), F.col("_cap").cast("double")).otherwise(common * F.col("_weight"))
    return per.select(source, "source_size", target.alias("target"), F.round(target).cast("long").alias("quota"))


def _left_half(counts: Column, half: Column, node: Column, seed: int) -> Column:
    """How many blocks of each source go to the left half of a tree node.

    Goes through the node's blocks once and takes each with the probability
    ``still wanted / still left``, which is an exact multivariate
    hypergeometric draw of ``half`` blocks.
    """
    def draw(state, source):
        def one(s, i):
            chance = F.abs(F.xxhash64(F.lit(seed), node, source["at"], i) % 1_000_003) / 1_000_003.0
            hit = F.when(chance * s["left"] < s["wanted"], 1).otherwise(0).cast("long")
            return F.struct((s["wanted"] - hit).alias("wanted"), (s["left"] - 1).alias("left"), (s["got"] + hit).alias("got"))

        start = F.struct(state["wanted"].alias("wanted"), state["left"].alias("left"), F.lit(0).cast("long").alias("got"))
        end = F.when(source["blocks"] > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), source["blocks"]), start, one)).otherwise(start)
        return F.struct(end["wanted"].alias("wanted"), end["left"].alias("left"),
                        F.concat(state["out"], F.array(end["got"])).alias("out"))

    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c)
    sources = F.transform(counts, lambda c, i: F.struct(i.alias("at"), c.alias("blocks")))
    first = F.struct(half.alias("wanted"), total.alias("left"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(sources, first, draw)["out"]


def shard_quotas(targets: DataFrame, source: str, levels: int, block_words: int, seed: int) -> DataFrame:
    """Blocks of each source for each of the ``2 ** levels`` shards: ``source, shard, first, blocks``.

    ``first`` counts the source's blocks in the shards before.  One row per
    tree node holds one number per source; the rows of a level are split in
    parallel.
    """
    blocks = F.ceil(F.col("quota") / block_words).cast("long")
    node = targets.agg(F.sort_array(F.collect_list(F.struct(F.col(source).isNull().alias("last"), F.col(source).alias("name"), blocks.alias("blocks")))).alias("all"))
    node = node.select(F.col("all.name").alias("names"), F.col("all.blocks").alias("counts"), F.lit(0).cast("long").alias("shard"))
    for level in range(levels):
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c)
        half = F.floor((total + F.col("shard") % 2) / 2)
        node = node.withColumn("_left", _left_half(F.col("counts"), half, F.col("shard") + (1 << level), seed))
        right = F.zip_with("counts", "_left", lambda c, x: c - x)
        node = node.select("names", F.posexplode(F.array("_left", right)).alias("_side", "counts"), "shard").select(
            "names", "counts", (F.col("shard") * 2 + F.col("_side")).alias("shard"))
    each = node.select("shard", F.explode(F.arrays_zip("names", "counts")).alias("q")).select(
        F.col("q.names").alias(source), "shard", F.col("q.counts").alias("blocks"))
    before = Window.partitionBy(source).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return each.withColumn("first", F.coalesce(F.sum("blocks").over(before), F.lit(0)))


def block_shards(targets: DataFrame, source: str, levels: int, block_words: int, seed: int) -> DataFrame:
    """The shard of every block: ``source, block, shard``.

    A source's blocks are put in hash order, and each shard takes its quota
    from there, so the shards' blocks are disjoint.
    """
    quotas = shard_quotas(targets, source, levels, block_words, seed).where("blocks > 0")
    all_blocks = targets.where("quota > 0").select(
        source, F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("quota") / block_words).cast("long") - 1)).alias("block"))
    order = Window.partitionBy(source).orderBy(F.xxhash64(F.lit(seed), F.col("block")), "block")
    ranked = all_blocks.withColumn("_rank", (F.row_number().over(order) - 1).cast("long"))
    slots = quotas.select(source, "shard", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias("_rank"))
    return (ranked.alias("r").join(slots.alias("s"), F.col(f"r.{source}").eqNullSafe(F.col(f"s.{source}")) & (F.col("r._rank") == F.col("s._rank")))
            .select(F.col(f"r.{source}").alias(source), "block", "shard"))


def take_words(sized: DataFrame, sums: DataFrame, targets: DataFrame, id: str, source: str, seed: int, whole: bool = False) -> DataFrame:
    """Add to each row ``source_size``, ``target``, ``taken`` and ``offset``.

    ``offset`` is the number of words before the document in its source's
    random order.  A source's ``taken`` words add up to its quota; only the
    document at which the quota ends is taken in part.  With ``whole`` that
    document is taken whole or left out, whichever ends nearer to the quota.
    """
    earlier = Window.partitionBy(source).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.select(F.col(source).alias("_s"), F.col("_range").alias("_r"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_before"))
    ranges = ranges.join(targets.withColumnRenamed(source, "_t"), F.col("_s").eqNullSafe(F.col("_t"))).drop("_t")
    inside = Window.partitionBy(source, "_range").orderBy("_place", id, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = with_place(sized, id, seed).withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(ranges, F.col(source).eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    offset = F.col("_before") + F.col("_inside")
    full = F.when(F.col("source_size") > 0, F.floor(F.col("quota") / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.col("quota") - full * F.col("source_size") - offset
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    if whole:
        part = F.when(2 * part >= F.col("size"), F.col("size")).otherwise(0)
    taken = F.col("size") * full + part
    return placed.withColumn("offset", offset).withColumn("taken", taken.cast("long")).drop(
        "_place", "_range", "_inside", "_before", "_s", "_r", "quota")


def with_place(sized: DataFrame, id: str, seed: int) -> DataFrame:
    """Add the document's place in the random order and the hash range it lies in."""
    place = F.xxhash64(F.lit(seed), F.col(id).cast("string"))
    return sized.withColumn("_place", place).withColumn("_range", F.shiftrightunsigned("_place", 64 - RANGE_BITS))


def deal_copies(taken: DataFrame, targets: DataFrame, id: str, source: str, levels: int, block_words: int, seed: int) -> DataFrame:
    """One row per copy of a taken document, with ``copy``, ``copy_words``, ``shard`` and ``place``."""
    copies = F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size"))),
        lambda c: F.struct(c.alias("copy"), F.least(F.col("size"), F.col("taken") - c * F.col("size")).alias("words")))
    rows = taken.where("taken > 0").withColumn("_c", F.explode(copies)).withColumns({"copy": F.col("_c.copy"), "copy_words": F.col("_c.words")})
    rows = rows.withColumn("_block", F.floor((F.col("copy") * F.col("source_size") + F.col("offset")) / block_words))
    dealt = block_shards(targets, source, levels, block_words, seed).select(F.col(source).alias("_s"), F.col("block").alias("_b"), "shard")
    rows = rows.join(dealt, F.col(source).eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b"))).drop("_c", "_block", "_s", "_b")
    return rows.withColumn("place", F.xxhash64(F.lit(seed), "shard", "copy", F.col(id).cast("string")))


def _sums(sized: DataFrame, id: str, source: str, seed: int) -> DataFrame:
    return written(with_place(sized, id, seed).groupBy(source, "_range").agg(F.sum("size").alias("size")), "source-sizes")


def mix_plan(sized: DataFrame, id: str = "doc_id", source: str = "source", levels: int = 4, block_words: int = 1 << 18, seed: int = 11) -> DataFrame:
    """What the mix takes from each document, without touching texts.

    ``sized`` has the columns ``id``, ``source`` and ``size`` (words); returns
    them with ``source_size``, ``target``, ``taken`` (words, repeats counted)
    and ``shards``, the sorted shards that get a copy.  Repeated rows count
    each for itself; documents without words take nothing; a null source is a
    source; an empty table gives an empty one.
    """
    sized = sized.select(id, source, "size")
    sums = _sums(sized, id, source, seed)
    targets = source_targets(sums, source)
    taken = written(take_words(sized, sums, targets, id, source, seed), "taken-words")
    row = [id, source, "size", "source_size", "target"]
    copies = deal_copies(taken, targets, id, source, levels, block_words, seed).groupBy(*row, "offset").agg(
        F.sum("copy_words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    rest = taken.where("taken = 0").select(*row, "taken", F.array().cast("array<bigint>").alias("shards"))
    return copies.select(*row, "taken", "shards").union(rest)


def mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", levels: int = 4,
        block_words: int = 1 << 18, seed: int = 11, whole: bool = False) -> DataFrame:
    """The mixed corpus: one row per copy of a document that the mix takes.

    Keeps the columns of ``docs`` and adds those in ``MIX_COLUMNS``: ``size``
    (words of the document), ``source_size`` and ``target`` (words),
    ``copy`` (from 0), ``copy_words`` (fewer than ``size`` only where a
    source's quota ends), ``shard`` and ``place``, the row's order in its
    shard.  A copy taken in part has its text cut behind the last word taken; with
    ``whole`` there is none, and a source may miss its target by half a document.
    Write with ``repartition("shard").sortWithinPartitions("shard", "place")``
    to lay the shards out.  Null and blank texts are never taken; an empty
    table gives an empty one.  Own columns that have one of the added names
    are replaced.
    """
    docs = docs.drop(*MIX_COLUMNS, "offset", "taken").withColumn("size", F.size(words(F.col(text))).cast("long"))
    sums = _sums(docs, id, source, seed)
    targets = source_targets(sums, source)
    rows = deal_copies(take_words(docs, sums, targets, id, source, seed, whole), targets, id, source, levels, block_words, seed)
    if whole:
        return rows.drop("offset", "taken")
    pieces = F.split(F.btrim(F.col(text), F.lit(BLANKS)), f"(?<={BLANK})(?={SOLID})")
    part = F.btrim(F.array_join(F.slice(pieces, F.lit(1), F.col("copy_words").cast("int")), ""), F.lit(BLANKS))
    return rows.withColumn(text, F.when(F.col("copy_words") < F.col("size"), part).otherwise(F.col(text))).drop("offset", "taken")
