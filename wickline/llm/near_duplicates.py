"""Groups of near-duplicate documents by word shingles.

Two documents are linked if the Jaccard similarity of their shingle sets
reaches a bound; groups are the connected components of the links.

1. Every text is reduced to MinHash samples, cut into bands, and to an odd
   sketch: the samples folded into a bitmap in which each bit holds a parity.
   The number of bits in which two sketches differ estimates a high
   similarity precisely.  Texts with equal shingle sets are one class from
   here on, whatever their number.
2. Classes that share a band are candidates.  Their sketches decide which of
   them belong to one family; a family contains every group it touches.
3. Inside a family, all links are confirmed on the full shingle sets.

Buckets and families of any size are cut into blocks, and each two blocks meet
in a task of bounded size.  Tasks return spanning trees, never all pairs, so
what is shuffled grows with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import text_bytes, written
from wickline.llm.components import components
from wickline.llm.shingles import LOWER, batch_words, mix, shingle_sets

#: Bands and samples in a band: two texts at 0.85 share a band but for one case in a million.
BANDS, ROWS = 32, 6
SAMPLES = BANDS * ROWS

#: Bits of an odd sketch.
SKETCH_BITS = 1024

#: Four standard deviations of a similarity estimated from so many samples.
SLACK = 0.11

#: Documents in a block, and shingles in a block of full sets.
BLOCK, BLOCK_SHINGLES = 512, 1 << 21

_FACTORS = np.random.default_rng(23).integers(1, 2**62, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = "struct<n_shingles:bigint,sum:bigint,xor:bigint,bands:array<bigint>,sketch:binary>"


def batch_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The shingle set of every text, with A-Z folded to lower case."""
    data, offsets = text_bytes(column)
    return shingle_sets(*batch_words(LOWER[data], offsets), width) if len(data) else [np.zeros(0, np.uint64)] * len(column)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """For each factor, the smallest product with a shingle hash."""
    out = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 256):
        np.minimum(out, (_FACTORS[:, None] * shingles[None, at : at + 256]).min(axis=1), out=out)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of rows of samples: each sample flips one bit."""
    bits = (mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flat = np.bincount((bits + np.arange(len(samples))[:, None] * SKETCH_BITS).ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flat % 2).astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1)


def most_differing_bits(similarity: float) -> int:
    """In how many bits two sketches differ at this similarity, by expectation."""
    apart = 2 * SAMPLES * (1 - similarity)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * apart / SKETCH_BITS))))


def signature(text: Column, width: int) -> Column:
    @F.arrow_udf(_SIGNATURE)
    def sign(column: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, max(1, len(column)), 100):
            sets = batch_sets(column[at : at + 100], width)
            samples = np.array([minhash(s) for s in sets], dtype=np.uint64).reshape(-1, SAMPLES)
            bands = np.zeros((len(sets), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                bands = mix(bands + samples[:, k::ROWS])
            longs = lambda values: pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            parts.append(pa.StructArray.from_arrays([
                longs([len(s) for s in sets]), longs([s.sum(dtype=np.uint64) for s in sets]),
                longs([np.bitwise_xor.reduce(mix(s)) for s in sets]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), longs(bands.ravel())),
                pa.array([s.tobytes() for s in odd_sketches(samples)], pa.binary())],
                ["n_shingles", "sum", "xor", "bands", "sketch"]))
        return pa.concat_arrays(parts)

    return sign(text)


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first three columns, regrouped so that no part is torn; with the parts' boundaries."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        edges = _boundaries(table)
        rest = table.slice(edges[-1])
        if edges[-1]:
            yield table.slice(0, edges[-1]), edges
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])


def _boundaries(table: pa.Table) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for k in range(3):
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _tree(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest of the graph with this matrix."""
    open_nodes = np.ones(len(links), dtype=bool)
    for root in range(len(links)):
        if open_nodes[root]:
            open_nodes[root] = False
            waiting = [root]
            while waiting:
                node = waiting.pop()
                found = np.flatnonzero(links[node] & open_nodes)
                open_nodes[found] = False
                waiting.extend(found)
                yield from ((node, other) for other in found)


def _similar_sketches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    most = most_differing_bits(percent / 100 - SLACK)
    for table, edges in whole_parts(batches):
        ids, sizes = table["_id"].to_numpy(), table["n_shingles"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)

        def linked(a, b):
            near = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=-1, dtype=np.int64) <= most
            return near & (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))

        begins = edges[:-1] if edges[-1] == len(ids) else edges
        lengths = np.diff(np.append(begins, len(ids)))
        two = begins[lengths == 2]
        two = two[linked(two, two + 1)]
        pairs = [(ids[two], ids[two + 1])]
        for begin, n in zip(begins[lengths > 2], lengths[lengths > 2], strict=True):
            at = np.arange(begin, begin + n)
            matrix = np.array([linked(i, at) for i in at])
            tree = np.array(list(_tree(matrix)), dtype=np.int64).reshape(-1, 2)
            pairs.append((ids[begin + tree[:, 0]], ids[begin + tree[:, 1]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*pairs, strict=True)], ["a", "b"])


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    new = np.full(len(count), -1)
    new[shared] = np.arange(len(shared))
    place = new[place]
    owner, place = owner[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float64)
    step = max(1, (1 << 22) // len(sets))
    for at in range(0, len(shared), step):
        low, high = np.searchsorted(place, [at, at + step])
        part = np.zeros((len(sets), min(step, len(shared) - at)), dtype=np.float32)
        part[owner[low:high], place[low:high] - at] = 1
        out += part @ part.T
    return out


def _confirmed_links(batches: Iterator[pa.RecordBatch], percent: int, width: int) -> Iterator[pa.RecordBatch]:
    for table, edges in whole_parts(batches):
        ids = table["_id"].to_numpy()
        begins = edges[:-1] if edges[-1] == len(ids) else edges
        a, b = [], []
        for begin, end in zip(begins, np.append(begins[1:], len(ids)), strict=True):
            sets = [s for k in range(begin, end, 100) for s in batch_sets(table["_whole"].slice(k, min(100, end - k)).combine_chunks(), width)]
            sizes = np.array([len(s) for s in sets])
            common = intersections(sets)
            for i, j in _tree(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)):
                a.append(ids[begin + i])
                b.append(ids[begin + j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def in_block_pairs(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal the rows of each group into ``blocks`` blocks and repeat them so that each two blocks meet.

    The first three columns of the result name the part; a part's rows are
    next to each other in one partition.
    """
    columns = rows.columns
    own = F.pmod(F.xxhash64("_id"), blocks)
    rows = rows.select("*", own.alias("_own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_other"))
    part = [F.col(group), F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j")]
    rows = rows.select(*part, *[c for c in columns if c != group])
    return rows.repartition(group, "_i", "_j").sortWithinPartitions(group, "_i", "_j", "_id")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 85, width: int = 5) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Links texts whose intersection of shingle sets is at least ``percent``
    percent of the union, with shingles of ``width`` words.  A text of fewer
    words is one shingle; a text without words, or null, has none and stays
    alone.  ``component_id`` is the smallest id of the group, and ``kept``
    marks the row that has it.  Ids are whole numbers; rows that share an id
    are one document.  A row with a null id stays alone with a null component
    and is kept.  An empty table gives an empty one.
    """
    signed = written(docs.select(F.col(id).cast("long").alias("_id"), signature(F.col(text), width).alias("s")).select("_id", "s.*"), "signatures")
    usable = signed.where("_id is not null and n_shingles > 0")
    same_set = ["n_shingles", "sum", "xor"]
    classes = usable.groupBy(*same_set).agg(F.min("_id").alias("first"))
    classed = usable.join(classes, same_set)
    heads = classed.where("_id = first").select("_id", "n_shingles", "bands", "sketch")
    copies = classed.where("_id != first").select(F.col("_id").alias("a"), F.col("first").alias("b"))

    bands = heads.select("_id", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("_size")).where("_size > 1")
    buckets = bands.join(sizes, "band").join(heads.select("_id", "n_shingles", "sketch"), "_id")
    parts = in_block_pairs(buckets, "band", F.ceil(F.col("_size") / BLOCK))
    similar = parts.mapInArrow(lambda batches: _similar_sketches(batches, percent), "a bigint, b bigint")
    near = components(similar)
    families = near.select(F.col("node").alias("_id"), F.col("component").alias("family")).union(
        near.select("component", "component").distinct())
    families = families.join(heads.select("_id", "n_shingles"), "_id")
    totals = families.groupBy("family").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("_blocks"))
    families = families.join(totals, "family").select("_id", "family", "_blocks")
    texts = docs.select(F.col(id).cast("long").alias("_id"), F.col(text).alias("_whole")).join(families, "_id")
    parts = in_block_pairs(texts, "family", F.col("_blocks"))
    links = parts.mapInArrow(lambda batches: _confirmed_links(batches, percent, width), "a bigint, b bigint")
    groups = components(links.union(copies))
    found = signed.select("_id", "n_shingles").join(groups, F.col("_id") == F.col("node"), "left")
    component = F.coalesce("component", "_id")
    return found.select(F.col("_id").alias(id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept"))
