"""Approximate nearest neighbours by inner product, with a graph built by NN-descent.

The vectors are dealt by hash into cells of bounded size.  In each cell every
vector starts with random neighbours.  A round joins the neighbours of the
neighbours, in both directions, to each vector and keeps the best of them; a
few rounds give a graph of near neighbours.  A query walks greedily through
the graph of every cell, from the best vectors seen so far to their
neighbours, until no better ones turn up; the best of all cells are its
result.  Equal vectors are one node of the graph.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.common import written
from wickline.session import cut_lineage

#: Vectors in a cell and queries in a block, about.
CELL, QUERIES = 8192, 4096

#: Neighbours of a node, rounds of descent, and vectors that a search keeps in view.
DEGREE, ROUNDS, VIEW = 24, 3, 160


def _matrix(column: pa.ChunkedArray, dtype=np.float32) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype)


def descend(cell: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """The neighbour graph: ``cell, node, near`` for rows of ``cell, node, vector``.

    The vectors get one more component that makes all of them equally long, so
    that near means a high inner product for long and short vectors alike.
    """
    longest = cell.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 0.0

    def best(key, vectors, found):
        vectors = vectors.sort_by("node")
        nodes, x = vectors["node"].to_numpy(), _matrix(vectors["vector"])
        x = np.hstack([x, np.sqrt(np.maximum(longest - (x.astype(np.float64) ** 2).sum(axis=1), 0))[:, None].astype(np.float32)])
        lists = dict(zip(found["node"].to_pylist(), found["found"].to_pylist(), strict=True))
        rng, near = np.random.default_rng(len(nodes)), []
        for i, node in enumerate(nodes):
            other = np.searchsorted(nodes, np.array(lists.get(int(node), ()), dtype=np.int64)) if found.num_rows else rng.integers(0, len(nodes), degree)
            other = np.unique(other)
            other = other[other != i]
            score = x[other] @ x[i]
            near.append(nodes[other[np.argsort(-score, kind="stable")[:degree]]])
        return pa.table({"cell": pa.array(np.full(len(nodes), key[0].as_py())), "node": pa.array(nodes), "near": pa.array(near, pa.list_(pa.int64()))})

    schema = "cell bigint, node bigint, near array<bigint>"
    graph = cell.select("cell", "node", F.array().cast("array<bigint>").alias("found")).where("false")
    for _ in range(rounds + 1):
        graph = cut_lineage(cell.groupBy("cell").cogroup(graph.groupBy("cell")).applyInArrow(best, schema))
        links = graph.select("cell", "node", F.explode("near").alias("via"))
        links = links.union(links.select("cell", F.col("via").alias("node"), F.col("node").alias("via")))
        beyond = links.join(graph.select("cell", F.col("node").alias("via"), F.array_append("near", F.col("node")).alias("next")), ["cell", "via"])
        beyond = beyond.groupBy("cell", "node").agg(F.array_distinct(F.flatten(F.collect_list("next"))).alias("found"))
        last, graph = graph, beyond
    return last


def walk(x: np.ndarray, near: np.ndarray, queries: np.ndarray, view: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search of all queries at once: places of the best vectors and their scores.

    ``near`` holds the neighbours' places, -1 where there is none.  In every
    round each query opens its ``steps`` best vectors not opened before.
    """
    n, rows = len(x), np.arange(len(queries))[:, None]
    start = np.unique(np.linspace(0, n - 1, min(n, view)).astype(np.int64))
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[:, start] = seen[:, n] = True
    places = np.full((len(queries), view), n)
    scores = np.full((len(queries), view), -np.inf, dtype=np.float32)
    places[:, : len(start)], scores[:, : len(start)] = start, queries @ x[start].T
    opened = places == n
    padded = np.vstack([x, np.zeros((1, x.shape[1]), dtype=x.dtype)])
    links = np.vstack([np.where(near < 0, n, near), np.full((1, near.shape[1]), n)])
    while not opened.all():
        order = np.argsort(np.where(opened, np.inf, -scores), axis=1, kind="stable")[:, :steps]
        chosen = np.where(np.take_along_axis(opened, order, axis=1), n, np.take_along_axis(places, order, axis=1))
        np.put_along_axis(opened, order, True, axis=1)
        found = np.sort(links[chosen].reshape(len(queries), -1), axis=1)
        new = ~seen[rows, found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        found = np.where(new, found, n)
        score = np.full(found.shape, -np.inf, dtype=np.float32)
        q, k = np.nonzero(new)
        score[q, k] = np.einsum("ij,ij->i", queries[q], padded[found[q, k]])
        places, scores = np.hstack([places, found]), np.hstack([scores, score])
        opened = np.hstack([opened, found == n])
        top = np.argsort(-scores, axis=1, kind="stable")[:, :view]
        places, scores, opened = (np.take_along_axis(a, top, axis=1) for a in (places, scores, opened))
    return places, scores


def search(vectors: DataFrame, queries: DataFrame, id: str = "vec_id", vector: str = "embedding", count: int = 20, view: int = VIEW) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for each row of ``queries``, without the query's own id.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: the largest inner
    products in double precision, ties to the smaller id.  Vectors that are
    null, zero, or hold a null or a non-finite number take no part, nor do
    those of another length than most.  Equal vectors are all found.  Rows
    with the same id and vector count once.  No usable vector gives an empty
    table.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return df.where(fine).dropDuplicates(["id", "vector"])

    rows = usable(vectors)
    length = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    rows = written(rows.where(F.size("vector") == length), "vectors")
    copies = rows.withColumn("_n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("_n") <= count + 1)
    heads = copies.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))
    heads = written(heads, "nodes")
    cells = max(1, -(-heads.count() // CELL))
    cell = heads.select(F.pmod(F.xxhash64("node"), F.lit(cells)).alias("cell"), "node", "vector")
    graph = descend(cell)

    asked = usable(queries).where(F.size("vector") == length)
    blocks = max(1, -(-asked.count() // QUERIES))
    both = cell.join(graph, ["cell", "node"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))).alias("cell"),
                         F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector")

    def ask(key, index, asked):
        if not index.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        index = index.sort_by("node")
        nodes, exact = index["node"].to_numpy(), _matrix(index["vector"], np.float64)
        links = [np.searchsorted(nodes, np.array(r, dtype=np.int64)) for r in index["near"].to_pylist()]
        back = [[] for _ in nodes]
        for i, r in enumerate(links):
            for j in r:
                if len(back[j]) < DEGREE:
                    back[j].append(i)
        near = np.full((len(nodes), 2 * DEGREE), -1)
        for i, r in enumerate(links):
            near[i, : len(r)] = r
            near[i, DEGREE : DEGREE + len(back[i])] = back[i]
        ids, wanted, out = asked["id"].to_numpy(), _matrix(asked["vector"], np.float64), []
        for at in range(0, len(ids), 128):
            q = wanted[at : at + 128]
            places, _ = walk(exact.astype(np.float32), near, q.astype(np.float32), max(view, count + 1))
            r, k = np.nonzero(places < len(nodes))
            found = places[r, k]
            score = np.einsum("ij,ij->i", q[r], exact[found])
            order = np.lexsort((nodes[found], -score, r))
            rank = np.arange(len(order)) - np.searchsorted(r[order], r[order])
            order = order[rank <= count]
            out.append((ids[at + r[order]], nodes[found[order]], score[order]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "node", "score"])

    found = both.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInArrow(ask, "query_id bigint, node bigint, score double")
    found = found.join(heads.select("node", "ids"), "node").select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
