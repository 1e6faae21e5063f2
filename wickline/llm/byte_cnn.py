"""Quality classifier: a small convolutional network over the bytes of a text.

The text is cut into overlapping chunks that together cover all of it.  Learned
filters slide over every chunk; each filter's largest response in a chunk is
one feature, and a linear layer turns the features into the chunk's log-odds.
Their mean over all chunks gives the text's probability.  Plain numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import text_bytes

#: Bytes in a chunk, and from the start of one chunk to the next.
CHUNK, STRIDE = 512, 384

#: Bytes that a filter spans, and number of filters.
WIDTH, FILTERS = 4, 8


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts as a matrix of bytes, and the text that each belongs to.

    The end of a text's last chunk is filled with zeros; an empty text has no chunk.
    """
    lengths = np.diff(offsets)
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - CHUNK) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    left = (lengths[owner] - start)[:, None]
    places = np.arange(CHUNK)[None, :]
    padded = np.append(data, np.zeros(CHUNK, dtype=np.uint8))
    return np.where(places < left, padded[np.minimum((offsets[owner] + start)[:, None] + places, len(padded) - 1)], np.uint8(0)), owner


def responses(rows: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Filter responses at every position of every chunk; ``pairs`` holds the filters' values by byte pair."""
    two = (rows[:, :-1].astype(np.int32) << 8) | rows[:, 1:]
    return pairs[0][two[:, : CHUNK - WIDTH + 1]] + pairs[1][two[:, 2 : CHUNK - WIDTH + 3]]


def by_pair(taps: np.ndarray) -> np.ndarray:
    """Tables of the four single-byte taps added up by pair of bytes."""
    return np.stack([(taps[i][:, None] + taps[i + 1][None, :]).reshape(65536, -1) for i in (0, 2)]).astype(np.float32)


def fit(rows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.01, seed: int = 5) -> dict[str, np.ndarray]:
    """Learn filters and output weights from labelled chunks with Adam."""
    rng = np.random.default_rng(seed)
    values = [rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), rng.normal(0, 0.3, FILTERS), np.zeros(1)]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            x, y = rows[order[at : at + batch]], labels[order[at : at + batch]]
            taps, out, bias = values
            n = CHUNK - WIDTH + 1
            r = sum(taps[j].astype(np.float32)[x[:, j : j + n]] for j in range(WIDTH))
            top = r.argmax(axis=1)
            best = np.take_along_axis(r, top[:, None, :], axis=1)[:, 0]
            error = (1 / (1 + np.exp(-(best @ out + bias))) - y) / len(x)
            back = error[:, None] * out[None, :]
            slope = np.zeros_like(taps)
            for j in range(WIDTH):
                np.add.at(slope[j], (np.take_along_axis(x, top + j, axis=1), np.arange(FILTERS)[None, :]), back)
            step += 1
            for k, g in enumerate((slope, best.T @ error + 1e-4 * out, np.array([error.sum()]))):
                means[k] = 0.9 * means[k] + 0.1 * g
                squares[k] = 0.999 * squares[k] + 0.001 * g**2
                values[k] = values[k] - rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    return {"pairs": by_pair(values[0]), "out": values[1], "bias": values[2]}


def fit_sample(sample: DataFrame, text: str = "text", label: str = "_label", per_text: int = 4, **options) -> dict[str, np.ndarray]:
    """Fit on a bounded labelled sample, with up to ``per_text`` chunks spread over each text."""
    table = sample.select(F.coalesce(text, F.lit("")).alias("t"), F.col(label).cast("double").alias("y")).toArrow().combine_chunks()
    if not table.num_rows:
        return {"pairs": np.zeros((2, 65536, FILTERS), np.float32), "out": np.zeros(FILTERS), "bias": np.zeros(1)}
    rows, owner = chunks(*text_bytes(table["t"].combine_chunks()))
    first = np.searchsorted(owner, owner)
    size = np.bincount(owner)[owner]
    place = np.arange(len(owner)) - first
    take = (place * per_text) // size != ((place - 1) * per_text) // size
    return fit(rows[take], table["y"].to_numpy()[owner[take]], **options)


def quality_score(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher means better), from the whole of each text.

    Null and empty texts get 0.  Rows are scored one by one; other columns
    stay, an own ``score`` is replaced.
    """
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for at in range(0, len(column), 64):
            part = column[at : at + 64]
            rows, owner = chunks(*text_bytes(part))
            logits = np.zeros(len(rows))
            for k in range(0, len(rows), 32):
                logits[k : k + 32] = responses(rows[k : k + 32], model["pairs"]).max(axis=1) @ model["out"] + model["bias"]
            count = np.bincount(owner, minlength=len(part))
            mean = np.bincount(owner, weights=logits, minlength=len(part)) / np.maximum(count, 1)
            out[at : at + 64] = np.where(count > 0, 1 / (1 + np.exp(-np.clip(mean, -50, 50))), 0.0)
        return pa.array(out)

    return docs.withColumn("score", score(F.col(text)))
