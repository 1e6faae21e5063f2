"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the words of a text and their beginnings.  In the
labelled texts, identity terms are swapped for other terms of the same kind,
and the fit penalises every change of score that a swap causes.  A group that
is often insulted in the labelled texts therefore gains no weight of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that name groups of people, by kind; a term is swapped for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("frauen", "männer"),
    ("muslime", "christen", "juden"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)

PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>-_/\\«»¿¡…"


def word_features(word: str) -> tuple[str, ...]:
    """The word itself, and its beginnings of 4, 5 and 6 letters marked by a star."""
    word = word.strip(PUNCTUATION)
    return (word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) >= n)) if word else ()


def _features(text: str) -> set[str]:
    return {f for w in set(text.lower().split()) for f in word_features(w)}


def swap_terms(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The lower-cased text with every identity term replaced by the next one of its kind."""
    following = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    return " ".join(w.replace(bare, following[bare]) if (bare := w.strip(PUNCTUATION)) in following else w for w in text.lower().split())


def fit(texts: list[str], labels: np.ndarray, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, penalty: float = 10.0,
        least: int = 5, steps: int = 300) -> dict[str, float]:
    """Weights by feature, and the constant under the empty string.

    Features take part if they occur in at least ``least`` texts and tell the
    classes apart by more than chance (four standard deviations).  ``penalty``
    weighs the squared change of score under a swap of identity terms.
    Without a toxic text nothing tells what is toxic: the constant is then
    strongly negative, and every text scores near 0.
    """
    if not np.any(labels):
        return {"": -20.0}
    names: dict[str, int] = {}  # numbers take far less room than the features of every text

    def numbers(text: str) -> np.ndarray:
        return np.array([names.setdefault(f, len(names)) for f in sorted(_features(text))], dtype=np.int64)

    found = [numbers(t) for t in texts]
    labels = np.asarray(labels, dtype=float)
    positive = max(labels.sum(), 1.0)
    negative = max(len(labels) - positive, 1.0)
    counts = np.zeros((2, len(names)))
    for f, y in zip(found, labels, strict=True):
        counts[int(y), f] += 1
    share = counts.sum(axis=0) / max(len(labels), 1)
    chance = np.sqrt(share * (1 - share) * (1 / positive + 1 / negative))
    telling = (counts.sum(axis=0) >= least) & (np.abs(counts[1] / positive - counts[0] / negative) > 4 * chance)
    column = np.where(telling, np.cumsum(telling) - 1, -1)
    kept = [f for f, i in names.items() if telling[i]]

    def rows(lists: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(lists), len(kept)), dtype=np.float32)
        for r, f in enumerate(lists):
            places = column[f[f < len(column)]]
            out[r, places[places >= 0]] = 1
        return out

    x = rows(found)
    swapped = {i: new for i, t in enumerate(texts) if (new := swap_terms(t, terms)) != " ".join(t.lower().split())}
    change = rows([numbers(t) for t in swapped.values()]) - x[list(swapped)]
    weights, bias, speed = np.zeros(len(kept)), 0.0, np.full(len(kept) + 1, 1e-8)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - labels
        slope = x.T @ error / max(len(labels), 1) + 1e-4 * weights
        if len(change):
            slope += penalty * change.T @ (change @ weights) / len(change)
        slope = np.append(slope, error.sum() / max(len(labels), 1))
        speed += slope**2
        step = 0.3 * slope / np.sqrt(speed)
        weights, bias = weights - step[:-1], bias - step[-1]
    return {"": float(bias), **{f: float(w) for f, w in zip(kept, weights, strict=True)}}


def fit_sample(sample: DataFrame, text: str = "text", label: str = "_label", **options) -> dict[str, float]:
    """Fit on a bounded labelled sample; see ``common.labelled_sample``.

    One task fits the whole sample, in an order of its own, so neither the
    driver's memory nor the layout of the files matters.
    """
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((t, y) for batch in batches for t, y in zip(batch["t"].to_pylist(), batch["y"].to_pylist(), strict=True))
        model = fit([t for t, _ in rows], np.array([y for _, y in rows], dtype=float), **options)
        yield pa.RecordBatch.from_pydict({"feature": list(model), "weight": list(model.values())})

    rows = sample.select(F.coalesce(text, F.lit("")).alias("t"), F.col(label).cast("double").alias("y")).repartition(1)
    return {r.feature: r.weight for r in rows.mapInArrow(fitted, "feature string, weight double").collect()} or fit([], np.zeros(0), **options)


def toxicity_score(docs: DataFrame, model: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher means likelier toxic), from the whole of each text.

    Null and empty texts get the score of a text without any telling word.
    Rows are scored one by one; other columns stay, an own ``score`` is
    replaced.
    """
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        known: dict[str, tuple[str, ...]] = {}
        out = np.zeros(len(column))
        for i, t in enumerate(column):
            seen = set()
            for w in set((t.as_py() or "").lower().split()):
                telling = known.get(w)
                if telling is None:
                    telling = known[w] = tuple(f for f in word_features(w) if f in model)
                if telling:
                    seen.update(telling)
            out[i] = model[""] + sum(model[f] for f in sorted(seen))
        return pa.array(1 / (1 + np.exp(-np.clip(out, -50, 50))))

    return docs.withColumn("score", score(F.col(text)))
