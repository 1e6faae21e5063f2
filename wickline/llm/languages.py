"""Language identification with one Bloom filter per language, stored bit by bit side by side.

Every slot of the filter holds a bitmask with one bit per language.  Looking
up an n-gram (four bytes of the lower-cased text) reads two slots; the bits
set in both name all languages that contain the n-gram.  Per text, the bits of
each language are counted and corrected for the false positives that its
share of set slots leads to; the language with most n-grams left wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.common import text_bytes
from wickline.llm.shingles import LOWER

#: Slots of the filter as a power of two.
SLOT_BITS = 18


def ngrams(data: np.ndarray) -> np.ndarray:
    """The four bytes from every position on, as one number; shorter by three than ``data``."""
    d = LOWER[data].astype(np.uint32)
    n = max(0, len(d) - 3)
    return d[:n] | d[1 : n + 1] << np.uint32(8) | d[2 : n + 2] << np.uint32(16) | d[3 : n + 3] << np.uint32(24)


def slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint32(32 - SLOT_BITS)
    return (grams * np.uint32(0x9E3779B1)) >> shift, ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> shift


def fit(texts: dict[str, list[str]], most: int = 4000) -> dict:
    """The filter from sample texts by language; each language adds its ``most`` most frequent n-grams.

    64 languages share a plane of bitmasks; more languages take more planes.
    """
    names = sorted(texts)
    masks = np.zeros((max(1, -(-len(names) // 64)), 1 << SLOT_BITS), dtype=np.uint64)
    for i, name in enumerate(names):
        grams, counts = np.unique(ngrams(np.frombuffer("\n".join(texts[name]).encode(), dtype=np.uint8)), return_counts=True)
        for s in slots(grams[np.argsort(-counts, kind="stable")[:most]]):
            masks[i // 64][s] |= np.uint64(1 << (i % 64))
    false = [float(((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() ** 2) for i in range(len(names))]
    return {"names": names, "masks": masks, "false": np.array(false)}


def fit_sample(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 300) -> dict:
    """Fit on ``per_language`` texts of each non-null language, chosen by the hash of their id."""
    order = Window.partitionBy(lang).orderBy(F.xxhash64(F.col(id).cast("string")), id)
    chosen = (docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(id, lang)
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language).select(id, F.col(lang).alias("_lang")).distinct())
    rows = docs.join(F.broadcast(chosen), id).select("_lang", text).toPandas()
    return fit({name: part[text].dropna().tolist() for name, part in rows.groupby("_lang")})


def identify(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's share of all corrected counts (0 to 1).

    The whole text counts.  Texts that are null or hold no letter get ``und``
    and 0; texts without a known n-gram get the first language and 0.  Other
    columns stay, own columns of these names are replaced.
    """
    names = model["names"] or ["und"]

    @F.arrow_udf("struct<lang:string,score:double>")
    def guess(column: pa.Array) -> pa.Array:
        counts = np.zeros((len(column), len(names)))
        for at in range(0, len(column), 32):
            part = column[at : at + 32]
            data, offsets = text_bytes(part)
            a, b = slots(ngrams(np.append(data, np.zeros(3, dtype=np.uint8))))
            for plane in range(len(model["masks"])):
                both = model["masks"][plane][a] & model["masks"][plane][b]
                for i in range(64 * plane, min(len(model["names"]), 64 * plane + 64)):
                    hits = np.append(0, np.cumsum((both >> np.uint64(i % 64)) & np.uint64(1)))
                    n = np.diff(offsets)
                    counts[at : at + len(part), i] = (np.diff(hits[offsets]) - n * model["false"][i]) / (1 - model["false"][i])
        counts = np.maximum(counts, 0)
        best = counts.argmax(axis=1)
        share = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(share)], ["lang", "score"])

    known = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))
    return (docs.withColumn("_guess", guess(F.col(text)))
            .withColumns({"lang_pred": F.when(known, F.col("_guess.lang")).otherwise("und"), "score": F.when(known, F.col("_guess.score")).otherwise(0.0)})
            .drop("_guess"))
