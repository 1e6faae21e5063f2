"""Vectorised 64-bit hashes of words and word shingles for a batch of texts.

Used inside Arrow batches: one call handles the concatenated bytes of all
texts of a batch, so the cost per word does not depend on the text lengths.
"""

from __future__ import annotations

import numpy as np

#: The bytes that separate words: space and the range from tab to carriage return.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

#: Folds A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n + 1, _MULTIPLIER, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``[start, end)`` of ``data``, independent of its position.

    Adds up scrambled byte codes weighted by the distance from the word's
    start, one pass per byte position: words are short, and the few long ones
    are all that is left in later passes.
    """
    lengths = ends - starts
    out = np.zeros(len(starts), dtype=np.uint64)
    live = np.arange(len(starts))
    step = 0
    while len(live):
        if step == 48:  # rest of the long words, one word at a time
            for i in live:
                tail = _BYTE_CODES[data[starts[i] + step : ends[i]]]
                out[i] = np.sum(tail * _powers(len(tail))[1:], dtype=np.uint64) + out[i] * _MULTIPLIER
            break
        if step == 0:
            out = _BYTE_CODES[data[starts]]
        else:
            out[live] = out[live] * _MULTIPLIER + _BYTE_CODES[data[starts[live] + step]]
        step += 1
        live = live[lengths[live] > step]
    return mix(out + lengths.astype(np.uint64))


def batch_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts of a batch, and where each text's words begin.

    ``data`` holds the texts' bytes one after another, ``offsets`` the n + 1
    text boundaries.  Returns ``(hashes, word_offsets)``.
    """
    blank = SEPARATORS[data]
    inside = ~blank
    first = inside.copy()
    first[1:] &= blank[:-1]
    last = inside.copy()
    last[:-1] &= blank[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    first[bounds] = inside[bounds]
    last[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(hashes: np.ndarray, word_offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    n = len(hashes)
    runs = np.zeros(max(0, n - width + 1), dtype=np.uint64)
    for k in range(width):
        runs = runs * _MULTIPLIER + hashes[k : k + len(runs)]
    runs = mix(runs)
    out = []
    for begin, end in zip(word_offsets[:-1], word_offsets[1:], strict=True):
        if end - begin >= width:
            out.append(np.unique(runs[begin : end - width + 1]))
        elif end > begin:
            short = np.array([end - begin], dtype=np.uint64)
            for k in range(begin, end):
                short = short * _MULTIPLIER + hashes[k : k + 1]
            out.append(mix(short))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
