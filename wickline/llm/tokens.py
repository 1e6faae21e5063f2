"""Words of a batch of texts, cut out on their bytes at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wickline.llm.common import text_bytes
from wickline.llm.shingles import LOWER

#: Texts of a batch are handled together up to this many bytes; a longer text is handled alone.
PART_BYTES = 8 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of the given ranges, ends included."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


def parts(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold at most ``PART_BYTES`` of text, or one row; one empty range for no rows."""
    sizes = np.diff(text_bytes(column)[1])
    begin = total = 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > PART_BYTES:
            yield begin, i
            begin, total = i, 0
        total += size
    yield begin, len(sizes)


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of bytes that ``inside`` marks, and where each text's runs begin.

    ``data`` holds the texts one after another, ``offsets`` their ``n + 1``
    boundaries; no run goes across one.
    """
    within = inside[data]
    first, last = within.copy(), within.copy()
    first[1:] &= ~within[:-1]
    last[:-1] &= ~within[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    first[bounds] = within[bounds]
    last[bounds - 1] = within[bounds - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def lower_words(column: pa.Array, inside: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a string column with A-Z lower-cased, coded by a dictionary, and where each text's words begin."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets, inside)
    letters = np.ascontiguousarray(LOWER[data[inside[data]]])
    bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode(), firsts
