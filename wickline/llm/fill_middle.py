"""Fill-in-the-middle training texts, and the way back.

A text is cut into prefix, middle and suffix between words, and the middle
moves to the end behind marks, so that a model learns to fill gaps:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

All texts of a batch are rearranged at once.  Every part of a text moves by a
constant distance; the changes of that distance at the parts' starts form a
difference array, its running sum gives every byte its place in the output,
and one scatter puts them there.  Going back reads the same way: the marks
give the parts, the running sum says where each byte of the text lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import text_bytes
from wickline.llm.shingles import SEPARATORS
from wickline.llm.tokens import parts

#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
_WIDTH = 3
#: Bytes whose places are worked out at once.
_STRIDE = 1 << 20

_CUT = "struct<n:bigint,prefix_chars:bigint,middle_chars:bigint,output:string>"


def places(starts: np.ndarray, targets: np.ndarray, n: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Where ``n`` bytes go if the parts that begin at ``starts`` (ascending) move to ``targets``.

    Yields ``(begin, end, places)`` for one stretch of bytes after another.  Of parts
    with the same start only the last one can hold bytes.
    """
    changes = np.diff(targets - starts, prepend=0)
    shift = 0
    for begin in range(0, n, _STRIDE):
        end = min(n, begin + _STRIDE)
        a, b = np.searchsorted(starts, [begin, end])
        moves = np.zeros(end - begin, dtype=np.int64)
        np.add.at(moves, starts[a:b] - begin, changes[a:b])
        moves[0] += shift
        np.cumsum(moves, out=moves)
        shift = moves[-1]
        moves += np.arange(begin, end)
        yield begin, end, moves


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def rearranged(column: pa.Array, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> pa.StructArray:
    """Cut every text after two random numbers of units and put its parts in the order of its form.

    A unit is a word with the white space before it, or white space at the
    end.  ``form`` is ``plain``, ``psm`` or ``spm``.
    """
    data, offsets = text_bytes(column)
    begins, ends = offsets[:-1], offsets[1:]
    # A unit ends where a word ends, and with the text.
    last = ~SEPARATORS[data]
    last[:-1] &= SEPARATORS[data[1:]]
    last[ends[ends > begins] - 1] = True
    unit_ends = np.append(np.flatnonzero(last) + 1, 0)
    before = np.searchsorted(unit_ends[:-1], offsets, side="right")
    n = np.diff(before)
    a, b = first % (n + 1), second % (n + 1)
    cut = lambda k: np.where(k > 0, unit_ends[before[:-1] + k - 1], begins)
    p, m = cut(np.minimum(a, b)), cut(np.maximum(a, b))

    plain, psm = form == "plain", form == "psm"
    out = np.append(0, np.cumsum(ends - begins + np.where(plain, 0, len(MARKS) * _WIDTH)))
    base, w = out[:-1], _WIDTH
    prefix, suffix = base + w + np.where(psm, 0, w + ends - m), base + w + np.where(psm, w + p - begins, 0)
    middle = base + len(MARKS) * w + (p - begins) + (ends - m)
    targets = np.where(plain, [base, base + p - begins, base + m - begins], [prefix, middle, suffix])
    data_out = np.empty(out[-1], dtype=np.uint8)
    for begin, end, to in places(np.stack([begins, p, m]).T.ravel(), targets.T.ravel(), len(data)):
        data_out[to] = data[begin:end]
    for mark, at in zip(MARKS, (prefix, suffix, middle), strict=True):
        for k, byte in enumerate(mark.encode()):
            data_out[at[~plain] - w + k] = byte

    # Code points up to each cut: bytes that don't continue one.
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = lambda x, y: pa.array(points[y] - points[x], mask=plain)
    return pa.StructArray.from_arrays([pa.array(n), chars(begins, p), chars(p, m), _strings(data_out, out)], ["n", "prefix_chars", "middle_chars", "output"])


def restored(column: pa.Array, form: np.ndarray) -> pa.Array:
    """The texts that ``rearranged`` made ``column`` from; null for one that lacks its three marks."""
    data, offsets = text_bytes(column)
    begins, ends, plain = offsets[:-1], offsets[1:], form == "plain"
    opening, letter, closing = (np.append(data[k:], np.zeros(k, dtype=np.uint8)) for k in range(_WIDTH))
    at = np.flatnonzero((opening == ord("<")) & (closing == ord(">")) & np.isin(letter, [ord(m[1]) for m in MARKS]))
    text = np.searchsorted(offsets, at, side="right") - 1
    at, text = at[~plain[text]], text[~plain[text]]
    whole = np.bincount(text, minlength=len(form)) == len(MARKS)
    marks = np.zeros((len(form), len(MARKS)), dtype=np.int64)
    marks[whole] = at[whole[text]].reshape(-1, len(MARKS))

    one, two, middle = (marks + _WIDTH).T
    psm = form == "psm"
    sizes = np.array([marks[:, 1] - one, marks[:, 2] - two])
    prefix, suffix = np.where(psm, one, two), np.where(psm, two, one)
    p, s = np.where(psm, sizes, sizes[::-1])
    # Plain texts are one part; broken ones are none.
    prefix, p, s, m = np.where(plain, begins, prefix), np.where(plain, ends - begins, p), np.where(plain, 0, s), np.where(plain, 0, ends - middle)
    length = np.where(plain | whole, p + s + m, 0)
    out = np.append(0, np.cumsum(length))
    ok = length > 0
    starts = np.stack([out[:-1], out[:-1] + p, out[:-1] + p + m])[:, ok].T.ravel()
    data_out = np.empty(out[-1], dtype=np.uint8)
    for begin, end, source in places(starts, np.stack([prefix, middle, suffix])[:, ok].T.ravel(), len(data_out)):
        data_out[begin:end] = data[source]
    texts = _strings(data_out, out)
    return pa.array(np.where(plain | whole, texts.to_numpy(zero_copy_only=False), None), pa.string()) if not (plain | whole).all() else texts


def draws(id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    ``percent`` of the texts are rearranged, ``spm_percent`` of those with the
    suffix first.  ``n`` counts the units between which a text can be cut;
    both cuts are uniform over their ``n + 1`` places.  A text that is null or
    empty, or holds a mark itself, stays ``plain``: its output is the text
    (null counts as empty) and the numbers of characters are null.  The whole
    text counts, however long.  Rows are handled one by one, so repeated rows
    get equal results and an empty table gives an empty one; other columns
    stay, own columns of the added names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    one, two, three, four = draws(F.col(id), seed)
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | content.contains(mark)
    form = F.when((content == "") | marked | (three % 100 >= percent), "plain").when(four % 100 < spm_percent, "spm").otherwise("psm")

    @F.arrow_udf(_CUT)
    def cut(column: pa.Array, first: pa.Array, second: pa.Array, kind: pa.Array) -> pa.Array:
        first, second, kind = first.to_numpy(), second.to_numpy(), kind.to_numpy(zero_copy_only=False).astype(str)
        done = [rearranged(column[a:b], first[a:b], second[a:b], kind[a:b]) for a, b in parts(column)]
        return pa.concat_arrays(done)

    docs = docs.withColumn("_form", form)
    docs = docs.withColumn("_cut", cut(content, one, two, F.col("_form")))
    return docs.withColumns({"form": F.col("_form"), **{c: F.col(f"_cut.{c}") for c in ("n", "prefix_chars", "middle_chars", "output")}}).drop("_form", "_cut")


def restore_order(docs: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Add ``restored``: the text that ``fill_in_middle`` made ``output`` from.

    Needs the output and its form only.  A null output counts as empty; a
    rearranged one without its three marks gives null.
    """
    @F.arrow_udf("string")
    def back(column: pa.Array, kind: pa.Array) -> pa.Array:
        kind = kind.to_numpy(zero_copy_only=False).astype(str)
        return pa.concat_arrays([restored(column[a:b], kind[a:b]) for a, b in parts(column)])

    return docs.withColumn("restored", back(F.col(output), F.coalesce(F.col(form), F.lit("plain"))))
