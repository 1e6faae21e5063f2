"""Encode texts into pieces of a SentencePiece vocabulary, and decode them again.

A text is split into the pieces with the highest sum of scores (the unigram
rule).  Characters without a piece become byte pieces, so every text decodes
to exactly itself.  The SentencePiece library does this for ordinary texts.

Giant texts are cut into chunks that are encoded in parallel.  A piece may
reach over the end of a chunk, by up to ``overhang`` characters less than the
longest piece; that number is the state at the boundary.  Each chunk yields a
matrix with the best score from every state at its start to every state at
its end.  One pass over a text's matrices, chunk after chunk, settles the state
at every boundary, and then every chunk finds its pieces by itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from wickline.llm.common import written

#: Texts above this many characters are cut into chunks of this length.
CHUNK = 65536

#: Score of a character written as byte pieces, below that of every piece.
BYTE_PENALTY = -10.0

#: The model's own character for a space.  Where a text holds it, it is not a space.
MARK = "▁"


class Vocabulary:
    """Pieces with their ids and scores; blanks are spaces instead of the model's mark.

    A model of merge ranks is read as if piece ``r`` had a frequency in
    proportion to ``1 / r``, since ranks are no log-probabilities.
    """

    def __init__(self, model: bytes):
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(m.get_piece_size())
        self.bytes = {int(m.id_to_piece(i)[3:-1], 16): i for i in ids if m.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        plain = [i for i in ids if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        ranks = all(m.get_score(i) == round(m.get_score(i)) for i in plain)
        self.ids = {m.id_to_piece(i).replace(MARK, " "): i for i in plain}
        self.scores = {m.id_to_piece(i).replace(MARK, " "): -float(np.log(2 - m.get_score(i))) if ranks else m.get_score(i) for i in plain}
        lowest = min(self.scores.values())
        self.unknown = lowest + BYTE_PENALTY
        self.longest = max(map(len, self.ids))
        # Words can be encoded one by one if no piece holds a blank behind another character, or a line end.
        self.by_word = not any(re.search(r"[^ ] |.\n|\n.", p, re.S) for p in self.ids)
        self.texts = [b""] * m.get_piece_size()
        for p, i in self.ids.items():
            self.texts[i] = p.encode()
        for b, i in self.bytes.items():
            self.texts[i] = bytes([b])
        # What each id adds to the score; a character in bytes counts once, at its first byte.
        self.worth = np.zeros(len(self.texts))
        for p, i in self.ids.items():
            self.worth[i] = self.scores[p]
        for b, i in self.bytes.items():
            self.worth[i] = 0.0 if 0x80 <= b < 0xC0 else self.unknown
        self.library = self._unigram(model)

    def _unigram(self, model: bytes) -> sentencepiece.SentencePieceProcessor:
        """The library's encoder with these scores, the unigram rule and texts left as they are."""
        m = sentencepiece_model_pb2.ModelProto.FromString(model)
        m.trainer_spec.model_type = m.trainer_spec.UNIGRAM
        m.trainer_spec.byte_fallback = True
        m.normalizer_spec.Clear()
        m.normalizer_spec.name = "identity"
        m.normalizer_spec.add_dummy_prefix = m.normalizer_spec.remove_extra_whitespaces = False
        for piece, i in self.ids.items():
            m.pieces[i].score, m.pieces[i].type = self.scores[piece], m.pieces[i].NORMAL
        return sentencepiece.SentencePieceProcessor(model_proto=m.SerializeToString())

    def segments(self, text: str) -> list[str]:
        return re.findall(r" *[^ \n]+|\n| +", text) if self.by_word else [text]

    def best(self, text: str, start: int = 0, end: int | None = None) -> tuple[list[float], list[int]]:
        """Best score of reaching each place from ``start``, and where the last piece of that way began.

        Pieces begin before ``end`` but may go beyond it.
        """
        end = len(text) if end is None else end
        score, back = [-np.inf] * (len(text) + 1), [-1] * (len(text) + 1)
        score[start] = 0.0
        for i in range(start, end):
            here = score[i]
            if here == -np.inf:
                continue
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                s = self.scores.get(text[i:j])
                if s is None:
                    if j > i + 1:
                        continue
                    s = self.unknown
                if here + s > score[j]:
                    score[j], back[j] = here + s, i
        return score, back

    def path(self, text: str, start: int = 0, end: int | None = None, stop: int | None = None) -> list[int]:
        """Ids of the best pieces from ``start`` to ``stop``."""
        _, back = self.best(text, start, end)
        place, cuts = len(text) if stop is None else stop, []
        while place > start:
            cuts.append((back[place], place))
            place = back[place]
        out = []
        for i, j in reversed(cuts):
            found = self.ids.get(text[i:j])
            out.extend([found] if found is not None else [self.bytes[b] for b in text[i:j].encode()])
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of the best pieces of a whole text."""
        if MARK in text:  # the library would take it for a space
            return np.array([i for part in self.segments(text) for i in self.path(part)], dtype=np.int32)
        return np.array(self.library.encode(text, num_threads=1), dtype=np.int32)

    def spans(self, text: str, size: int) -> tuple[int, int]:
        """The first and the last place in ``text[:size]`` where a piece must begin; ``size`` and 0 if there is none.

        Pieces that began before the text end ahead of the first place.
        """
        if not self.by_word:
            return size, 0
        places = [m.start() for m in re.finditer(r"(?<=[^ ]) |(?<=.)\n|(?<=\n).", text[:size], re.S) if m.start() >= self.longest]
        return (places[0], places[-1]) if places else (size, 0)

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores from each state at the start of a chunk to each at its end.

        ``text`` is the chunk of ``size`` characters with the characters that
        pieces may reach over to.
        """
        states = self.longest
        out = np.full((states, states), -np.inf)
        first, last = self.spans(text, size)
        if last:
            # Every way goes through both places: the matrix is a sum of a column and a row.
            column = np.array([self.best(text[:first], s)[0][first] for s in range(states)])
            score, _ = self.best(text[last:], 0, size - last)
            row = np.array((score[size - last : size - last + states] + [-np.inf] * states)[:states])
            middle = self.worth[self.encode(text[first:last])].sum()
            return column[:, None] + middle + row[None, :]
        for s in range(min(states, size + 1)):
            score, _ = self.best(text, s, size)
            out[s] = (score[size : size + states] + [-np.inf] * states)[:states]
        for s in range(size + 1, states):  # a piece from before reaches beyond this chunk
            out[s, s - size] = 0.0
        return out


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The best state at the start of each chunk, and 0 at the end of the text."""
    score, came = np.full(len(matrices[0]), -np.inf), []
    score[0] = 0.0
    for m in matrices:
        ways = score[:, None] + m
        came.append(ways.argmax(axis=0))
        score = ways.max(axis=0)
    states = [0]
    for c in reversed(came):
        states.append(int(c[states[-1]]))
    return states[::-1]


def _id_lists(encoded: list[np.ndarray | None]) -> pa.Array:
    lengths = np.array([0 if e is None else len(e) for e in encoded], dtype=np.int64)
    values = np.concatenate([np.zeros(0, dtype=np.int32), *(e for e in encoded if e is not None)])
    missing = pa.array(np.array([e is None for e in encoded], dtype=bool))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values), mask=missing)


def encode(docs: DataFrame, model: bytes, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Add ``pieces``, the piece ids of every whole text, as an array of ints.

    ``model`` is the content of a SentencePiece model file with byte pieces.
    A blank is put before the text, as the model's own encoder does.  A null
    text has null pieces and an empty text none.  Rows are encoded one by one,
    so repeated rows get equal results; other columns stay, and an own
    ``pieces`` is replaced.
    """
    docs = docs.drop("pieces")
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def short(column: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(broadcast)
        return _id_lists([None if t is None else vocabulary.encode(" " + t if t else "") for t in column.to_pylist()])

    once = short.asNondeterministic()  # else Spark encodes a text anew for every later use of its pieces
    # Only giant texts meet the table of chunks; all others stay where they are.
    giant = F.coalesce(F.length(text) >= chunk, F.lit(False))
    encoded = docs.where(~giant).withColumn("pieces", once(F.col(text)))
    giants = docs.where(giant).withColumn("_key", F.xxhash64(text))
    chunks = encode_giants(docs.where(giant).select(F.col(text).alias("text")), broadcast, chunk)
    joined = giants.join(chunks, (F.col("_key") == F.col("_giant")) & (F.length(text) == F.col("_length")))
    return encoded.unionByName(joined.withColumnRenamed("_pieces", "pieces").drop("_key", "_giant", "_length"))


def encode_giants(texts: DataFrame, broadcast, chunk: int) -> DataFrame:
    """``_giant`` (hash of the text), ``_length`` and ``_pieces`` for texts cut into chunks."""
    overhang = _vocabulary(broadcast).longest
    whole = F.concat(F.lit(" "), "text")
    cut = texts.select(F.xxhash64("text").alias("_giant"), F.length("text").alias("_length"), whole.alias("_whole")).dropDuplicates(["_giant", "_length"])
    cut = cut.select("_giant", "_length", "_whole", F.explode(F.sequence(F.lit(0), F.floor(F.col("_length") / chunk).cast("int"))).alias("at"))
    size = F.least(F.lit(chunk), F.col("_length") + 1 - F.col("at") * chunk)
    cut = cut.select("_giant", "_length", "at", size.alias("size"),
                     F.substring("_whole", F.col("at") * chunk + 1, F.lit(chunk + overhang)).alias("chars"))

    @F.arrow_udf("array<double>")
    def transfer(chars: pa.Array, size: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(broadcast)
        return pa.array([vocabulary.transfer(c, n).ravel() for c, n in zip(chars.to_pylist(), size.to_pylist(), strict=True)], pa.list_(pa.float64()))

    cut = written(cut.repartition("_giant", "at").withColumn("matrix", transfer("chars", "size")), "chunks")

    def settle(key, table):
        table = table.sort_by("at")
        states = boundary_states([np.array(m).reshape(overhang, overhang) for m in table["matrix"].to_pylist()])
        return pa.table({"_giant": table["_giant"], "_length": table["_length"], "at": table["at"],
                         "start": pa.array(states[:-1], pa.int32()), "stop": pa.array(states[1:], pa.int32())})

    states = cut.select("_giant", "_length", "at", "matrix").groupBy("_giant", "_length").applyInArrow(
        settle, "_giant bigint, _length int, at int, start int, stop int")

    @F.arrow_udf("array<int>")
    def trace(chars: pa.Array, size: pa.Array, start: pa.Array, stop: pa.Array) -> pa.Array:
        vocabulary, out = _vocabulary(broadcast), []
        for c, n, a, b in zip(*(x.to_pylist() for x in (chars, size, start, stop)), strict=True):
            first, last = vocabulary.spans(c, n)
            if last:
                ids = vocabulary.path(c[:first], a), vocabulary.encode(c[first:last]), vocabulary.path(c[last:], 0, n - last, n - last + b)
                out.append(np.concatenate(ids).astype(np.int32))
            else:
                out.append(np.array(vocabulary.path(c, a, n, n + b), dtype=np.int32))
        return _id_lists(out)

    traced = cut.drop("matrix").join(states, ["_giant", "_length", "at"]).select("_giant", "_length", "at", trace("chars", "size", "start", "stop").alias("ids"))
    return traced.groupBy("_giant", "_length").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "ids"))), lambda x: x["ids"])).alias("_pieces"))


def decode(encoded: DataFrame, model: bytes, pieces: str = "pieces", text: str = "decoded") -> DataFrame:
    """Add the text that the piece ids stand for; null for null ids."""
    broadcast = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def join(column: pa.Array) -> pa.Array:
        texts = _vocabulary(broadcast).texts
        ids, out = column.flatten().to_numpy(zero_copy_only=False).tolist(), []
        at = 0
        for n in column.value_lengths().to_pylist():
            out.append(None if n is None else b"".join(map(texts.__getitem__, ids[at : at + n]))[1:].decode())
            at += n or 0
        return pa.array(out, pa.string())

    return encoded.withColumn(text, join(F.col(pieces)))


_VOCABULARIES: dict[int, Vocabulary] = {}


def _vocabulary(broadcast) -> Vocabulary:
    """The vocabulary, read once in each Python process."""
    key = hash(broadcast.value)
    if key not in _VOCABULARIES:
        _VOCABULARIES.clear()
        _VOCABULARIES[key] = Vocabulary(broadcast.value)
    return _VOCABULARIES[key]
