"""Licence texts and notices found by templates that say which wording may vary.

A template is the wording of a licence with markup:

    [[ ... ]]   an optional region, may hold others
    <<a-b>>     a replaceable region, any ``a`` to ``b`` words

Each template is compiled to an automaton over words.  A text matches from a
word on if the automaton accepts it: every mandatory word has to be there, in
order and with nothing else between.  Case, punctuation and line breaks don't
count.  Words of a batch are looked up in the templates' vocabulary at once,
and automata start only where a pair of words can begin a template.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.tokens import byte_set, lower_words, parts

#: Bytes of words: digits, letters, and whatever lies outside ASCII.
WORD = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: Mentions of a licence, by label.
PHRASES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}

#: Notices that put a work under a licence, and licence texts, by label.
LICENCES = {
    "apache-2.0": ["licensed under the apache license version 2 0 [[the license you may not use this <<1-2>> except in compliance with the license]]"],
    "gpl-2.0": ["licensed under [[the terms of]] the gnu general public license [[as published by the free software foundation]] version 2"],
    "gpl-3.0": ["licensed under [[the terms of]] the gnu general public license [[as published by the free software foundation]] version 3"],
    "gpl-or-later": ["""[[free software]] you can redistribute it and or modify it under the terms of the gnu general public license
        as published by the free software foundation either version <<1-2>> of the license or at your option any later version"""],
    "cc-by-4.0": ["licensed under [[a]] [[creative commons]] cc by [[license]] 4 0"],
    "cc-by-sa-4.0": ["licensed under [[a]] [[creative commons]] cc by sa [[license]] 4 0"],
    "cc-by-nc-4.0": ["licensed under [[a]] [[creative commons]] cc by nc [[license]] 4 0"],
    "mit": ["released under [[the terms of]] the mit license", "licensed under [[the terms of]] the mit license", """
        [[copyright c <<0-12>>]] permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files the software to deal in the software without restriction including without limitation
        the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons
        to whom the software is furnished to do so subject to the following conditions the above copyright notice and this
        permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but not limited to the warranties
        of merchantability fitness for a particular purpose and noninfringement in no event shall <<1-12>> be liable for any claim
        damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with
        the software or the use or other dealings in the software"""],
    "isc": ["""permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
        provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and
        <<1-12>> disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"""],
    "bsd": ["""redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of
        conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice
        this list of conditions and the following disclaimer in the documentation and or other materials provided with the
        distribution [[[[3]] neither the name of <<1-16>> may be used to endorse or promote products derived from this software
        without specific prior written permission]] this software is provided by <<1-12>> as is"""],
}

_MARKUP = re.compile(r"\[\[|\]\]|<<\d+-\d+>>|[^\s\[\]<>]+")
_ANY = None

_FOUND = "struct<n_words:bigint,covered:bigint,places:array<struct<label:string,first:bigint,last:bigint>>>"


class Automaton:
    """Accepts the word sequences that a template stands for.

    Every word of the template is a state, entered by reading that word; a
    replaceable region has a state for each word it may hold.  Sets of states
    are combined when they first occur, so later words cost one lookup.
    """

    def __init__(self, template: str, vocabulary: dict[str, int]):
        self.reads: list[int | None] = [_ANY]
        self.next: list[list[int]] = [[]]
        ends, open_regions = {0}, []
        for item in _MARKUP.findall(template):
            if item == "[[":
                open_regions.append(set(ends))
            elif item == "]]":
                ends |= open_regions.pop()
            elif item.startswith("<<"):
                least, most = map(int, item[2:-2].split("-"))
                done = set(ends) if least == 0 else set()
                for k in range(1, most + 1):
                    ends = {self._state(_ANY, ends)}
                    done |= ends if k >= least else set()
                ends = done
            else:
                ends = {self._state(vocabulary.setdefault(item, len(vocabulary)), ends)}
        if open_regions or 0 in ends or any(self.reads[state] is _ANY for state in self.next[0]):
            raise ValueError(f"a template needs a word to begin with, mandatory words and closed regions: {template!r}")
        self.final = ends
        self.sets, self.moves = [(0,)], {}
        self.numbers, self.accepts = {(0,): 0}, [False]

    def _state(self, word: int | None, after: set[int]) -> int:
        self.reads.append(word)
        self.next.append([])
        for state in after:
            self.next[state].append(len(self.reads) - 1)
        return len(self.reads) - 1

    def step(self, number: int, word: int) -> int:
        """The state set reached from set ``number`` by ``word``, -1 for none."""
        key = number, word
        if key not in self.moves:
            states = tuple(sorted({t for s in self.sets[number] for t in self.next[s] if self.reads[t] in (_ANY, word)}))
            if states and states not in self.numbers:
                self.numbers[states] = len(self.sets)
                self.sets.append(states)
                self.accepts.append(not self.final.isdisjoint(states))
            self.moves[key] = self.numbers.get(states, -1)
        return self.moves[key]

    def longest(self, words: np.ndarray, begin: int, end: int) -> int:
        """Where the longest match from ``begin`` on ends, -1 without one."""
        number, found = 0, -1
        for i in range(begin, end):
            number = self.step(number, int(words[i]))
            if number < 0:
                break
            if self.accepts[number]:
                found = i + 1
        return found

    def openings(self) -> list[tuple[int, int | None]]:
        """The first two words that a match can begin with; None stands for any second word or none."""
        return [(self.reads[a], word) for a in self.next[0]
                for word in [*(self.reads[b] for b in self.next[a]), *([_ANY] if a in self.final else [])]]


@lru_cache(maxsize=8)
def compiled(templates: tuple[tuple[str, str], ...]) -> tuple[pa.Array, list[tuple[str, Automaton]], np.ndarray, dict]:
    """Vocabulary, automata, the pairs of words that can begin a match, and the automata by first word."""
    vocabulary: dict[str, int] = {}
    automata = [(label, Automaton(wording, vocabulary)) for label, wording in templates]
    n = len(vocabulary)
    pairs, starts = np.zeros((n + 1, n + 1), dtype=bool), {}
    for k, (_, automaton) in enumerate(automata):
        for first, second in automaton.openings():
            pairs[first, slice(None) if second is _ANY else second] = True
            starts.setdefault(first, {})[k] = None
    return pa.array(vocabulary, pa.large_string()), automata, pairs, starts


def find_places(column: pa.Array, templates: tuple[tuple[str, str], ...]) -> list[dict]:
    """For each text its number of words, how many of them matches cover, and the matches."""
    vocabulary, automata, pairs, starts = compiled(templates)
    words, firsts = lower_words(column, WORD)
    known = pc.fill_null(pc.index_in(words.dictionary, vocabulary), len(vocabulary)).to_numpy(zero_copy_only=False)
    codes = known[words.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, dtype=np.int64)
    likely = np.flatnonzero(pairs[codes, np.append(codes[1:], len(vocabulary))])
    # The last word of a text is paired with the next text's first one; that adds starts at most, and
    # automata stop where the text ends.
    found = [{"n_words": int(n), "covered": 0, "places": []} for n in np.diff(firsts)]
    texts = np.searchsorted(firsts, likely, side="right") - 1
    ends: dict[tuple[int, int], int] = {}
    for i, t in zip(likely.tolist(), texts.tolist(), strict=True):
        for k in starts[int(codes[i])]:
            label, automaton = automata[k]
            end = automaton.longest(codes, i, firsts[t + 1])
            if end > i and ends.setdefault((k, end), i) == i:
                found[t]["places"].append({"label": label, "first": int(i - firsts[t]), "last": int(end - firsts[t] - 1)})
    for row in found:
        reached = 0
        for place in row["places"]:  # by first word
            row["covered"] += max(0, place["last"] + 1 - max(reached, place["first"]))
            reached = max(reached, place["last"] + 1)
    return found


def match_templates(docs: DataFrame, templates: list[tuple[str, str]], text: str = "text") -> DataFrame:
    """Add ``n_words``, ``covered`` and ``places`` to every row.

    ``templates`` are pairs of a label and a wording with markup, in lower
    case.  ``places`` lists every match as ``label, first, last`` (numbers of
    its first and last word, from 0), by first word: the longest one from each
    word on, and of matches of one template that end at the same word only the
    earliest.  ``covered`` counts the words inside matches.  The whole text
    counts, however long; a null text counts as empty and has no words and no
    places.  Rows are judged one by one: repeated rows get equal results, an
    empty table gives an empty one.  Other columns stay, own columns of the
    added names are replaced.
    """
    wordings = tuple(templates)

    @F.arrow_udf(_FOUND)
    def find(column: pa.Array) -> pa.Array:
        rows = [row for a, b in parts(column) for row in find_places(column[a:b], wordings)]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("covered", pa.int64()), ("places", pa.list_(pa.struct(
            [("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])))]))

    return docs.withColumn("_found", find(F.col(text))).withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "covered", "places")}).drop("_found")
