"""Licence templates, source divergence and fill-in-the-middle, against plain Python on small invented rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wickline.llm import divergence, fill_middle, licence_templates, line_runs, queries
from wickline.llm.licence_templates import LICENCES, match_templates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Extra columns carry names that the operators add themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, form string, output string, places string, term string, n string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, "own", "own", "own", "own", "own") for i, text, lang, source in rows], SCHEMA)


def odd_texts(rng, n, alphabet):
    return [None, "", " \n ", *("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(n))]


# ---------------------------------------------------------------- fill in the middle

def units(text):
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)


def test_middles_move_and_come_back(spark):
    rng = random.Random(1)
    texts = odd_texts(rng, 300, "ab é漢  \n\t<>PSM") + ["x<S>y z", "word " * 60_000, "ab"]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(len(texts) - 1, "ab", None, None)]
    docs = documents(spark, rows).repartition(3)
    done = fill_middle.restore_order(fill_middle.fill_in_middle(docs)).collect()
    assert len(done) == len(rows) and {r.form for r in done} == {"plain", "psm", "spm"}
    for r in done:
        text = texts[r.doc_id] or ""
        digest = hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        one, two, three, four = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
        cut = units(text)
        a, b = sorted((one % (len(cut) + 1), two % (len(cut) + 1)))
        p, m, s = "".join(cut[:a]), "".join(cut[a:b]), "".join(cut[b:])
        plain = not text or any(mark in text for mark in fill_middle.MARKS) or three % 100 >= 50
        form = "plain" if plain else "spm" if four % 100 < 80 else "psm"
        assert (r.n, r.form, r.restored) == (len(cut), form, text)
        assert r.output == {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(p), len(m)))
        assert r.places == "own"
    assert fill_middle.restore_order(fill_middle.fill_in_middle(docs.limit(0))).count() == 0


def test_places_do_not_depend_on_the_stride(monkeypatch):
    texts, forms = pa.array(["a b c d", "", "é f g", "one two"]), np.array(["psm", "plain", "spm", "psm"])
    draws = np.array([1, 0, 2, 1]), np.array([3, 0, 1, 1])
    whole = fill_middle.rearranged(texts, *draws, forms)
    monkeypatch.setattr(fill_middle, "_STRIDE", 3)
    assert fill_middle.rearranged(texts, *draws, forms).equals(whole)
    assert fill_middle.restored(whole.field("output"), forms).equals(texts)


def test_an_output_without_its_marks_gives_null():
    got = fill_middle.restored(pa.array(["no marks", "<P>a<S>b<M>c", "<P>stays"]), np.array(["psm", "psm", "plain"]))
    assert got.to_pylist() == [None, "acb", "<P>stays"]


# ---------------------------------------------------------------- licences

def as_pattern(template):
    """The template as a regular expression over words that each end in one blank."""
    out = ""
    for item in re.findall(r"\[\[|\]\]|<<\d+-\d+>>|[^\s\[\]<>]+", template):
        if item == "[[":
            out += "(?:"
        elif item == "]]":
            out += ")?"
        elif item.startswith("<<"):
            out += "(?:[^ ]+ ){%s}" % item[2:-2].replace("-", ",")
        else:
            out += item + " "
    return re.compile(out)


def test_places_equal_those_of_regular_expressions(spark):
    rng = random.Random(2)
    templates = [("one", "a b"), ("two", "b [[a]] <<0-2>> c"), ("three", "c [[d [[a]] b]] c"), ("four", "d"), ("five", "é <<1-3>> a b")]
    texts = odd_texts(rng, 400, ["a ", "B ", "c, ", "d-", "é ", "x\n", "b "]) + ["a b " * 30_000]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(5, texts[5], None, None)]
    docs = documents(spark, rows).repartition(3)
    found = match_templates(docs, templates).collect()
    assert len(found) == len(rows)
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").translate(LOWER))
        assert r.n_words == len(words)
        if len(words) > 1000:
            assert len(r.places) == 30_000 and r.covered == 60_000
            continue
        want, covered = set(), set()
        for label, wording in templates:
            seen = set()
            for i in range(len(words)):
                # The longest match: a regular expression stops at the first way that works.
                ends = [j for j in range(i + 1, len(words) + 1) if as_pattern(wording).fullmatch("".join(w + " " for w in words[i:j]))]
                if ends and ends[-1] not in seen:
                    seen.add(ends[-1])
                    want.add((label, i, ends[-1] - 1))
                    covered |= set(range(i, ends[-1]))
        assert {(p["label"], p["first"], p["last"]) for p in r.places} == want and len(r.places) == len(want)
        assert r.covered == len(covered) and r.form == "own"
    assert match_templates(docs.limit(0), templates).count() == 0


def test_licence_texts_need_their_mandatory_wording():
    # The well-known short licence text, with an invented holder.
    wording = LICENCES["mit"][2].replace("[[copyright c <<0-12>>]]", "Copyright (c) 2020 Some Body").replace("[[including the next paragraph]]", "").replace("<<1-12>>", "the authors")
    places = lambda text: {p["label"] for p in licence_templates.find_places(pa.array([text]), tuple((k, w) for k, ws in LICENCES.items() for w in ws))[0]["places"]}
    assert places(wording) == {"mit"}
    assert places(wording.replace("without restriction", "with restriction")) == set()
    assert places("Licensed under the Apache License, Version 2.0.") == {"apache-2.0"}
    assert places("Licensed under the Apache License, Version 1.1.") == set()
    with pytest.raises(ValueError):
        licence_templates.Automaton("[[only optional]]", {})
    with pytest.raises(ValueError):
        licence_templates.Automaton("<<1-2>> begins open", {})


def test_mentions_equal_plain_counting(spark, tmp_path):
    rng = random.Random(4)
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    pieces = ["GNU ", "general ", "Public-", "license ", "GNU General Public License, ", "lesser general public license ", "Apache ", "MIT\n", "cc ", "by ", "\u212a ", "\u00e9", "x "]
    texts = odd_texts(rng, 400, pieces)
    documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.scan_licences(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").translate(LOWER))
        places = [(i, label) for label, phrase in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}


# ---------------------------------------------------------------- divergence

def divergence_rows(rows, min_docs, top=10):
    """The expected rows by plain counting."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = [g for g in counts if g[0] == lang]
        whole = sum((counts[g] for g in groups), Counter())
        shares = {g: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept} for g, c in [*((g, counts[g]) for g in groups), (None, whole)]}
        price = lambda p, q: (p - q) ** 2 // (p + q)
        for g in groups:
            pairs = sorted((-sum(price(shares[g][t], shares[h][t]) for t in kept), h[1].encode()) for h in groups if h != g)
            terms = sorted((-price(shares[g][t], shares[None][t]), t.encode()) for t in kept if counts[g][t] and shares[g][t] > shares[None][t])
            out |= {(*g, "pair", i.decode(), -v, k + 1) for k, (v, i) in enumerate(pairs)}
            out |= {(*g, "term", i.decode(), -v, k + 1) for k, (v, i) in enumerate(terms[:top])}
    return out


@pytest.mark.parametrize("tile, block, panel", [(64, 512, 2048), (2, 3, 5)])
def test_divergence_equals_plain_counting(spark, monkeypatch, tile, block, panel):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "PANEL", panel)
    rng = random.Random(3)
    vocabulary = ["Ab", "ab", "été", "漢字", "c", "dd", "E", "f-g", "1h2", "zz"]
    rows = [(i, " ".join(rng.choice(vocabulary[: 4 + i % 7]) for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "É", None])) for i in range(150)]
    rows += [(200, None, "en", "empty"), (201, "", "xx", "a"), (202, "rare", "xx", "b"), (1, *rows[1][1:]), (203, "ab " * 50_000, "de", "s1")]
    docs = documents(spark, rows).repartition(3)
    got = [tuple(r) for r in divergence.source_divergence(docs, min_docs=5).collect()]
    assert len(got) == len(set(got)) and set(got) == divergence_rows(rows, 5)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_products_in_panels_give_the_same_prices(monkeypatch):
    rng = np.random.default_rng(4)
    counts, totals = rng.integers(0, 6, (4, 50)), [500, 600, 700, 800]
    whole = divergence.joint_prices(counts, totals)
    monkeypatch.setattr(divergence, "PANEL", 3)
    assert (divergence.joint_prices(counts, totals) == whole).all()
    share = lambda n, total: 1 + 10**9 * (int(n) + 2) // total
    pairs = [(share(a, 500), share(b, 800)) for a, b in zip(counts[0], counts[3])]
    assert whole[0, 3] == sum((p - q) ** 2 // (p + q) for p, q in pairs)


# ---------------------------------------------------------------- repeated runs

def test_runs_in_periodic_and_edited_texts_equal_brute_force(spark):
    rng = random.Random(5)
    width = 12
    base = [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(90)]
    texts = []
    for i in range(120):
        a = rng.randrange(60)
        words = base[a : a + rng.randint(5, 60)]
        if i % 3 == 0:  # an edited copy
            words = [w if rng.random() < 0.93 else f"n{rng.randrange(99)}" for w in words]
        if i % 4 == 0:  # a stretch that goes on in circles
            words = words[:7] + [f"p{k % (1 + i % 17)}" for k in range(rng.randint(10, 50))] + words[7:]
        texts.append(words + (words if i % 5 == 0 else []))
    rows = [(i, " ".join(w), None, None) for i, w in enumerate(texts)]
    rows += [(7, rows[7][1], None, None), (None, rows[0][1], None, None), (500, None, None, None), (501, " \n", None, None), (502, "own " * 70_000, None, None)]
    seen, want = set(), {}
    for i, words in enumerate(texts):
        stretches = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]
        first = {}
        for k, s in enumerate(stretches):
            first.setdefault(s, k)
        gone = {k + j for k, s in enumerate(stretches) if s in seen or k - first[s] >= width for j in range(width)}
        want[i] = [w for k, w in enumerate(words) if k not in gone]
        seen.update(stretches)
    got = line_runs.drop_repeated_runs(documents(spark, rows).repartition(3), min_words=width).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"own"}
    for r in got:
        if r.doc_id is None:
            assert r.text == rows[0][1]
        elif r.doc_id < 500:
            assert r.text.split() == want[r.doc_id], r.doc_id
            assert r.n_removed_words == len(texts[r.doc_id]) - len(want[r.doc_id])
        elif r.doc_id == 502:
            assert r.text.split() == ["own"] * width
        else:
            assert r.text == {500: None, 501: " \n"}[r.doc_id]
