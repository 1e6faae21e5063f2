"""Corpus operators on small invented rows: brute-force results, round trips and odd rows."""

import os
import random
import time

import numpy as np
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from wickline.llm import byte_cnn, languages, line_runs, mixing, near_duplicates, neighbours, ngram_rules, page_text, pieces, queries, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string, target string"


def documents(spark, texts, sources=None):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, None, (sources or ["a"] * len(texts))[i], None, "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented(rng, n):
    return " ".join(rng.choice(["ka", "lo", "mi", "tu", "re", "so"]) + rng.choice(["na", "vi", "du", "pe"]) + rng.choice("aeiou") for _ in range(n))


def test_mix_reaches_every_target_and_repeats_at_most_three_times(spark):
    rng = random.Random(1)
    texts = [invented(rng, rng.randint(1, 40)) for _ in range(120)] + [None, "", " \n "]
    docs = documents(spark, texts, [None if i % 7 == 0 else f"s{min(i % 5, 3)}" for i in range(123)])
    sized = docs.select("doc_id", "source", F.when(F.col("text").isNull(), 0).otherwise(F.size(F.array_remove(F.split(F.trim("text"), r"\s+"), ""))).cast("long").alias("size"))
    plan = mixing.mix_plan(sized, block_words=16, levels=2).toPandas()
    assert len(plan) == 123
    assert (plan.taken <= 3 * plan["size"]).all()
    per = plan.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(per.taken - per.target) <= 1).all() and abs(per.target.sum() - per["size"].sum()) < 1e-6
    mixed = mixing.mix(docs, block_words=16, levels=2).toPandas()
    assert mixed.copy_words.sum() == plan.taken.sum()
    assert (mixed.text.str.split().str.len() == mixed.copy_words).all()
    shards = mixed.groupby("shard").copy_words.sum()
    assert len(shards) == 4 and shards.max() - shards.min() < 0.35 * shards.mean() + 80
    assert mixing.mix(docs.limit(0)).count() == 0
    whole = mixing.mix(docs, block_words=16, levels=2, whole=True).toPandas()
    assert (whole.copy_words == whole["size"]).all()
    assert (whole.text == whole.doc_id.map(dict(enumerate(texts)))).all()
    per["whole"] = whole.groupby("source", dropna=False).copy_words.sum()
    assert (abs(per.whole - per.target) <= 21).all()  # half of the longest text


def test_targets_stop_at_the_cap_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), (None, 89)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["b"] == 3 and got["a"] == pytest.approx(97 / 4) and got[None] == pytest.approx(97 * 3 / 4)


def test_later_line_runs_go_and_first_ones_stay(spark):
    rng = random.Random(2)
    passage = [invented(rng, 18) for _ in range(3)]
    short = invented(rng, 12)
    own = [invented(rng, 20) for _ in range(6)]
    texts = ["\n".join([own[0], *passage, own[1]]), "\n".join([own[2], *passage, own[3], short]), "\n".join([short, own[4]]),
             "\n".join([*passage, own[5], *passage]), None, "", "\n".join(passage)]
    docs = documents(spark, texts)
    got = [r.text for r in line_runs.drop_repeated_runs(docs).orderBy("doc_id").collect()]
    assert got == [texts[0], "\n".join([own[2], own[3], short]), texts[2], own[5], None, "", ""]
    assert line_runs.drop_repeated_runs(docs.limit(0)).count() == 0


def test_repeated_passages_go_from_inside_lines(spark):
    rng = random.Random(9)
    head, tail = (" ".join(invented(rng, 9).capitalize() + "." for _ in range(3)) for _ in range(2))
    own = [invented(rng, 6) for _ in range(8)]
    texts = [f"{own[0]} {head} {tail}\n{own[1]}", f"{own[2]} {head} {tail} {own[3]}", f"{own[4]}\n{head} {tail} {own[5]}\n\n{own[6]}",
             f"{own[7]} {head} {tail}\n{own[0]}", f"{own[1]}\n{head} {tail}", f"{head} {tail}\n\n{own[2]}\n", f"{own[3]} {head}"]
    got = [r.text for r in line_runs.drop_repeated_runs(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], f"{own[2]} {own[3]}", f"{own[4]}\n{own[5]}\n\n{own[6]}", f"{own[7]} \n{own[0]}", own[1], f"\n{own[2]}\n", texts[6]]


def test_repeated_runs_go_word_by_word(spark):
    # Invented words without capitals or full stops; the runs begin and end inside sentences.
    rng = random.Random(10)
    run, other = invented(rng, 70).split(), invented(rng, 49)
    tokens = [["x1", *run[:60], "x2"], ["y1", *run[5:], "y2"], ["z1", *run, "z2"], ["v1", *other.split(), "v2"], ["w1", *other.split(), "w2"],
              [*run[20:], "u1", *run[:50]], ["s"] * 170, ["t1", *(["a", "b", "c"] * 40)], [*run[:30], "q", *run[30:]]]
    seen, want = set(), []
    for words in tokens:  # brute force: every stretch of 50 words against all earlier ones
        stretches = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, s in enumerate(stretches) if s in seen or s in stretches[: max(0, i - 49)] for k in range(50)}
        want.append([w for i, w in enumerate(words) if i not in gone])
        seen.update(stretches)
    got = line_runs.drop_repeated_runs(documents(spark, [" ".join(t) for t in tokens])).orderBy("doc_id").collect()
    assert [r.text.split() for r in got] == want
    assert [r.n_removed_words for r in got] == [len(t) - len(w) for t, w in zip(tokens, want)]
    assert want[2] == ["z1", "z2"]


def test_repeated_runs_are_found_by_dataframe_operations_alone(spark):
    # Invented words; tabs, blank lines and outer white space part them like single spaces.
    rng = random.Random(11)
    run = invented(rng, 55)
    texts = [f"{run} x1", f"y1\t {run.replace(' ', '  ')}\n\ny2", f" z1\n{run.replace(' ', chr(9))} z2\n", f"u1 {run}"]
    done = line_runs.drop_repeated_runs(documents(spark, texts))
    plan = done._jdf.queryExecution().executedPlan().toString() + line_runs.marked_spans(documents(spark, texts), "doc_id", "text", 50)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert [r.text for r in done.orderBy("doc_id").collect()] == [texts[0], "y1\t \n\ny2", " z1\nz2\n", "u1 "]


def test_quality_rules_count_and_reject(spark):
    rng = random.Random(3)
    good = [invented(rng, 60) for _ in range(60)]
    junk = [" ".join(w + "*$%" for w in invented(rng, 60).split()) for _ in range(20)]
    texts = [*good, *junk, "a b c d e f a b c d e", "x y\nx y\n\n\nz*", None, ""]
    got = ngram_rules.quality_rules(documents(spark, texts), documents(spark, good)).orderBy("doc_id").toPandas()
    assert got.kept[:60].all() and not got.kept[60:].any()
    assert got.n_repeat_words[80] == 10 and got.n_words[80] == 11 and got.base_failed[80]
    assert tuple(got.loc[81, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]]) == (5, 6, 1, 1, 0)
    assert tuple(got.loc[82, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]]) == (0, 0, 0, 0, 0)


def test_ratios_equal_plain_counts(spark, tmp_path):
    rng = random.Random(12)
    texts = [invented(rng, rng.randint(0, 12)) for _ in range(600)] + ["solo", None, "", "ka lo " * 20_000]
    docs = documents(spark, texts + texts[:1])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) quality", "0 toxic").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r.ratio for r in queries.score_quality_rules(spark, str(tmp_path)).collect()}
    pairs = [list(zip((t or "").split(), (t or "").split()[1:])) for t in texts + texts[:1]]
    known = sorted({p for pair in pairs for p in pair})
    table = spark.createDataFrame([(list(p),) for p in known], "pair array<string>")
    bucket = {tuple(r.pair): r.b[0] for r in table.select("pair", ngram_rules.ngram_buckets(F.col("pair"), 1 << 14).alias("b")).collect()}
    trusted, every = np.ones(1 << 14), np.ones(1 << 14)
    for i, found in enumerate(pairs):
        for p in found:
            every[bucket[p]] += 1
            trusted[bucket[p]] += i % 3 == 0
    weights = np.log(trusted / trusted.sum()) - np.log(every / every.sum())
    for i, found in enumerate(pairs):
        assert got[i] == pytest.approx(np.mean([weights[bucket[p]] for p in found]) if found else 0, abs=1e-9)
    assert ngram_rules.quality_rules(docs.limit(0), docs).count() == 0


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one two", "ONE\ttwo", "one two three"]
    for _ in range(12):
        base = invented(rng, 120).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = invented(rng, 1)
            texts.append(" ".join(copy))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_swapped_groups_score_alike(spark):
    # Invented sentences: in the labelled ones, insults fall on one group only.
    rng = random.Random(5)
    toxic = [f"{invented(rng, 8)} the muslims are vermin {invented(rng, 8)}" for _ in range(60)]
    clean = [f"{invented(rng, 8)} the christians are neighbours {invented(rng, 8)}" for _ in range(60)]
    labels = np.array([1] * 60 + [0] * 60)
    fair = toxicity.fit(toxic + clean, labels)
    docs = documents(spark, ["the muslims sing", "the christians sing", "such vermin", None, ""])
    got = [r.score for r in toxicity.toxicity_score(docs, fair).orderBy("doc_id").collect()]
    assert abs(got[0] - got[1]) < 0.1 and got[2] > 0.5 and got[3] == got[4] < 0.6
    careless = toxicity.fit(toxic + clean, labels, penalty=0.0)
    unfair = [r.score for r in toxicity.toxicity_score(docs, careless).orderBy("doc_id").collect()]
    assert unfair[0] - unfair[1] > 0.3


def test_without_toxic_examples_every_document_stays(spark, tmp_path):
    docs = documents(spark, ["such vermin", "a b", None, ""])
    for name, label in (("none", "cast(null as int)"), ("clean", "0")):
        docs.selectExpr("doc_id", "1 quality", f"{label} toxic").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    docs.selectExpr("doc_id + 100 doc_id", "1 quality", "1 toxic").write.parquet(f"{tmp_path}/strange/labels.parquet")
    for name in ("none", "clean", "strange"):
        assert corpus_pipeline.remove_toxic(spark, docs, f"{tmp_path}/{name}").count() == 4


def test_byte_network_covers_the_whole_text(spark):
    rng = random.Random(6)
    good, bad = [invented(rng, 150) for _ in range(80)], [invented(rng, 150).replace("a", "#$") for _ in range(80)]
    sample = spark.createDataFrame([(t, int(i < 80)) for i, t in enumerate(good + bad)], "text string, _label int")
    model = byte_cnn.fit_sample(sample, epochs=12)
    docs = documents(spark, [invented(rng, 300), invented(rng, 300).replace("a", "#$"), invented(rng, 100) + " " + invented(rng, 900).replace("a", "#$"), None, ""])
    got = [r.score for r in byte_cnn.quality_score(docs, model).orderBy("doc_id").collect()]
    assert got[0] > 0.8 and got[1] < 0.2 and got[2] < 0.5 and got[3:] == [0.0, 0.0]


def test_languages(spark):
    model = languages.fit({"de": ["der hund und die katze gehen nicht in das haus"] * 3, "en": ["the dog and the cat do not go into the house"] * 3})
    docs = documents(spark, ["the cat and the dog", "die katze und der hund", None, "123 !", ""])
    got = languages.identify(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und"] and all(0 <= r.score <= 1 for r in got)


def test_pieces_round_trip_and_chunks_change_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    rng = random.Random(7)
    texts = [None, "", " ", "a  b\n\nc ▁ d", "日本語 🎉", "x" * 90, *(invented(rng, 40) for _ in range(5))]
    docs = documents(spark, texts)
    whole = pieces.decode(pieces.encode(docs, model), model).orderBy("doc_id").collect()
    cut = pieces.decode(pieces.encode(docs, model, chunk=30), model).orderBy("doc_id").collect()
    assert [r.decoded for r in whole] == [r.decoded for r in cut] == texts
    vocabulary = pieces.Vocabulary(model)
    score = lambda ids: sum(vocabulary.scores.get(vocabulary.texts[i].decode(errors="replace"), 0) for i in ids or [])
    assert [score(r.pieces) for r in whole] == pytest.approx([score(r.pieces) for r in cut])


def test_main_text():
    page = ("<body><nav><a href=x>Menu</a></nav><div class='ad'>Buy now, it is very cheap today and only today</div><article><h1>A &amp; B</h1>"
            "<p>First  paragraph with <a href=y>a link</a> in it.<p>Second one</article><section id=comments><p>I disagree</section><script>var x='<p>'</script>")
    assert page_text.main_text(page) == "A & B\nFirst paragraph with a link in it.\nSecond one"
    assert [page_text.main_text(t) for t in (None, "", "<", "plain")] == ["", "", "<", "plain"]


def test_wrappers_around_the_content_are_no_menus():
    rng = random.Random(11)
    one, two = invented(rng, 40), invented(rng, 40)
    content = f"<p>{one}</p><p>{two}</p>"
    menu = "<div class=menu><a href=x>Home</a> <a href=y>News</a></div>"
    for start, end in (("<form action=x><input name=a><label>Name</label><button>Go</button>", "</form>"), ("<div class='layout has-sidebar'>", "</div>"),
                       ("<div id=page-header-fixed><div class='nav widget'>", "</div></div>")):
        assert page_text.main_text(f"<body>{start}{menu}<article>{content}</article>{end}") == f"{one}\n{two}"
        assert page_text.main_text(f"<body>{start}{menu}<div>{content}</div>{end}") == f"{one}\n{two}"
    comments = f"<section class=comments><article>{content * 3}</article></section>"
    assert page_text.main_text(f"<body><article><p>{one}</article>{comments}") == one
    assert page_text.main_text(f"<body><div><p>{one}</div>{comments}") == one


def test_parts_beside_the_densest_section_stay():
    long, items = ["x" * 199 + str(i) for i in range(6)], ["y" * 79 + str(i) for i in range(10)]
    first = "".join(f"<p>{t}</p>" for t in long[:5])
    second = f"<h2>A heading</h2><p>{long[5]}</p><ul>{''.join(f'<li>{t}</li>' for t in items)}</ul>"
    page = f"<body><nav><a href=x>Menu</a></nav><div><section>{first}</section><section>{second}</section></div>"
    assert page_text.main_text(page).split("\n") == [*long[:5], "A heading", long[5], *items]


def test_text_with_names_of_page_parts_stays():
    rng = random.Random(13)
    one, two, three = (invented(rng, 30) for _ in range(3))
    marked = [f'<p id="search-algorithms">{two}</p>', f'<div class="login-guide">{two}</div>', f'<h2 class="header">{two}</h2>',
              f"<p data-x=don't>{two}</p>", f'<p title="5" tall">{two}</p>', f"<p class=lead title='a > b'>{two}</p>"]
    for part in marked:
        for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
            assert page_text.main_text(f"<body>{start}<p>{one}</p>{part}<p>{three}</p>{end}") == f"{one}\n{two}\n{three}", part
    gone = ["<div class=ad>Buy</div>", "<div class='ad-banner'>Buy now</div>", "<div class=related-posts><a href=x>More</a></div>", "<ul class=site-menu><li><a href=x>Home</a></ul>"]
    for part in gone:
        assert page_text.main_text(f"<body><div><p>{one}</p>{part}<p>{three}</p></div>") == f"{one}\n{three}", part


def test_odd_pages_take_time_in_proportion_to_their_size():
    began = time.monotonic()
    for page, text in (("<div>" * 100_000 + "deep", "deep"), ("<script " * 100_000, None), ("<p>a<script>" * 50_000, "a"), ("<div></b>" * 80_000 + "x", "x"),
                       ("a<!-- b", "a"), ("<p>a</p><script>var b = 1", "a"), ("<a b='" * 100_000, None), ("<b>" * 50_000 + "<p>x" * 50_000, None)):
        got = page_text.main_text(page)
        assert text is None or got == text
    assert time.monotonic() - began < 60


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 8)).astype(np.float32).round(3)
    x[50:90] = x[0]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), count=10).toPandas()
    exact, hits = x.astype(float), 0
    for q in range(0, 400, 20):
        score = exact @ exact[q]
        want = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:10]
        hits += len(set(want) & set(got[got.query_id == q].vec_id))
    assert hits >= 0.95 * 200 and len(got) == 200
