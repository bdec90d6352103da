"""Classifiers, the language model and decontamination.  All texts are made up."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.llm import language_id, quality, toxicity
from skylag.llm.decontamination import _telling_windows, benchmark_leaks, tiles, word_windows
from skylag.llm.language_id import LanguageModel, identify
from skylag.llm.quality import perplexities, quality_filter
from skylag.llm.sampling import sample_per_class, sampled_texts

SYLLABLES = {"en": ["the", "ing", "wh", "th", "er", "ly"], "de": ["sch", "ung", "ei", "ß", "ü", "zu"], "es": ["ción", "ñ", "os", "ll", "que", "ar"]}


def made_up_prose(lang, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def language_model():
    rng = random.Random(1)
    labels = [lang for lang in SYLLABLES for _ in range(20)]
    return language_id.train([made_up_prose(lang, rng) for lang in labels], labels)


def test_languages_of_unseen_and_odd_texts(documents):
    rng = random.Random(2)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(50)]
    texts = [made_up_prose(lang, rng, rng.choice([5, 500])) for lang in langs]
    texts += [made_up_prose("en", rng, 60) + " " + made_up_prose("de", rng, 30), None, "", "12 €—", "漢字"]
    model = language_model()
    rows = sorted(identify(documents(texts), model).collect())
    assert [r.lang_pred for r in rows[:50]] == langs
    assert rows[50].lang_pred == "en" and rows[50].score == pytest.approx(2 / 3, abs=0.08)
    assert [(r.lang_pred, r.score) for r in rows[51:54]] == [("und", 0)] * 3
    assert rows[54].lang_pred in SYLLABLES
    assert identify(documents([]).limit(0), model).count() == 0
    assert [r.lang_pred for r in identify(documents(texts[:2]), language_id.train([], [])).collect()] == ["und", "und"]
    kept = language_id.in_known_language(documents(texts), model, 0.9)
    assert kept.columns == documents(texts).columns and {r.doc_id for r in kept.collect()} >= set(range(50)) and kept.count() < 53


def test_forward_backward_equals_summing_over_all_labellings():
    rng = np.random.default_rng(0)
    model = LanguageModel(["a", "b", "c"], None, None, rng.normal(size=(3, 3)))
    lengths = [4, 1, 3]
    chain = np.repeat(np.arange(3), lengths)
    place = np.concatenate([np.arange(n) for n in lengths])
    emissions = rng.normal(size=(8, 3))
    found, expected = model.posteriors(emissions, chain, place)
    want, pairs = np.zeros((8, 3)), np.zeros((3, 3))
    for c in range(3):
        words = np.flatnonzero(chain == c)
        weights = {y: math.exp(sum(emissions[w, k] for w, k in zip(words, y)) + sum(model.transitions[a, b] for a, b in zip(y, y[1:])))
                   for y in itertools.product(range(3), repeat=len(words))}
        for y, weight in weights.items():
            p = weight / sum(weights.values())
            for w, k in zip(words, y):
                want[w, k] += p
            for a, b in zip(y, y[1:]):
                pairs[a, b] += p
    np.testing.assert_allclose(found, want)
    np.testing.assert_allclose(expected, pairs)


def test_toxicity_learns_terms_that_only_count_together(documents):
    rng = random.Random(3)

    def text(*terms):
        words = rng.choices(["stone", "river", "green", "walk", "cloud"], k=20) + list(terms)
        return " ".join(rng.sample(words, len(words)))

    cases = [((), 0), (("insultish",), 0), (("groupish",), 0), (("insultish", "groupish"), 1)]
    texts, labels = zip(*[(text(*terms), label) for terms, label in cases * 150])
    model = toxicity.train(list(texts), list(labels))
    fresh = [(text(*terms), label) for terms, label in cases * 20]
    rows = sorted(toxicity.toxicity_scores(documents([t for t, _ in fresh] + [None, ""]), model).collect())
    assert [int(r.score >= 0.5) for r in rows] == [label for _, label in fresh] + [0, 0]
    assert toxicity.toxicity_scores(documents([]).limit(0), model).count() == 0
    untrained = toxicity.train([], [])
    assert toxicity.toxicity_scores(documents(["a", None]), untrained).first().score == 0.5


def test_toxicity_learns_pairs_of_terms_that_are_as_common_in_clean_texts(documents):
    rng = random.Random(3)

    def text(*terms):
        words = rng.choices(["stone", "river", "green", "walk", "cloud"], k=20) + list(terms)
        return " ".join(rng.sample(words, len(words)))

    # Each of the first two terms is in half the texts of both classes.
    cases = [(("groupish",), 0), (("mildish",), 0), (("groupish", "mildish"), 1), (("insultish",), 1)]
    texts, labels = zip(*[(text(*terms), label) for terms, label in cases * 150])
    fresh = [(text(*terms), label) for terms, label in cases * 20]
    rows = sorted(toxicity.toxicity_scores(documents([t for t, _ in fresh]), toxicity.train(list(texts), list(labels))).collect())
    assert [int(r.score >= 0.5) for r in rows] == [label for _, label in fresh]


def test_toxicity_uses_no_labels_of_other_documents(spark, documents):
    texts = ["calm river"] * 30 + ["vile river"] * 30
    docs = documents(texts)
    own = [(i, int(i >= 30)) for i in range(60)]
    others = [(i, 1) for i in range(60, 1000)]
    one, two = (toxicity.train_on_sample(docs, spark.createDataFrame(rows, "doc_id long, toxic int")) for rows in (own, own + others))
    assert one.bias == two.bias and (one.weights == two.weights).all()


def test_training_samples_count_repeated_rows_once(spark, documents):
    docs = documents(["b", "a", "c", "a"], ids=[1, 1, 2, None])
    chosen = sample_per_class(spark.createDataFrame([(1, "x")] * 50 + [(2, "x"), (3, "y")], "doc_id long, label string"), 2)
    assert sorted(map(tuple, chosen.collect())) == [(1, "x"), (2, "x"), (3, "y")]
    assert [tuple(r) for r in sampled_texts(docs, chosen)] == [(1, "x", "a"), (2, "x", "c")]


def plain_kneser_ney(trusted, order=4):
    """Probability of the last of ``order`` characters, by the formulas."""
    grams = lambda t: [("\2" * (order - 1) + t + "\3")[i:i + order] for i in range(len(t) + 1)]
    counts = {order: Counter(g for t in trusted for g in grams(t))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    taken = {}
    for k, c in counts.items():
        n = Counter(c.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        taken[k] = [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), i - 0.1) if n[i] and n[i + 1] else i / 2 for i in (1, 2, 3)]

    def p(g):
        if not g:
            return 1 / (len(counts[1]) + 1)
        c, d = counts[len(g)], taken[len(g)]
        near = {h: n for h, n in c.items() if h[:-1] == g[:-1]}
        if not near:
            return p(g[1:])
        off = lambda n: d[min(n, 3) - 1]
        return (c[g] - off(c[g]) if c[g] else 0) / sum(near.values()) + sum(map(off, near.values())) / sum(near.values()) * p(g[1:])

    return lambda t: math.exp(-sum(math.log(p(g)) for g in grams(t)) / (len(t) + 1))


def test_perplexity_equals_the_formulas(documents):
    rng = random.Random(4)
    trusted = ["".join(rng.choices("aab né", k=rng.randint(0, 60))) for _ in range(30)]
    asked = trusted[:5] + ["zzz🙂", "", None, "banana"]
    expected = plain_kneser_ney(trusted)
    found = {r.doc_id: r.perplexity for r in perplexities(documents(asked), documents(trusted)).collect()}
    # A character above U+FFFF counts as two units.
    assert found == pytest.approx({i: expected((t or "").replace("🙂", "\ud83d\ude42")) for i, t in enumerate(asked)})


def test_quality_filter_keeps_clean_and_drops_noise(spark, documents):
    rng = random.Random(5)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(200)]
    texts = [made_up_prose(lang, rng) for lang in langs]
    noise = ["".join(rng.choices("#$%&*!QXZ", k=200)) for _ in range(5)]
    docs = documents(texts + noise + [None], langs + ["en"] * 4 + [None] * 2)
    rows = {r.doc_id: r for r in quality_filter(docs, spark.range(100).toDF("doc_id")).collect()}
    assert len(rows) == 206
    assert sum(rows[i].kept for i in range(200)) >= 196
    assert not any(rows[i].kept for i in range(200, 205))
    assert rows[204].lang is None
    assert all(r.kept for r in quality_filter(docs, spark.range(0).toDF("doc_id")).collect())


def test_ngram_rows_cover_every_text():
    data = np.frombuffer("abé".encode(), np.uint8)
    rows, grams = quality.packed_ngrams(data, np.array([0, 0, 2, 4]))
    unpack = lambda g: "".join(chr(g >> 16 * i & 0xFFFF) for i in (3, 2, 1, 0))
    assert [(r, unpack(int(g))) for r, g in zip(rows, grams)] == [
        (0, "\2\2\2\3"), (1, "\2\2\2a"), (1, "\2\2ab"), (1, "\2ab\3"), (2, "\2\2\2é"), (2, "\2\2é\3")]


def plain_tiles(doc, item, size=5):
    """Greedy string tiling by comparing words."""
    doc_free, item_free, found = [True] * len(doc), [True] * len(item), []
    while True:
        best = (size - 1, 0, 0)
        for j in range(len(item)):
            for i in range(len(doc)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and doc_free[i + n] and item_free[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < size:
            return found
        found.append((i, j, n))
        doc_free[i:i + n], item_free[j:j + n] = [False] * n, [False] * n


@pytest.mark.parametrize("seed", range(20))
def test_tiling_equals_comparing_words(seed):
    rng = random.Random(seed)
    item = [rng.choice("abc") for _ in range(30)]
    doc = [rng.choice("abc") for _ in range(15)] + item[18:] + [rng.choice("abc")] + item[:20]
    seeds = [(i, j) for i in range(len(doc) - 4) for j in range(26) if doc[i:i + 5] == item[j:j + 5]]
    assert tiles(*np.array(seeds).reshape(-1, 2).T) == plain_tiles(doc, item)


def test_leaks_are_found_in_any_order(spark, documents):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(40)] for _ in range(3)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(0, " ".join(items[0])), (8, None), (9, "two words")], "item_id long, text string")
    prose = lambda n: " ".join(word() for _ in range(n))
    texts = [
        f"{prose(50)} {', '.join(items[0]).upper()}! {prose(900)}",
        f"{' '.join(items[1][20:])} {prose(10)} {' '.join(items[1][:20])}",
        f"{' '.join(items[2][:25])} {prose(30)}",
        prose(500), None, "", "two words",
        " ".join(items[2] * 20),
    ]
    found = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in benchmark_leaks(documents(texts), benchmark).collect()}
    assert found == {(0, 0): (1.0, 1), (1, 1): (1.0, 2), (7, 2): (1.0, 1)}
    assert benchmark_leaks(documents(texts), benchmark.limit(0)).count() == 0
    assert benchmark_leaks(documents(texts).limit(0), benchmark).count() == 0


def test_common_phrases_pair_no_documents_but_count_in_passages(spark, documents):
    rng = random.Random(11)
    prose = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    phrase = prose(9)  # in every item and document
    items = [phrase + prose(31) for _ in range(6)]
    texts = [phrase + prose(60) for _ in range(20)]
    texts += [prose(5) + items[0][:32] + prose(5), items[1][9:] + prose(9), items[2][:31] + prose(9), items[3][20:] + prose(3) + items[3][:20]]
    texts += [[w for i in range(0, 40, 8) for w in items[4][i:i + 7] + prose(1)]]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.matched_words for r in benchmark_leaks(documents([" ".join(t) for t in texts]), benchmark).collect()}
    want = {(d, i): n for d, t in enumerate(texts) for i, item in enumerate(items)
            if (n := sum(length for *_, length in plain_tiles(t, item))) >= 0.8 * len(item)}
    assert found == want and set(want) == {(20, 0), (23, 3), (24, 4)}

    windows = word_windows(benchmark, "item_id").withColumnRenamed("place", "item_place")
    sizes = windows.groupBy("item_id").agg((F.max("item_place") + 5).alias("item_words"))
    hits = word_windows(documents([" ".join(t) for t in texts[:20]]), "doc_id").join(windows.select("window").distinct(), "window", "left_semi")
    assert hits.count() == 100
    assert _telling_windows(windows, sizes, hits, 0.8).count() == 0


def test_labels_of_a_text_depend_on_all_of_it():
    rng = np.random.default_rng(3)
    model = LanguageModel(["a", "b", "c"], None, None, rng.normal(size=(3, 3)) * 3)
    rows = np.repeat([0, 2, 3], [300, 1, 65])
    emissions = rng.normal(size=(len(rows), 3)) / 2
    found = model.word_labels(emissions, rows)
    for text in (0, 2, 3):  # one word after the other
        weights, step = np.exp(emissions[rows == text]), np.exp(model.transitions)
        forward, backward = [weights[0]], [np.ones(3)]
        for w in weights[1:]:
            forward.append((forward[-1] / forward[-1].sum()) @ step * w)
        for w in weights[:0:-1]:
            backward.append(step @ (w * backward[-1] / backward[-1].sum()))
        both = np.array(forward) * np.array(backward[::-1])
        np.testing.assert_allclose(found[rows == text], both / both.sum(axis=1, keepdims=True), rtol=1e-9)


def test_stretches_show_where_the_language_switches(documents):
    rng = random.Random(9)
    english, german = made_up_prose("en", rng), made_up_prose("de", rng)
    rows = language_id.language_stretches(documents([f"{english}. {german}", None, "123"]), language_model()).collect()
    found = {r.doc_id: [(s.language, s.words) for s in r.stretches] for r in rows}
    assert [language for language, _ in found[0]] == ["en", "de"] and all(abs(words - 40) <= 1 for _, words in found[0])
    assert found[1] == found[2] == []


def test_characters_above_the_basic_plane_differ():
    data = np.frombuffer("😀😁".encode(), np.uint8)
    rows, grams = quality.packed_ngrams(data, np.array([0, 4, 8]))
    assert set(grams[rows == 0]) != set(grams[rows == 1]) and len(grams) == 6
