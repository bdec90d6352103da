import math
import random
import re

import pytest

from skylag.llm.ranked_search import search


def terms_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, top):
    bags = [(doc_id, terms_of(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            if doc_id is None:
                continue
            m = 10 + 90 * len(bag) * n_docs // n_terms
            score = 0
            for term in set(terms_of(text)) & set(bag):
                df, tf = sum(term in b for _, b in bags), bag.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc_id))
        found += [(item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return sorted(found)


@pytest.mark.parametrize("items_per_pass", [2, 100])
def test_ranking_equals_a_plain_loop(spark, documents, items_per_pass):
    rng = random.Random(items_per_pass)
    words = ["Stone", "stone", "RIVER", "été", "ÉTÉ", "漢字", "x1", "--", "\n", "the", "the", "the"]
    texts = [None, "", "...", "river"] + [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40]))) for _ in range(300)]
    texts += ["stone river"] * 50 + ["the " * 2000]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    ids[5], ids[6] = None, ids[7]  # a missing and a repeated doc_id
    items = [(1, "Stone and river"), (2, "the"), (3, None), (4, "nowhere else"), (5, "ÉTÉ été 漢字 stone stone"), (6, "x1")]
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as rank", "2 as score")
    found = search(documents(texts, ids=ids), table, 10, items_per_pass)
    assert sorted(map(tuple, found.collect())) == plain_search(list(zip(ids, texts)), items, 10)


def test_empty_tables_give_empty_rankings(spark, documents):
    items = spark.createDataFrame([(1, "stone")], "item_id long, text string")
    assert search(documents(["stone"]).limit(0), items).count() == 0
    assert search(documents(["stone"]), items.limit(0)).count() == 0
