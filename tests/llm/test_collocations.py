import random
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F

from skylag.llm import collocations as phrases
from skylag.llm.collocations import collocations


def plain_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    found = []
    for (lang, *words), a in candidates.items():
        n = len(words)
        inside = lambda longer: any(list(longer[i:i + n]) == words for i in range(len(longer) - n + 1))
        if any(p[0] == lang and len(p) - 1 > n and 100 * b >= 80 * a and inside(p[1:]) for p, b in candidates.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, n)]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


# Short fingerprints make different phrases share one.
@pytest.mark.parametrize("bits", [64, 6])
def test_phrases_equal_a_plain_count(documents, bits):
    rng = random.Random(bits)
    words = ["New", "york", "city", "hall", "the", "the", "of", "été", "a\xa0b", "x-y", "漢字"]
    passage = "new york city hall"
    texts = [None, "", " \t ", ".,;"]
    for _ in range(60):
        texts.append("".join(rng.choice([passage, rng.choice(words)]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "!"]) for _ in range(60)))
    texts += texts[10:14] * 3
    langs = [rng.choice(["en", "fr", None, ""]) for _ in texts]
    found = collocations(documents(texts, langs), min_count=5, top=40, bits=bits)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(zip(langs, texts), 5, 40))


def test_an_empty_corpus_has_no_phrases(documents):
    assert collocations(documents(["a b"]).limit(0)).count() == 0


def test_shards_and_long_words_keep_all_counts(documents, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 50)
    rng = random.Random(3)
    words = [*"abcdef", "x" * 8, "x" * 9, "y" * 64, "y" * 65, "y" * 200, "y" * 199 + "z"]
    texts = [" ".join(rng.choices(words, k=50)) for _ in range(40)]
    langs = [rng.choice(["en", "fr"]) for _ in texts]
    found = collocations(documents(texts, langs), min_count=3, top=500)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(zip(langs, texts), 3, 500))


def test_counting_shuffles_one_row_per_task_and_shard(documents):
    texts = [" ".join(f"w{i}-{j}" for j in range(200)) for i in range(50)]
    docs = documents(texts).select("lang", "text").withColumn("text_hash", F.xxhash64("text")).coalesce(2)
    assert phrases._packed_counts(docs, 2, None, 64, 4).count() <= 2 * 4
