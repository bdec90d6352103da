import hashlib
import random
import re

import numpy as np
import xxhash

from skylag.llm import near_dedup
from skylag.llm.bk_forest import BKForest, merge
from skylag.llm.components import connected_components
from skylag.llm.exact_dedup import exact_duplicates
from skylag.llm.near_dedup import fingerprint, links, near_duplicates


def made_up_texts(n=60, seed=3):
    rng = random.Random(seed)
    words = ["ab", "Cde", "fgh", "ij", "Éa", "k"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 40, 400]))) for _ in range(n)]
    texts += texts[:20] + [t.replace(" ", "\n \t") for t in texts[:10]] + [None, "", " ", "\x0b", " ", "x" * 70_000, "x" * 70_000, "x" * 69_999 + "y"]
    return texts


def test_exact_duplicates_match_grouping_by_normalised_text(documents):
    texts = made_up_texts()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = {r.doc_id: r for r in exact_duplicates(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        assert tuple(found[i]) == (i, group[0], len(group), i == group[0], hashlib.sha256(text.encode()).hexdigest())


def test_exact_duplicates_of_odd_rows(documents):
    rows = exact_duplicates(documents(["a", "a", "a", "b", "a"], ids=[4, 4, 7, None, None])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.doc_id) == [(4, 4, 3, True), (4, 4, 3, True), (7, 4, 3, False)]
    assert [(r.keep_id, r.group_size, r.kept) for r in rows if r.doc_id is None] == [(None, 1, True)] * 2
    assert exact_duplicates(documents([]).limit(0)).count() == 0


def test_exact_duplicates_with_one_id_on_several_texts(documents):
    same = "s" * 5000
    texts = ["x" * 64 + same, "y" * 64 + same] * 2
    rows = exact_duplicates(documents(texts, ids=[5, 5, 6, 7])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == [(5, 5, 2), (5, 5, 2), (6, 5, 2), (7, 5, 2)]
    assert len({r.text_sha256 for r in rows}) == 2


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest index reachable over links of three bits or fewer."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_match_all_pairs(documents):
    texts = made_up_texts()
    base = " ".join(f"w{i}" for i in range(900))
    texts += [base, base.replace("w5 ", "v5 "), base.replace("w800 ", ""), base + " more"]
    prints = [plain_fingerprint(t) for t in texts]
    assert [fingerprint(t) & (1 << 64) - 1 for t in texts] == prints
    found = sorted(near_duplicates(documents(texts)).collect())
    assert [(r.fingerprint, r.component_id) for r in found] == [(f"{p:016x}", c) for p, c in zip(prints, components(prints))]
    assert near_duplicates(documents([]).limit(0)).count() == 0


def chained_prints(n, seed):
    """Random fingerprints and chains of close ones around them."""
    rng = random.Random(seed)
    prints = {rng.getrandbits(64)}
    while len(prints) < n:
        p = rng.choice(sorted(prints)) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 4)):
            p ^= 1 << rng.randrange(64)
        prints.add(p)
    return sorted(prints)


def test_links_connect_all_close_fingerprints_with_small_trees(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TREE_SIZE", 3)  # most shards get several trees
    prints = chained_prints(300, 5)
    nodes = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, bits long")
    label = dict.fromkeys(range(len(prints)))
    label |= {r.node: r.component for r in connected_components(links(nodes)).collect()}
    assert [i if label[i] is None else label[i] for i in range(len(prints))] == components(prints)


def test_tree_search_finds_every_pair_within_the_radius():
    prints = np.array(chained_prints(400, 9), np.uint64)
    forest = BKForest(prints, np.zeros(len(prints), np.int64))
    found = {(int(a), int(b)) for q, n in forest.near(np.arange(len(prints)), np.zeros(len(prints), np.int64), 3) for a, b in zip(q, n)}
    assert found == {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i != j and int(a ^ b).bit_count() <= 3}
    labels = np.arange(6)
    merge(labels, np.array([5, 3, 4]), np.array([4, 1, 3]))
    assert labels.tolist() == [0, 1, 2, 1, 1, 1]


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame([*zip(order, order[1:]), (300, 301), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {i: 0 for i in range(1, 200)} | {301: 300}
    assert connected_components(edges.limit(0)).count() == 0
