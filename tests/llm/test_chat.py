"""Chat formatting.  All turns, and texts that imitate markers, are made up."""

import hashlib
import random

from skylag.llm.chat import as_reply_chain, best_paths, escape, format_conversations, format_turns, parse_turns, transcript_digests, unescape

MESSAGES = "conv_id long, message_id long, parent_id long, role string, text string, score double"
IMITATIONS = ["<|turn|>", "<|text|>", "<|end|>", "<|", "<\\|end|>", "</s>", "<s>", "[INST]", "[/INST]", "[\\/INST]", "<<SYS>>", "<", "[", "\\", "\n", "hello", "é🙂"]


def test_escaping_is_reversible_and_breaks_markers():
    rng = random.Random(1)
    for _ in range(5000):
        turns = [(rng.choice(["user", "assistant", "", "a<|text|>b"]), "".join(rng.choices(IMITATIONS, k=rng.randint(0, 8)))) for _ in range(3)]
        transcript, spans = format_turns(turns)
        assert parse_turns(transcript) == turns
        assert [unescape(transcript[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
        assert transcript.count("<|end|>") == transcript.count("<|turn|>") == 3
    assert not any(m in escape("".join(IMITATIONS)) for m in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<SYS>>"))


def plain_best_leaf(nodes, branches):
    """Chosen paths by walking up from every leaf."""
    parent = {i: p if p in nodes else None for i, (p, _) in nodes.items()}
    paths = {}
    for leaf in nodes.keys() - set(parent.values()):
        path = [leaf]
        while parent[path[-1]] is not None:
            path.append(parent[path[-1]])
        paths.setdefault(path[-1], []).append((-sum(nodes[i][1] for i in path) / len(path), leaf, path))
    return {(leaf, i, n) for found in paths.values() for _, leaf, path in sorted(found)[:branches] for n, i in enumerate(path)}


def test_best_paths_equal_walking_every_branch(spark):
    rng = random.Random(2)
    trees = {c: {i: (rng.choice([None, 999, *range(i)] if i else [None]), float(rng.randint(0, 5))) for i in range(rng.choice([1, 5, 40]))} for c in range(6)}
    trees[6] = {i: (i - 1 if i else None, 0.0) for i in range(100)}
    rows = [(c, i, p, "user", "x", s) for c, nodes in trees.items() for i, (p, s) in nodes.items()]
    messages = spark.createDataFrame(rows + [(7, 1, 2, "user", "circle", 0.0), (7, 2, 1, "user", "circle", 0.0)], MESSAGES)
    found = {}
    for r in best_paths(messages, 2).collect():
        found.setdefault(r.conv_id, set()).add((r.branch, r.message_id, r.above_leaf))
    assert found == {c: plain_best_leaf(nodes, 2) for c, nodes in trees.items()}


def test_digests_of_odd_conversations(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a<|end|>"), (1, 1, "assistant", "a<|end|>"), (1, None, None, None),
             (2, 5, "assistant", None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as branch", "2 as score", "3 as parent_id")
    rows = {r.conv_id: r for r in transcript_digests(format_conversations(as_reply_chain(table))).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    said = "\n\nuser\nhi\n" + "assistant\na<|end|>\n" * 2
    assert tuple(rows[1])[:5] == (1, 4, digest(said), 16, digest("a<|end|>" * 2))
    assert tuple(rows[2])[:5] == (2, 1, digest("assistant\n\n"), 0, digest(""))
    assert transcript_digests(format_conversations(as_reply_chain(table.limit(0)))).count() == 0
