import os
import random
import zlib

import pytest

from skylag.llm.byte_bpe import default_vocabulary, token_ids
from skylag.llm.packing import best_fit_plan, pack_documents, piece_bounds


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_best_fit_decreasing_over_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 101])
    lengths = [rng.randint(1, rng.choice([3, capacity])) for _ in range(rng.randint(1, 400))]
    histogram = {n: lengths.count(n) for n in set(lengths)}
    used, placed = {}, dict.fromkeys(histogram, 0)
    for length, first, last, sequence, each, offset in best_fit_plan(histogram, capacity):
        assert first == placed[length]
        placed[length] = last + 1
        for i in range(last - first + 1):
            used.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert placed == histogram
    for slots in used.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(used) == best_fit_decreasing(lengths, capacity)


def test_pieces_cover_a_document():
    assert piece_bounds(1, 8) == [(0, 1)]
    assert piece_bounds(8, 8) == [(0, 8)]
    assert piece_bounds(9, 8) == [(0, 1), (1, 8)]
    assert piece_bounds(24, 8) == [(0, 8), (8, 8), (16, 8)]


def reference_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_ids_equal_those_of_the_tokenizer_file():
    rng = random.Random(2)
    letters = "ab Zé\n\t'sßñ12٣漢字🙂  <|endoftext|>"
    texts = ["".join(rng.choices(letters, k=50)) for _ in range(500)] + ["", "<|endoftext|>", "a" * 50_000, " " * 1_500_000 + "x"]
    texts += ["end <|endoftext|> start", "a  <|endoftext|>\n"]
    assert [token_ids(t, default_vocabulary()).tolist() for t in texts] == reference_ids(texts)


def test_packed_documents_can_be_put_together_again(documents):
    rng = random.Random(4)
    texts = [None, "", "one", "one <|endoftext|>"] + [" ".join(rng.choices(["stone", "Ähre", "x1", "\n"], k=rng.choice([1, 30, 700]))) for _ in range(60)]
    rows = pack_documents(documents(texts), capacity=256, with_ids=True).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = found.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(ids), len(r.ids)) and r.piece >= 0
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        ids += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [found[i] for i in range(len(texts))] == [ids + [0] for ids in reference_ids(texts)]
    for slots in sequences.values():
        assert [o for o, _ in sorted(slots)] == [sum(n for p, n in slots if p < o) for o, _ in sorted(slots)]
        assert sum(n for _, n in slots) <= 256
    assert len(sequences) == best_fit_decreasing([r.length for r in rows], 256)
    assert pack_documents(documents(texts).limit(0)).count() == 0
