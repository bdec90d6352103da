import os
import random

import numpy as np
import pytest

from skylag.llm.byte_bpe import default_vocabulary, token_ids
from skylag.llm.chunk_encoding import cuts, decode, encode, joined
from skylag.llm.hash_marks import marked, marks

# Made-up characters that tokens treat differently: letters, digits, white space
# of several kinds, contractions and a control string.
LETTERS = ["a", "b", " ", "  ", "Z", "é", "\n", "\t", "'s", "'re", "'", "ß", "12", "٣", "漢字", "🙂", "　", "\xa0", "<|endoftext|>", ".", " the", " and"]


def tokenizer_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("seed", range(5))
def test_chunks_cut_anywhere_join_to_the_ids_of_the_whole(seed):
    rng, vocabulary = random.Random(seed), default_vocabulary()
    for _ in range(300):
        text = "".join(rng.choices(LETTERS, k=rng.randint(1, 60)))
        places = sorted(rng.sample(range(1, len(text)), min(len(text) - 1, rng.randint(0, 9))))
        parts = [text[a:b] for a, b in zip([0, *places], [*places, len(text)])]
        assert joined([token_ids(p, vocabulary) for p in parts], vocabulary).tolist() == token_ids(text, vocabulary).tolist(), parts
    assert joined([], vocabulary).tolist() == []


def test_equal_passages_are_cut_alike():
    rng = random.Random(3)
    passage = " ".join(f"w{rng.randrange(9999)}" for _ in range(3000)).encode()
    texts = [b"x" * 77 + passage, b"some other start " * 9 + passage + b"end", "漢".encode() * 400]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    chunks = [{data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])} for bounds in cuts(data, offsets, 256, 32)]
    assert len(chunks[0] & chunks[1]) > 0.8 * len(chunks[0])
    assert all(chunk.decode() for chunk in chunks[2])


def test_marks_let_every_marked_hash_through(spark):
    hashes = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 2000)
    packed = marks(spark.createDataFrame([(int(h),) for h in hashes[:1000]], "h long"), "h", 18)
    assert marked(packed, hashes[:1000]).all() and marked(packed, hashes[1000:]).mean() < 0.02


def test_encoded_texts_equal_those_of_the_tokenizer_file(documents):
    rng = random.Random(6)
    passages = ["".join(rng.choices(LETTERS + ["stone ", "river "], k=2000)) for _ in range(4)]
    texts = [None, "", "one", passages[0], passages[0], "no spaces " + "漢" * 5000, "漢" * 5000]
    texts += ["".join(rng.choices([*passages, "own words ", "x"], k=4)) for _ in range(40)] + ["alone " + "".join(rng.choices(LETTERS, k=500))]
    ids = [*range(len(texts) - 2), None, 3]  # a missing and a repeated doc_id
    rows, id_type = encode(documents(texts, ids=ids), mean_chunk=256)
    found = sorted(((r.doc_id or 0, np.frombuffer(r.ids, id_type).tolist()) for r in rows.collect()))
    assert found == sorted(((i or 0), x) for i, x in zip(ids, tokenizer_ids(texts)))
    assert sorted((r.doc_id or 0, r.text) for r in decode(rows, id_type).collect()) == sorted((i or 0, t or "") for i, t in zip(ids, texts))
    assert encode(documents(texts).limit(0))[0].count() == 0
