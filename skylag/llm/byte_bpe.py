"""Token ids of a byte-level BPE vocabulary, and back.

``tiktoken`` encodes several times as fast as ``tokenizers`` and gives the same
ids for the same vocabulary; the control strings that the vocabulary file names
are single tokens in both.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np

VOCABULARY = "byte_bpe_50k.tiktoken"

# How byte-level BPE vocabularies of this family cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _tokenizer_file(vocabulary: str) -> str:
    return os.path.splitext(vocabulary)[0] + ".json"


@lru_cache(maxsize=2)
def _encoding(vocabulary: str):
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(_tokenizer_file(vocabulary), encoding="utf-8") as file:
        control = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=control)


@lru_cache(maxsize=2)
def _whitespace_safe(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_tokenizer_file(vocabulary))


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """Ids of ``text``; a control string in it is its one id."""
    try:
        return _encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern gives up on runs of over a million spaces
        return np.array(_whitespace_safe(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for."""
    encoding = _encoding(vocabulary)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def decoded(ids: np.ndarray, vocabulary: str) -> bytes:
    """The bytes that ``ids`` spell."""
    return b"".join(map(token_bytes(vocabulary).__getitem__, ids.tolist()))
