"""Subword ids of words from a public byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How the vocabulary's texts were split before byte pairs were merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file from `folder` or, without one, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    opens = np.zeros(max(tokens.values()) + 1, bool)
    opens[[rank for token, rank in tokens.items() if token.startswith(b" ")]] = True
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={}), opens


def vocabulary_size(ranks: bytes) -> int:
    return len(_encoding(ranks)[1])


def subwords(words: list[bytes], ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all `words`, one word after another, and where each word's ids start (with the end)."""
    encoding, opens = _encoding(ranks)
    if not words:
        return np.zeros(0, np.int32), np.zeros(1, np.int64)
    # Each word brings the one space before it, and only a word's first id begins with a space.
    ids = np.array(encoding.encode_ordinary((b" " + b" ".join(words)).decode("utf-8", "replace")), np.int32)
    starts = np.flatnonzero(opens[ids])
    if len(starts) != len(words):
        each = [encoding.encode_ordinary(" " + w.decode("utf-8", "replace")) for w in words]
        ids = np.concatenate([np.array(e, np.int32) for e in each])
        starts = np.cumsum([0, *map(len, each)])[:-1]
    return ids, np.append(starts, len(ids))
