"""Token ids of texts in the public byte-level vocabulary, whatever the text holds."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Split pattern and special token of the public 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def byte_bpe(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary as ranks; it gives the same ids as ``byte_bpe_50k.json`` several times faster."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def _tokenizer(folder: str, special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not special
    return tokenizer


def byte_bpe_ids(folder: str, text: str, special: bool = False) -> np.ndarray:
    """Ids of ``text``; with ``special`` the special strings in it become special tokens.

    The fast encoder gives up on runs of about a million white-space characters. Such texts go to the slower one.
    """
    try:
        return byte_bpe(folder).encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    except ValueError:
        return np.array(_tokenizer(folder, special).encode(text, add_special_tokens=False).ids, dtype="uint32")
