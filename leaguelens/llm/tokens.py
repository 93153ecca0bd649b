"""Token ids of texts with a byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Texts that are one token wherever they stand, beside the merged ones.
ADDED = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary in ``folder``, loaded once per process."""
    lines = map(bytes.split, Path(folder, VOCABULARY).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED)


def token_ids(folder: str, text: str | None) -> np.ndarray:
    """The ids of a text, without an end token; a null text has none."""
    return encoding(folder).encode_to_numpy(text or "", allowed_special="all")


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
