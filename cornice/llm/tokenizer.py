"""Byte-level BPE token ids inside Spark tasks, from a folder of vocabulary files."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKEN = "<|endoftext|>"
LONGEST_FAST_TEXT = 1_000_000  # characters; the fast encoder's split recurses over long white space


def tokenizer_folder(folder: str | None = None) -> str:
    """The given vocabulary folder, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def _fast(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _full(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str | None, folder: str) -> np.ndarray:
    """Token ids of a whole text, without added special tokens; none for a null text.

    Both encoders give the same ids.  The faster one takes all texts but those
    that spell out the special token, which only the full one knows, and
    extremely long ones.
    """
    if not text:
        return np.empty(0, dtype=np.uint32)
    if SPECIAL_TOKEN in text or len(text) > LONGEST_FAST_TEXT:
        return np.array(_full(folder).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return _fast(folder).encode_to_numpy(text, disallowed_special=())
