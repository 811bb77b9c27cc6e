"""Byte-level BPE tokens of whole texts, from a tokenizer file of the tokenizers library.

The file's ids are its merges in order, which is all that tiktoken needs; it
finds the same ids several times faster.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level BPE splits a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_symbol() -> dict[str, int]:
    """The byte each symbol of a byte-level vocabulary stands for: its own code, or the next byte that has no symbol."""
    symbols = sorted(ByteLevel.alphabet())
    found = {s: ord(s) for s in symbols if ord(s) < 256}
    return found | dict(zip(symbols[len(found) :], sorted(set(range(256)) - set(found.values()))))


class ByteTokenizer:
    """``pieces[i]`` holds the bytes of token ``i``; together a text's tokens hold exactly the bytes of the text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary = parts["model"]["vocab"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in parts["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this tokenizer do not follow the order of its merges")
        symbols = {t["content"]: t["id"] for t in parts["added_tokens"]}
        byte_of = _byte_of_symbol()
        ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in vocabulary.items() if word not in symbols}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=symbols)
        by_id = {i: word for word, i in ranks.items()} | {i: word.encode() for word, i in symbols.items()}
        self.pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def encode(self, text: str, symbols: bool = True) -> np.ndarray:
        """Token ids; special tokens written out in the text become those tokens, or stay plain text without ``symbols``."""
        return self._encoding.encode_to_numpy(text, allowed_special="all" if symbols else set(), disallowed_special=())


def tokenizer_file(spark: SparkSession, name: str, tokenizer_dir: str | None) -> Broadcast:
    """A tokenizer's file as bytes, read once here and sent to the executors, which need no folder of their own."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def byte_tokenizer(definition: bytes) -> ByteTokenizer:
    """One tokenizer per worker."""
    return ByteTokenizer(definition.decode("utf-8"))
