"""Token ids of whole texts."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable

import tiktoken
from pyspark.sql import SparkSession

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level BPE vocabulary splits text before merging."""


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file of a byte-level BPE vocabulary (base64 token and rank on each line)."""
    if "://" not in path:
        path = f"file://{path}"
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encoder(vocabulary: bytes, special_tokens: dict[str, int] | None = None) -> Callable[[str | None], array]:
    """A function from text to its ids; null is empty.

    Where a text holds the name of a special token, it gets that token's id. Without
    special tokens all text is ordinary.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens or {})
    if special_tokens:
        return lambda text: array("I", bpe.encode(text or "", allowed_special="all"))
    return lambda text: array("I", bpe.encode_ordinary(text or ""))
