"""Words of many texts at once: their places and 64-bit hashes, with numpy.

Texts are laid end to end as UTF-8 bytes, so one call serves some hundred short
texts or one long one. A word's hash depends on its (folded) bytes alone, so
hashes agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x5851F42D4C957F2D
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z in their hashes."""

    def __init__(self, separators: Iterable[int], fold_case: bool) -> None:
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        folded = np.arange(256, dtype=np.uint64)
        if fold_case:
            folded[65:91] += np.uint64(32)
        self.values = mix((folded + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


SPACED = WordRule([0x20, *range(0x09, 0x0E)], fold_case=False)
SPACED_FOLDED = WordRule([0x20, *range(0x09, 0x0E)], fold_case=True)
ALPHANUMERIC_FOLDED = WordRule([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], fold_case=True)
LINES = WordRule([0x0A], fold_case=False)


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    """Index of the text in its block."""


class Block(NamedTuple):
    rows: pa.RecordBatch
    data: np.ndarray
    """The texts as UTF-8 bytes, each followed by a line feed."""
    first: np.ndarray
    """Offset of each text, and the length of data at the end."""

    def words(self, rule: WordRule) -> Words:
        start, end, hashes = hash_words(self.data, rule)
        counts = np.diff(np.searchsorted(start, self.first))
        return Words(start, end, hashes, np.repeat(np.arange(len(counts)), counts))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each byte."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[Block]:
    """Cut batches into blocks of about BLOCK_BYTES of text; a longer text is a block of its own. Null texts are empty."""
    for batch in batches:
        texts = [x or b"" for x in batch.column(column).cast(pa.large_binary()).to_pylist()]
        low = size = 0
        for i, text in enumerate(texts):
            if i > low and size + len(text) > BLOCK_BYTES:
                yield _block(batch.slice(low, i - low), texts[low:i])
                low, size = i, 0
            size += len(text)
        if texts:
            yield _block(batch.slice(low), texts[low:])


def _block(rows: pa.RecordBatch, texts: list[bytes]) -> Block:
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return Block(rows, data, np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])]))


_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_words(data: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word. Long data is hashed piece by piece, cut between words, to bound memory."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = rule.inside[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    hashes = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + 2 * BLOCK_BYTES - 1)))
        origin = start[low]
        piece = rule.values[data[origin : end[high - 1]]]
        up, down = _power(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=total[1:])
        a, b = start[low:high] - origin, end[low:high] - origin
        hashes[low:high] = mix((total[b] - total[a]) * down[a])
        low = high
    return start, end, hashes


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of n words that lie in one text, and the index of their first words."""
    count = max(0, len(words.hash) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words.hash[k : k + count]
    at = np.flatnonzero(words.text[:count] == words.text[n - 1 :][:count])
    return mix(out[at]), at
