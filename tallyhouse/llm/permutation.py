"""Keyed permutations of the integers below a bound."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np

from tallyhouse.llm.words import mix

ROUNDS = 8


def permute(value: int, bound: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """Where a keyed Feistel permutation of range(bound) takes a value.

    The network works on a range of a power of four; a result that is out of
    bounds or not valid is permuted again, so valid values map to valid values one to one.
    """
    half = max(1, (max(bound - 1, 1).bit_length() + 1) // 2)
    size = (half + 7) // 8
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            digest = blake2b(bytes([k, half & 255]) + right.to_bytes(size, "little"), key=key, digest_size=min(64, size)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "little") & mask)
        value = left << half | right
        if value < bound and valid(value):
            return value


def permute_all(values: np.ndarray, bound: int, key: int) -> np.ndarray:
    """A keyed Feistel permutation of range(bound), below 2**62, for many values at once."""
    half = np.uint64(max(1, (max(bound - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = values.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key + k * 0x9E3779B97F4A7C15) % (1 << 64))) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= bound]
    return out.astype(np.int64)
