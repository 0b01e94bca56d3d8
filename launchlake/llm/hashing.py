"""Hashes of many parts of a text at once, and their exchange between tasks in blocks.

A polynomial hash of all prefixes gives the hash of any part by a subtraction and a
multiplication, so numpy hashes every shingle of a text without a loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, for exponents below ``n`` at least."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


class Parts:
    """Hashes of parts of ``text`` that depend on the parts' bytes alone."""

    def __init__(self, text: bytes):
        codes = _VALUES[np.frombuffer(text, np.uint8)]
        powers, self.inverse = _up_to(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes * powers[: len(text)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def deal(hashes: np.ndarray, buckets: int, values: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Sorts the records ``values`` by their ``hashes`` and cuts them into up to ``buckets`` ranges
    of hashes: the numbers of the ranges that hold any, and the records of each as bytes."""
    order = np.argsort(hashes)
    bucket = (hashes[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    found, starts = np.unique(bucket, return_index=True)
    values = values[order]
    return found.astype(np.int32), [values[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(values)])]


def dealt(blocks: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """All records of the blocks of one range."""
    return np.frombuffer(b"".join(blocks.to_pylist()), kind)
