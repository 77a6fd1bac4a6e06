"""Hashes of words and byte ranges, computed for many texts at once.

A prefix polynomial hash over a block of bytes gives the hash of any range in
it by one subtraction, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# One random 64-bit code per byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for exponents below n or more."""
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class PrefixHash:
    """Hashes of ranges of one byte array, alike wherever the same bytes stand."""

    def __init__(self, data: np.ndarray):
        up, self.down = _up_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[: len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n])


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts joined by a line break, in blocks of about ``size`` bytes:
    the bytes, and where each text starts followed by the block's end."""
    at = 0
    while at < len(texts):
        end, held = at, 0
        while end < len(texts) and (held == 0 or held + len(texts[end]) <= size):
            held += len(texts[end]) + 1
            end += 1
        part = texts[at:end]
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
        yield np.frombuffer(b"\n".join([*part, b""]), np.uint8), starts
        at = end


def word_ranges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes without white space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]])))
    return edges[::2], edges[1::2]
