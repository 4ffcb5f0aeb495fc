"""64-bit hashes of all words of a batch of texts, computed over its bytes at once.

A word is a run of anything but the six ASCII blanks. Each byte stands for a
fixed random number; a word's hash is the polynomial of its numbers, taken from
running sums modulo 2^64, so no Python loop visits words or texts. Among 10^12
different words about one pair would share a hash in 10^7 runs of the table.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _numbers(fold_case: bool) -> np.ndarray:
    table = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    return table


_POWERS: dict[int, np.ndarray] = {}
#: Powers that a worker remembers per base (9 MB); a longer row is computed when it is needed.
REMEMBERED = 9 << 17


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least n of them."""
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= REMEMBERED:
            _POWERS[int(base)] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (finaliser of splitmix64), one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs_hash(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` values, one for each start."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)))])
    return mixed((sums[length:] - sums[:-length]) * powers(INVERSE, len(values) - length + 1))


class Words:
    """Words of a text column: ``doc`` (row), byte range ``start`` to ``end`` in ``data``, and ``hash``."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        inside = np.concatenate([[False], ~_BLANK[data], [False]])
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        border = offsets[(offsets > 0) & (offsets < len(data))]
        border = border[inside[border] & inside[border + 1]]  # texts that touch without a blank between them
        first[border] = last[border] = True
        self.data, self.start, self.end = data, np.flatnonzero(first[:-1] if len(data) else first[:0]), np.flatnonzero(last)
        self.doc = np.searchsorted(offsets, self.start, side="right") - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_numbers(fold_case)[data] * powers(BASE, len(data)))])
        self.hash = mixed((sums[self.end] - sums[self.start]) * powers(INVERSE, len(data))[self.start])
        self.count = np.bincount(self.doc, minlength=len(texts))
