"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text that is worked on at once; longer single texts are still taken whole.
SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes of text at a time."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(np.frombuffer(_offsets(batch[column]), dtype=np.int64))
        block = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _offsets(texts: pa.Array) -> pa.Buffer:
    large = texts.cast(pa.large_string())
    return pa.py_buffer(large.buffers()[1][large.offset * 8:(large.offset + len(large) + 1) * 8])


def joined(starts: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """Concatenate the pieces ``flat[start:start + length]`` in the given order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class _Places(dict):
    """Numbers pieces as they are first looked up, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = place = len(self)
        return place


class PieceCodes:
    """Token ids of text pieces, remembered between batches of a Python worker.

    ``encode`` maps a list of new pieces to (lengths, ids of all pieces in a
    row). The memory starts afresh once it holds ``limit`` pieces, about 30 MB.
    """

    def __init__(self, encode, limit: int = 150_000):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.places = _Places()
        self.starts, self.lengths, self.flat = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))

    def ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and the ids of all pieces in order."""
        if len(self.places) > self.limit:
            self.forget()
        codes = np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))
        if self.places.new:
            lengths, flat = self.encode(self.places.new)
            self.places.new = []
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, flat])
        lengths = self.lengths[codes]
        return lengths, joined(self.starts[codes], lengths, self.flat)
