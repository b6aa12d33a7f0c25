"""Hashes of words and word sequences, computed for whole Arrow batches with numpy.

Unless told otherwise, a word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LONG_WORD = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self._tables[0]) < n:
            for i, base in enumerate(self._bases):
                steps = np.full(n + n // 4, base, np.uint64)
                steps[0] = 1
                self._tables[i] = np.cumprod(steps)
        return [t[:n] for t in self._tables]


_BYTE_POWERS = _Powers(_BASE)
_WORD_POWERS = {0: _Powers(0xD6E8FEB86659FD93), 1: _Powers(0xA0761D6478BD642F)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range, from one running sum."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a few texts: a hash and a byte range for each, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # len(texts) + 1 positions in the arrays above
    bounds: np.ndarray  # len(texts) + 1 positions in data

    def sequences(self, k: int, seed: int = 0) -> np.ndarray:
        """Hashes of all ``k`` consecutive words, also those that run over into the next text."""
        at = np.arange(max(0, len(self.hashes) - k + 1))
        return _range_hashes(self.hashes, at, at + k, _WORD_POWERS[seed])

    def text_of(self, chosen: np.ndarray) -> str:
        """The chosen words, joined by single spaces."""
        data = memoryview(self.data)
        return b" ".join([data[s:e] for s, e in
                          zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())]).decode("utf-8", "replace")


def not_space(data: np.ndarray) -> np.ndarray:
    return ~_SPACE[data]


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges of UTF-8 text, as strings."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[at])).cast(pa.string())


def words_of(texts: pa.Array, lower: bool = False,
             part_of_word: Callable[[np.ndarray], np.ndarray] = not_space) -> Words:
    """Split and hash the words of every text; a null text has none.

    ``part_of_word`` tells which bytes of a UTF-8 text belong to words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    # A white-space byte stands between any two texts, so that no word spans them.
    inside = part_of_word(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    hashes = _range_hashes(mix(data.astype(np.uint64) + np.uint64(_BASE)), starts, ends, _BYTE_POWERS)
    for i in np.flatnonzero(ends - starts > LONG_WORD):  # running sums collide for some long periodic words
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return Words(data, hashes, starts, ends, np.searchsorted(starts, bounds), bounds)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths), 0
        while start < len(batch):
            end = int(np.searchsorted(total, (total[start - 1] if start else 0) + size, side="right"))
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end
