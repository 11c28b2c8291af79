"""Word and word-sequence hashes of whole Arrow batches of texts, computed with array operations.

A word is a run of bytes other than space and the control characters 9 to 13. Hashes are
polynomials modulo 2^64 with an odd base, so the hash of any run of words follows from
prefix sums, whatever its length. They depend on the words alone, never on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1023
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[_SEPARATOR] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd number modulo 2^64, extended on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, CHUNK_BYTES + 1), self.base, dtype=np.uint64)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Words:
    """Words of consecutive texts: text t holds words ``bounds[t]`` to ``bounds[t + 1]``."""

    first: int
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def prefix(self) -> np.ndarray:
        """Prefix sums from which ``runs`` reads the hash of any run of words."""
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _UP.upto(len(self.hashes)), out=sums[1:])
        return sums

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each word position belongs to, counted from ``first``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def runs(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from ``start`` up to ``end``, for arrays of both."""
    return mix((prefix[end] - prefix[start]) * _DOWN.upto(len(prefix))[start])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def chunks(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Split an Arrow array of texts into words, about a megabyte of whole texts at a time."""
    data, offsets = byte_view(texts)
    table, t, n = _FOLDED if fold_case else _BYTE, 0, len(offsets) - 1
    while t < n:
        stop = max(t + 1, int(np.searchsorted(offsets, offsets[t] + CHUNK_BYTES, side="right")) - 1)
        stop = min(stop, t + CHUNK_TEXTS)
        cut = offsets[t:stop + 1]
        part, at = data[cut[0]:cut[-1]], cut - cut[0]
        word = ~_SEPARATOR[part]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        full = at[:-1] < at[1:]
        opens[at[:-1][full]] = word[at[:-1][full]]
        closes[at[1:][full] - 1] = word[at[1:][full] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        hashes = np.zeros(0, np.uint64)
        if len(starts):
            hashes = np.add.reduceat(table[part] * _UP.upto(len(part)), starts) * _DOWN.upto(len(part))[starts]
            hashes = mix(hashes)
        yield Words(t, np.searchsorted(starts, at), starts + cut[0], ends + cut[0], hashes)
        t = stop
