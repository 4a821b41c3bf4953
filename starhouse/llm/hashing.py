"""Words of texts as arrays of 64-bit hashes, computed straight from Arrow's text buffers.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D.  Equal words have equal hashes in every process, so the hashes can be
shuffled, compared and stored.  Runs of words are hashed from the word hashes by
one running sum, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20  # bytes of text that are hashed at a time
GOLDEN = 0x9E3779B97F4A7C15

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(GOLDEN))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            steps = np.ones((2, size), dtype=np.uint64)
            steps[0, 1:], steps[1, 1:] = np.uint64(self.base), np.uint64(self.inverse)
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


BYTES = Powers(0xD6E8FEB86659FD93)
WORDS = (Powers(0xA0761D6478BD642F), Powers(0xE7037ED1A0B428DB))


@dataclass
class Words:
    """The words of some texts in order: byte ranges in ``data``, hashes, and first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        total = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            limit = (total[at - 1] if at else 0) + size
            end = max(at + 1, int(np.searchsorted(total, limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each text starts; null is like an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False, separator: np.ndarray = IS_SPACE) -> Words:
    """Find and hash the words of each text; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_buffer(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separator[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    begins[offsets] |= inside[1:][offsets]
    ends = ~inside[1:] & inside[:-1]
    ends[offsets] |= inside[:-1][offsets]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, start, end, range_hashes(data, start, end), np.searchsorted(start, offsets))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash ascending, disjoint byte ranges, about ``BLOCK`` bytes at a time."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK, side="right")))
        low, high = start[at], end[to - 1]
        up, down = BYTES.get(int(high - low) + 1)
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUE[data[low:high]] * up[:-1], out=total[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = mix((total[e] - total[s]) * down[s])
        at = to
    return out


def run_hashes(hashes: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive hashes; ``which`` picks one of two independent functions."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = WORDS[which].get(len(hashes))
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up, out=total[1:])
    return mix((total[length:] - total[:-length]) * down[:n])
