"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal) that no
neighbouring word extends.  Runs are found by internal pattern matching.  Blocks of 4, 8, 16, ...
words begin at every half block.  A block at least as long as the period of the run around it
occurs again exactly one period later, so its next occurrence within one block length is all that
has to be found: the two are the first terms of the progression of its occurrences, whose
difference is the period.  The occurrences of a block are a range of the suffix array, and a
wavelet tree over that array finds the next one in a range.

Only suffixes whose first four words occur again in the same text are sorted, so ordinary text
costs little more than hashing its words.  Each text is searched whole and on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import hashing

BLOCK = 4  # words in the shortest blocks; every period up to four words is found with these
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class WaveletTree:
    """The values 0 to n - 1 in some order, with a search for the next value in a range of places."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(len(values).bit_length())):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)])))
            values = np.concatenate([values[zero], values[~zero]])

    @staticmethod
    def _down(zeros: np.ndarray, place: np.ndarray, one: np.ndarray) -> np.ndarray:
        return np.where(one, place - zeros[place] + zeros[-1], zeros[place])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` among places ``low`` to ``high`` - 1; -1 if there is none."""
        a, b, rank = low, high, np.zeros_like(low)
        for bit, zeros in self.levels:  # how many values in the range are smaller
            one = (least >> bit) & 1 == 1
            rank += np.where(one, zeros[b] - zeros[a], 0)
            a, b = self._down(zeros, a, one), self._down(zeros, b, one)
        found = rank < high - low
        a, b, rank, value = low[found], high[found], rank[found], np.zeros(found.sum(), dtype=np.int64)
        for bit, zeros in self.levels:  # the value of that rank
            smaller = zeros[b] - zeros[a]
            one = rank >= smaller
            rank -= np.where(one, smaller, 0)
            value |= one.astype(np.int64) << bit
            a, b = self._down(zeros, a, one), self._down(zeros, b, one)
        out = np.full(len(low), -1, dtype=np.int64)
        out[found] = value
        return out


def _heads(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each place's class and the place after its last, from marks where classes begin."""
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(new)))
    head = np.repeat(begins, sizes)
    return head, head + np.repeat(sizes, sizes)


def repeated_blocks(words: np.ndarray, text: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each block that occurs again soon: its first word, the distance to that occurrence, its length.

    ``words`` are the word hashes of some texts, ``text`` and ``end`` the text of each word and
    where that text ends.  Occurrences count if they are less than or exactly one block length
    away, and more than half of one if shorter blocks can find them.
    """
    n = len(words)
    whole = np.flatnonzero(np.arange(n) + BLOCK <= end)
    if not len(whole):
        return np.zeros((0, 3), dtype=np.int64)
    grams = hashing.mix(hashing.run_hashes(words, BLOCK)[whole] ^ hashing.mix(text[whole].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    again = ~(new & np.append(new[1:], True))
    suffixes, new = whole[order[again]], new[again]
    m = len(suffixes)
    places = np.sort(suffixes)
    rank = np.arange(n) + m  # words that begin no repeated block are all different
    head, tail = _heads(new)
    rank[suffixes] = head
    asked, length = [], BLOCK
    open_ = np.arange(m)
    while len(open_):
        begin = suffixes[open_]
        ask = begin % (length // 2) == 0
        asked.append(np.stack([begin, head[open_], tail[open_], np.full(len(open_), length)], axis=1)[ask])
        after = begin + length
        inside = after < end[begin]
        second = np.where(inside, rank[np.where(inside, after, 0)], n + m + begin)
        first = head[open_]
        order = np.argsort(first * (2 * n + m) + second, kind="stable")
        suffixes[open_], first, second = begin[order], first[order], second[order]
        new = np.ones(m, dtype=bool)
        new[open_[1:]] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        head, tail = _heads(new)
        rank[suffixes] = head
        open_ = np.flatnonzero(tail - head > 1)
        length *= 2
    if not m:
        return np.zeros((0, 3), dtype=np.int64)
    begin, low, high, length = np.concatenate(asked).T
    following = WaveletTree(np.searchsorted(places, suffixes)).successor(low, high, np.searchsorted(places, begin) + 1)
    distance = np.where(following < 0, n, places[following] - begin)
    near = (distance <= length) & ((distance > length // 2) | (length == BLOCK))
    return np.stack([begin, distance, length], axis=1)[near]


def _reach(words: np.ndarray, at: np.ndarray, step: int, period: np.ndarray, bound: np.ndarray, most: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, continue the period, up to ``most`` and before ``bound``."""
    place = at[:, None] + step * np.arange(most)
    inside = place * step < bound[:, None] * step
    place = np.where(inside, place, at[:, None] - step)
    same = inside & (words[place] == words[place - step * period[:, None]])
    return np.where(same.all(axis=1), most, same.argmin(axis=1))


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of start, length and period for the runs of at least four periods, by start, then period.

    ``first`` holds the first word of each text and the end of the last; starts count from word 0
    of all texts.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found, runs = repeated_blocks(words, text, first[1:][text]), [np.zeros((0, 3), dtype=np.int64)]
    for length in np.unique(found[:, 2]):
        begin, period, _ = found[found[:, 2] == length].T
        order = np.lexsort([begin, period])
        begin, period = begin[order], period[order]
        # Stretches that overlap by a period or more continue each other.
        new = np.append(True, (period[1:] != period[:-1]) | (begin[1:] - begin[:-1] > length))
        last = np.append(new[1:], True)
        start, end, period = begin[new], (begin + period + length)[last], period[new]
        # One half block further and the next block would have been found too.
        owner = text[start]
        end = end + _reach(words, end, 1, period, first[owner + 1], int(length) // 2)
        start = start - _reach(words, start - 1, -1, period, first[owner] - 1, int(length) // 2)
        runs.append(np.stack([start, end - start, period], axis=1)[end - start >= 4 * period])
    out = np.concatenate(runs)
    return out[np.lexsort([out[:, 2], out[:, 0]])]


def _collapsed(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches, "text"):
            words = hashing.words(batch.column("text"))
            runs = find_runs(words.hash, words.first)
            start, length, period = runs[runs[:, 1] >= least].T
            edge = np.zeros(len(words.hash) + 1, dtype=np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            keep = np.cumsum(edge[:-1]) == 0
            owner = np.searchsorted(words.first, start, side="right") - 1
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            kept = []
            for i, text in enumerate(batch.column("text")):
                found = text.as_buffer().to_pybytes().split() if text.is_valid else []
                if bounds[i] < bounds[i + 1]:
                    found = compress(found, keep[words.first[i] : words.first[i + 1]])
                kept.append(b" ".join(found))
            fields = [start - words.first[owner], length, period]
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(RUNS.value_type))),
                    "collapsed_text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return run


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6) -> DataFrame:
    """Find the runs of each text that repeat at least four times, and keep the first period of each.

    Words are separated by spaces, tabs and line breaks and stay unchanged.  Returns ``id_col``,
    ``n_words``, ``runs`` (start as word number, length and period of every run of at least
    ``least_words`` words, by start, then period) and ``collapsed_text``: the words that no run
    covers after its first period, joined by one space.  One row per input row.  A null or empty
    text has no words, no runs and an empty ``collapsed_text``.  Rows that repeat an id are separate
    texts.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_collapsed(least_words), schema).withColumnRenamed("id", id_col)
