"""Removal of passages that occur more than once in a corpus.

A window is a run of consecutive words of one document.  Every word covered by a
window whose word sequence also starts anywhere else is removed.  The work is done
in three passes over the texts:

1. Each partition counts its windows in a count-min sketch, and the sketches are
   merged cell by cell.  A window is counted under its anchor, the smallest hash of
   its half-length word runs: equal windows share the anchor at the same offset, so
   an anchor's count is never below a window's count, and only about a tenth of all
   positions are anchors.
2. Windows whose estimate is two or more are grouped exactly by a 96-bit
   fingerprint.  A slice of texts sends one or two rows for a window however often it
   holds it, so a passage shared by a third of all documents makes no hot group.
3. The positions found go back to their documents, which drop the covered words.

The sketch has two rows of at most 2**30 bits.  Beyond about 10**10 words it lets more
unique windows through to the exact grouping; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm import hashing

SLICE = 4 << 20  # bytes of text whose windows are compared before anything is shuffled
BLOCK_BITS = 20  # cells of a sketch that are merged at a time
MOST_BITS = 30
SEEDS = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)


def _slide(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        x = op(x[:-size], x[size:])
        size *= 2
    return op(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def _anchors(words: hashing.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and anchor of every window, and the anchors of all distinct places."""
    if len(words.hash) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    part = max(1, window // 2)
    width = window - part + 1
    runs = hashing.run_hashes(words.hash, part)
    text = words.text_of_word()
    whole = text[: len(text) - window + 1] == text[window - 1 :]
    least = _slide(np.minimum, runs, width)
    reach = np.zeros(len(least) + 2 * (width - 1), dtype=np.uint64)
    reach[width - 1 : width - 1 + len(least)] = np.where(whole, least, np.uint64(0))
    places = runs[_slide(np.maximum, reach, width) == runs]
    starts = np.flatnonzero(whole)
    return starts, least[starts], places


def _cells(anchors: np.ndarray, bits: int, row: int) -> np.ndarray:
    return (hashing.mix(anchors + np.uint64(SEEDS[row])) >> np.uint64(64 - bits)).astype(np.int64)


def _partition_sketch(window: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_anchors(hashing.words(b.column("text")), window)[2] for b in hashing.text_slices(batches, "text", SLICE)]
        anchors = np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
        for row in range(len(SEEDS)):
            cells, counts = np.unique(_cells(anchors, bits, row), return_counts=True)
            cells = np.repeat(cells, np.minimum(counts, 2))
            blocks, first = np.unique(cells >> BLOCK_BITS, return_index=True)
            parts = np.split((cells & ((1 << BLOCK_BITS) - 1)).astype(np.uint32), first[1:])
            yield pa.record_batch(
                {
                    "row": pa.array(np.full(len(blocks), row), pa.int32()),
                    "block": pa.array(blocks, pa.int32()),
                    "cells": pa.array([p.tobytes() for p in parts[: len(blocks)]], pa.binary()),
                }
            )

    return run


def _merged_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up sorted sketch blocks and keep one bit per cell: counted twice or more."""
    key, total = None, np.zeros(0, dtype=np.uint8)

    def bits() -> pa.RecordBatch:
        packed = np.packbits(total > 1, bitorder="little").tobytes()
        return pa.record_batch(
            {"row": pa.array([key[0]], pa.int32()), "block": pa.array([key[1]], pa.int32()), "bits": pa.array([packed], pa.binary())}
        )

    for batch in batches:
        for row, block, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (row, block):
                if key is not None:
                    yield bits()
                key, total = (row, block), np.zeros(1 << BLOCK_BITS, dtype=np.uint8)
            total = np.minimum(total + np.bincount(np.frombuffer(cells, dtype=np.uint32), minlength=len(total)), 2).astype(np.uint8)
    if key is not None:
        yield bits()


def repeat_sketch(texts: DataFrame, window: int) -> tuple[int, list[np.ndarray]]:
    """Which cells of the merged sketch count two or more anchors: the width in bits, and a bitmap per row."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(BLOCK_BITS, (size // 8).bit_length()))
    merged = (
        texts.select("text")
        .mapInArrow(_partition_sketch(window, bits), "row int, block int, cells binary")
        .repartition("row", "block")
        .sortWithinPartitions("row", "block")
        .mapInArrow(_merged_blocks, "row int, block int, bits binary")
    )
    maps = [np.zeros(1 << (bits - 3), dtype=np.uint8) for _ in SEEDS]
    step = 1 << (BLOCK_BITS - 3)
    for r in merged.collect():
        maps[r["row"]][r["block"] * step : (r["block"] + 1) * step] = np.frombuffer(r["bits"], dtype=np.uint8)
    return bits, maps


def _candidates(window: int, bits: int, sketch) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fingerprint and place of each window estimated repeated; at most two rows for one that a slice repeats.

    The other places of such a window need no comparison: they come as fingerprint pairs of
    their own, one pair for each run of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = sketch.value
        for batch in hashing.text_slices(batches, "text", SLICE):
            words = hashing.words(batch.column("text"))
            starts, anchors, _ = _anchors(words, window)
            for row, counted in enumerate(maps):
                cells = _cells(anchors, bits, row)
                hit = (counted[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
                starts, anchors = starts[hit], anchors[hit]
            if not len(starts):
                continue
            first = hashing.run_hashes(words.hash, window)[starts]
            second = hashing.run_hashes(words.hash, window, 1)[starts] >> np.uint64(32)
            text = np.searchsorted(words.first, starts, side="right") - 1
            doc = batch.column("doc").to_numpy()[text]
            place = starts - words.first[text]
            order = np.lexsort((second, first))
            same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
            repeated = np.zeros(len(order), dtype=bool)
            repeated[order[1:]] = same
            repeated[order[:-1]] |= same
            sent = np.ones(len(order), dtype=bool)
            sent[order[1:]] = ~same  # one place of each distinct window
            twice = sent & repeated
            known = np.flatnonzero(repeated)
            begins = np.ones(len(known), dtype=bool)
            begins[1:] = (np.diff(known) > 1) | (np.diff(starts[known]) > 1) | (np.diff(text[known]) > 0)
            lengths = np.diff(np.append(np.flatnonzero(begins), len(known)))
            at = known[begins]
            own = hashing.mix(doc[at].astype(np.uint64) + place[at].astype(np.uint64))
            columns = (
                np.concatenate([first[sent], first[twice], own, own]),
                np.concatenate([second[sent], second[twice], np.zeros(2 * len(at), dtype=np.uint64)]),
                np.concatenate([doc[sent], doc[twice], doc[at], doc[at]]),
                np.concatenate([place[sent], place[twice], place[at], place[at]]),
                np.concatenate([np.ones(int(sent.sum() + twice.sum()), dtype=np.int64), lengths, lengths]),
            )
            yield pa.record_batch(
                {
                    "first": pa.array(columns[0].view(np.int64)),
                    "second": pa.array((columns[1] << np.uint64(32) | columns[3].astype(np.uint64)).view(np.int64)),
                    "doc": pa.array(columns[2]),
                    "length": pa.array(columns[4].astype(np.int32)),
                }
            )

    return run


def _without_covered(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches, "text", SLICE):
            n_words, n_removed, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
                found = text.as_buffer().to_pybytes().split() if text.is_valid else []
                n_words.append(len(found))
                if runs.is_valid and len(runs):
                    packed = runs.values.to_numpy()
                    start = packed >> 32
                    edge = np.zeros(len(found) + 1, dtype=np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + (packed & 0xFFFFFFFF) + window - 1, -1)
                    found = list(compress(found, np.cumsum(edge[:-1]) == 0))
                n_removed.append(n_words[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Texts without the words that repeated windows of ``window`` words cover.

    Words are separated by spaces, tabs and line breaks and stay unchanged.  Windows are judged
    on the input, not on what is left.  Returns ``id_col``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by one space), one row per input row.  A null or empty
    text has no words and an empty ``kept_text``; a text shorter than a window keeps all its
    words.  Rows that repeat an id are separate documents.  Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = source.select("text", F.xxhash64("id", "text").alias("doc"))
    bits, maps = repeat_sketch(texts, window)
    sketch = spark.sparkContext.broadcast(maps)
    same = Window.partitionBy("first", F.shiftright("second", 32))
    runs = (
        texts.mapInArrow(_candidates(window, bits, sketch), "first long, second long, doc long, length int")
        .withColumn("times", F.count("*").over(same))
        .filter("times > 1")
        .groupBy("doc")
        .agg(F.collect_set(F.shiftleft(F.col("second").bitwiseAND(0xFFFFFFFF), 32).bitwiseOR(F.col("length").cast("long"))).alias("runs"))
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        source.withColumn("doc", F.xxhash64("id", "text"))
        .join(runs, "doc", "left")
        .select("id", "text", "runs")
        .mapInArrow(_without_covered(window), f"id {kind}, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_col)
    )
