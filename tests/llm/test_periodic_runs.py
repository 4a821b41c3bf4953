"""Periodic runs against a direct search, on made-up word sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starhouse.llm import hashing, jobs
from starhouse.llm.periodic_runs import WaveletTree, collapse_runs, find_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Try every period: stretches where words that far apart are equal, unless a smaller period fits."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            run = words[start : at + period]
            smaller = any(run[p:] == run[: len(run) - p] for p in range(1, period))
            if at > start and len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words: list, runs: list) -> list:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def repetitive(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([0, 1, 5, 6, 7, 20, 60, 150]))]
    while words and rng.random() < 0.6:
        period, begin = rng.randint(1, max(1, len(words) // 3)), rng.randrange(len(words))
        for i in range(begin + period, rng.randint(begin, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_direct_search():
    rng = random.Random(4)
    for _ in range(600):
        texts = [repetitive(rng) for _ in range(rng.randint(0, 5))]
        first = np.cumsum([0, *map(len, texts)])
        hashes = hashing.mix(np.array([w for t in texts for w in t], dtype=np.uint64) + np.uint64(1))
        got = [tuple(r) for r in find_runs(hashes, first).tolist() if r[1] >= 6]
        assert got == [(first[i] + s, n, p) for i, t in enumerate(texts) for s, n, p in plain_runs(t)]


def test_wavelet_tree_finds_the_next_value():
    rng = np.random.default_rng(2)
    for n in (1, 2, 7, 64, 100):
        values = rng.permutation(n)
        low, high, least = rng.integers(0, n + 1, (3, 500))
        low, high = np.minimum(low, high), np.maximum(low, high)
        wanted = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least, strict=True)]
        assert WaveletTree(values).successor(low, high, least).tolist() == wanted


def test_collapses_texts_and_odd_rows(spark):
    rng = random.Random(5)
    sequences = [repetitive(rng) for _ in range(60)] + [[7] * 30_000, list(range(20_000)) * 2]
    texts = ["\t ".join(f"w{w}" for w in s) + "\n" for s in sequences]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, None), (None, "", ""), (0, " \n", ""), (0, "é " * 9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(5)
    got = sorted(collapse_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.n_words))
    by_id = {r.doc_id: r for r in got if r.doc_id}
    for i, words in enumerate(sequences[1:60], 1):
        runs = plain_runs(words)
        assert [tuple(r) for r in by_id[i].runs] == runs
        assert by_id[i].collapsed_text == " ".join(f"w{w}" for w in plain_collapse(words, runs))
    assert (by_id[60].n_words, by_id[60].collapsed_text) == (30_000, "w7") and by_id[61].runs == []
    assert [(r.n_words, r.runs, r.collapsed_text) for r in got if r.doc_id is None] == [(0, [], "")] * 2
    assert (9, "é") in [(r.n_words, r.collapsed_text) for r in got if r.doc_id == 0]
    assert collapse_runs(docs.limit(0)).collect() == []


def test_report_names_the_run_with_most_periods(spark):
    text = "a b c " * 5 + "x " * 12 + "y " * 12  # 15, 12 and 12 words
    report = jobs.repetition_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    one, two = sorted(report.collect())
    assert one[1:6] == (3, 15, 12, 1, 12_000)
    assert two[1:6] == (0, None, None, None, None) and two.runs_sha256 == two.collapsed_sha256


@pytest.mark.parametrize("words, runs", [("a a a a a", 0), ("a a a a a a", 1), ("a b a b a b a", 0), ("a b a b a b a b", 1)])
def test_shortest_runs(spark, words, runs):
    (row,) = collapse_runs(spark.createDataFrame([(1, words)], "doc_id long, text string")).collect()
    assert len(row.runs) == runs
