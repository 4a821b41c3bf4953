"""Recurring line templates on small documents whose lines are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from starhouse.llm.line_dedup import drop_recurring_lines, generalise

SCHEMA = "doc_id long, text string, dropped string"


def test_tokens_that_differ_become_variable():
    rows = np.array([[1, 2, 3, 4, 5], [1, 2, 3, 4, 9], [7, 7, 7, 7, 7], [1, 2, 3, 4, 8]], dtype=np.uint8)
    owner, made = generalise(rows)
    assert owner.tolist() == [0, 0, 1, 0] and made.tolist() == [[1, 2, 3, 4, 0], [7, 7, 7, 7, 7]]


def test_drops_boilerplate_and_keeps_the_rest(spark):
    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(8))
    users = ["kim", "ali", "eva", "jon", "mia", "leo", "ida", "max"]
    texts, wanted = [], []
    for i in range(24):
        own = [line() for _ in range(4)]
        texts.append("\n".join([own[0], f"Page {i} of 30", own[1], "", "All rights reserved here", own[2], f"signed in as the user {users[i % 8]}", own[3] + " "]))
        wanted.append("\n".join([own[0], own[1], "", own[2], own[3] + " "]))
    copied = "\n".join(line() for _ in range(5))  # whole copies are no boilerplate
    odd = [copied] * 20 + [None, "", "\n\n", "same\n" * 5000, "x" * 50_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts + odd)]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert [got[i].text for i in range(len(rows))] == wanted + odd
    assert (got[0].n_lines, got[0].n_dropped) == (8, 3) and (got[44].n_lines, got[44].n_dropped) == (0, 0)


def test_repeated_ids_and_empty_table(spark):
    rows = [(1 if i % 2 else None, f"head {chr(97 + i)}x\nfooter of the site\ntail {chr(97 + i)}y", "") for i in range(12)]
    got = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 12 and not any("footer" in r.text for r in got)
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_drops_whole_blocks_and_counts_copies_once(spark):
    rng = random.Random(9)
    line = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(8))
    licence = [line() for _ in range(5)]
    own = [[line(), line()] for _ in range(12)]
    licensed = ["\n".join([a, *licence, b] if i % 2 else [a, b, *licence]) for i, (a, b) in enumerate(own)]
    shared = [[line(), line()] for _ in range(10)]
    texts = licensed + ["\n".join([a, "terms of use apply", b]) for a, b in shared] + ["\n".join([*shared[0], "terms of use apply", *own[0]])] * 60
    wanted = ["\n".join(o) for o in own + shared] + ["\n".join([*shared[0], *own[0]])] * 60
    rows = [(i, t, "") for i, t in enumerate(texts)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert [got[i] for i in range(len(rows))] == wanted


def test_repeated_rows_change_nothing(spark):
    rng = random.Random(10)
    line = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(8))
    licence = [line() for _ in range(7)]
    own = [[line(), line()] for _ in range(12)]
    rows = [(i, "\n".join([a, *licence, b]), "") for i, (a, b) in enumerate(own)]
    got = drop_recurring_lines(spark.createDataFrame(rows * 2, SCHEMA).repartition(5)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted((i, "\n".join(o)) for i, o in enumerate(own) for _ in range(2))
