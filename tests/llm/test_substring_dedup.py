"""Repeated passages against a direct count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from starhouse.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def direct(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        covered = {j for i in range(len(w) - window + 1) if counts[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(covered), " ".join(x for j, x in enumerate(w) if j not in covered)))
    return out


def invented_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: rng.choice("ab") * rng.randint(1, 4) + rng.choice(["", "é", " x", "Z"])
    passage = [word() for _ in range(50)]
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randint(0, 90))) for _ in range(40)]
    for i in range(0, 40, 3):
        cut = rng.randint(0, 10)
        texts[i] += "\n" + "\t ".join(passage[cut : cut + rng.randint(5, 40)]) + " " + word()
    texts += [None, "", " \n ", "same " * 500, "x" * 3000, texts[0], texts[1], texts[1], "word\x00 \x1c odd\x85"]
    return texts


def test_matches_a_direct_count(spark):
    texts = invented_texts()
    for window in (8, 1):
        rows = [(i, t, "clash") for i, t in enumerate(texts)]
        got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window=window)
        assert got.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
        assert [tuple(r)[1:] for r in sorted(got.collect())] == direct(texts, window)


def test_null_and_repeated_ids_are_separate_documents(spark):
    rows = [(None, "a b c d", ""), (None, "x a b c", ""), (7, "q r s", ""), (7, "q r s", ""), (7, "k l m", "")]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=3)
    assert sorted((r.doc_id or 0, r.kept_text) for r in got.collect()) == [(0, "d"), (0, "x"), (7, ""), (7, ""), (7, "k l m")]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
