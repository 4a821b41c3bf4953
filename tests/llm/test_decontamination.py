"""Benchmark passages against a search for every window."""

from __future__ import annotations

import random
import re

from starhouse.llm.decontamination import contamination

DOCS, ITEMS = "doc_id long, text string, n_hit string, words string", "item_id long, text string"


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def direct(texts: list, items: list) -> dict:
    out = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(10, len(w))
            for window in {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if n else ():
                for j in range(len(own) - n + 1):
                    if tuple(own[j : j + n]) == window:
                        hit.update(range(j, j + n))
                        found.add(str(item))
        out[i] = (len(own), len(hit), sorted(found), bool(hit))
    return out


def test_matches_a_direct_search(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abÉ9") for _ in range(rng.randint(1, 3))) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 25, 12, 11, 10, 9, 6, 30, 0])] + [(100, None), (7, "again " + text(12))]
    texts = [None, "", "...", "x" * 4000, text(400)]
    for i in range(60):
        w = items[i % 8][1].split(" ")
        cut = rng.randint(0, max(0, len(w) - 10))
        part = w[cut : cut + rng.choice([9, 10, 11, 15, 40])]
        texts.append(text(rng.randint(0, 30)).upper() + "\n" + rng.choice([" ", ", ", "-"]).join(part) + " ! " + text(rng.randint(0, 12)))
    docs = spark.createDataFrame([(i, t, "", "clash") for i, t in enumerate(texts)], DOCS).repartition(4)
    got = contamination(docs, spark.createDataFrame(items, ITEMS))
    assert got.columns == ["doc_id", "n_words", "n_hit", "items", "contaminated"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == direct(texts, items)


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, passage, "", ""), (3, passage, "", ""), (3, passage, "", ""), (3, "one", "", "")], DOCS)
    items = spark.createDataFrame([(None, passage), (8, passage + " eleven")], ITEMS)
    got = sorted((r.doc_id or 0, r.n_hit, r["items"]) for r in contamination(docs, items).collect())
    assert got == [(0, 10, ["8"]), (3, 0, []), (3, 10, ["8"]), (3, 10, ["8"])]
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0] * 4
    assert contamination(docs.limit(0), items).collect() == []
