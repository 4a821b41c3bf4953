"""Near-duplicate groups against a comparison of all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re

from starhouse.llm.components import connected_components
from starhouse.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def lowest_reachable(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a] = root[b]
                    changed = True
    return root


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(3))
    texts: list[str | None] = [None, "", " \t", "one", "One", "one two", "TWO one", "é É"]
    for copies in (1, 1, 2, 3, 40):
        base = [word() for _ in range(rng.randint(40, 120))]
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(edited))
    texts += texts[-3:] + ["same " * 300]
    got = near_duplicates(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(4), shingle=4)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    sets = [shingles(t, 4) for t in texts]
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    root = lowest_reachable(list(range(len(texts))), linked)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in root
    }


def test_odd_rows(spark):
    text = "a b c d e f g"
    rows = [(None, text, ""), (5, text, ""), (5, text, ""), (9, text, ""), (None, None, "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got if r.n_shingles) == [
        (0, 3, 5, False), (5, 3, 5, True), (5, 3, 5, True), (9, 3, 5, False)
    ]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 130)]
    star = [(-5, i) for i in range(60)]
    links = path + star + [(500, 500), (None, 3), (70, 71), (71, 70)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 131)} | {i: -5 for i in [-5, *range(60)]} | {500: 500, 70: 70, 71: 70}
