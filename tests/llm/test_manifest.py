"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from starhouse.llm import jobs
from starhouse.llm.manifest import folded_root, merkle_manifest, siblings

COLUMNS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for every node the hashes beside its path."""
    beside, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    beside[i] += "".join(nodes[j] for j in run if j != k)
        nodes, under = [digest("".join(nodes[k] for k in run)) for run in runs], [[i for k in run for i in under[k]] for run in runs]
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [(m := sorted((r for r in rows if r[1] == g), key=lambda r: (r[0], leaf(r))), tree([leaf(r) for r in m])) for g in groups]
    root, above = tree([t[0] for _, t in trees])
    return [(r[0], leaf(r), sub, root, b + a) for (members, (sub, beside)), a in zip(trees, above, strict=True) for r, b in zip(members, beside, strict=True)]


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", i) for i, r in enumerate(rows)], "doc_id long, source string, text string, path string, leaf int").repartition(4)
    made = merkle_manifest(docs, COLUMNS)
    got = made.select("doc_id", "leaf", "subroot", "root", siblings(F.col("path")).alias("beside"), folded_root(F.col("leaf"), F.col("path")).alias("again"))
    found = got.collect()
    assert all(r.again == r.root for r in found)
    assert sorted(tuple(r)[:5] for r in found) == sorted(plain_manifest(rows))


def test_manifest_equals_a_plain_tree(spark):
    sources = ["hot"] * 40 + ["é", "z", "Z", "", None, None, "null"] + [f"host{i}" for i in range(8)]
    check(spark, [(i * 7 % 55, s, [None, "", "a\nb", "ü" * 3000][i % 4]) for i, s in enumerate(sources)])


def test_small_tables_and_repeated_rows(spark):
    check(spark, [(1, None, None)])
    check(spark, [(1, "a", "x")] * 4 + [(1, "a", "y"), (2, "b", "x")])
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle_manifest(empty, COLUMNS).collect() == []


def test_changed_rows_miss_the_root(spark):
    rows = [(i, "ab"[i % 2], "en", 3, "x\ny", "xy" if i == 3 else "x\ny") for i in range(9)] + [(9, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    assert {r.doc_id: r.verified for r in jobs.manifest_check(docs, "received").collect()} == {i: i != 3 for i in range(10)}
