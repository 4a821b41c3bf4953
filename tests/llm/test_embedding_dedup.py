"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from starhouse.llm import embedding_dedup
from starhouse.llm.embedding_dedup import near_duplicate_vectors, nearest_points, shortest_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def test_decoding_finds_the_nearest_lattice_point():
    rng = np.random.default_rng(0)
    x = rng.uniform(-3, 3, (200, 8))
    near = nearest_points(x)
    around = near[:, None] + shortest_vectors()
    assert len(shortest_vectors()) == 240
    assert (((x - near) ** 2).sum(axis=1) <= ((x[:, None] - around) ** 2).sum(axis=2).min(axis=1) + 1e-9).all()


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    x = np.concatenate([centres[rng.integers(0, 30, 150)] + rng.normal(size=(150, 24)) * 0.12, centres[:1] + rng.normal(size=(60, 24)) * 0.1])
    x = np.concatenate([x, x[:5], x[:5], 3 * x[5:8]]).astype(np.float32)
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    for _ in x:
        root = np.where(linked, root[None], len(x)).min(axis=1)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == [(i, linked[i].sum() - 1, root[i], root[i] == i) for i in range(len(x))]


def test_odd_vectors(spark):
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [1.0] * 8, [1.0] * 9, [2.0, 2.0]]
    rows = [(i, v, "") for i, v in enumerate(odd + odd)] + [(None, [1.0] * 8, ""), (6, [1.0] * 8, "")]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    alone = {i: (0, i) for i in range(18) if i % 9 < 6}
    assert got == alone | {6: (3, 6), 15: (3, 6), None: (3, 6), 7: (1, 7), 16: (1, 7), 8: (1, 8), 17: (1, 8)}
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tables_share_no_cells():
    x = np.random.default_rng(1).normal(size=(3000, 64))
    cells = embedding_dedup.lattice_cells(x / np.linalg.norm(x, axis=1, keepdims=True))
    assert sum(len(np.unique(cells[:, t])) for t in range(cells.shape[1])) == len(np.unique(cells))
