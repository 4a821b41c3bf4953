"""Surrogate numbering: the partition-wise path agrees with one global ordering."""

from __future__ import annotations

import random

from starhouse.operators.keys import number_members


def test_distributed_numbering_matches_global_order(spark):
    rnd = random.Random(7)
    # Made-up member names, including case and blank variants.
    names = sorted({f"{rnd.choice(['a', 'B', ' c', 'Ä'])}{rnd.randrange(10_000)}" for _ in range(3000)})
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = number_members(df, ["name"], "k", start=41, bounded=False).collect()
    assert sorted((r["name"], r["k"]) for r in got) == [(n, 42 + i) for i, n in enumerate(sorted(names))]
    window = number_members(df, ["name"], "k", start=41, bounded=True).collect()
    assert sorted(map(tuple, window)) == sorted(map(tuple, got))
