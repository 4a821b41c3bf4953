"""The reloaded raw notice table and the merged reason bridge."""

from __future__ import annotations

from starhouse.operators.merge import insert_missing
from starhouse.operators.reasons import reason_mask
from starhouse.plans import jobs


def test_bridge_gains_the_batch_sets_and_keeps_its_pairs(spark, small_dir):
    before = {tuple(r) for r in jobs.base_star(spark, small_dir).read()["br_reason_group"].collect()}
    merged = [tuple(r) for r in jobs.merge_bridge(spark, small_dir).collect()]
    assert len(merged) == len(set(merged)) and before < set(merged)
    sets: dict = {}
    for group, reason in merged:
        sets[group] = sets.get(group, 0) | (1 << (reason - 1) if reason > 0 else 0)
    assert len(set(sets.values())) == len(sets)  # no set has two groups
    assert {r[0] for r in jobs.current(spark, small_dir).select(reason_mask()).distinct().collect()} <= set(sets.values())


def test_existing_rows_win_over_inserted_ones(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "other"), (3, "c"), (3, "c")], "k int, v string")
    assert sorted(map(tuple, insert_missing(target, source, ["k"]).collect())) == [(1, "a"), (2, "b"), (3, "c")]
