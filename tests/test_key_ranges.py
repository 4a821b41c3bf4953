"""Fact tables stored by key range: loads touch few ranges and lose nothing."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.sql import functions as F

from starhouse import storage
from starhouse.plans.loads import full_load, incremental_load
from starhouse.plans.ranges import range_of
from starhouse.plans.store import StarStore
from tests.builders import districts, neighborhoods


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 8, 40])
def test_range_of_is_a_binary_search(spark, size):
    rng = random.Random(size)
    bounds = sorted({f"E{rng.randrange(100):02d}" for _ in range(size)})
    keys = [f"E{i:02d}" for i in range(100)] + ["", "F"]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select("k", range_of(F.col("k"), bounds)).collect()
    assert dict(map(tuple, got)) == {k: bisect.bisect_right(bounds, k) for k in keys}


def load(spark, census, range_rows, batches):
    store = StarStore(spark, storage.fresh_path(spark, "ranges"), range_rows)
    full_load(store, batches[0], census)
    for batch in batches[1:]:
        incremental_load(store, batch, census)
    return store


def facts(store, version=None):
    return sorted(map(tuple, store.read(version)["fact_evictions"].collect()))
