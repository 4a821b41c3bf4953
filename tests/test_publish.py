"""Publishing checks keys before committing and leaves earlier versions intact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse import storage
from starhouse.plans.store import PublishError, StarStore


def test_repeated_key_is_not_published(spark):
    store = StarStore(spark, storage.fresh_path(spark, "pub"))
    good = spark.createDataFrame([(1, "a"), (2, "b")], "location_key int, city string")
    v1 = store.publish({"dim_location": good})
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "location_key int, city string")
    with pytest.raises(PublishError):
        store.publish({"dim_location": bad})
    assert store.versions() == [v1]
    assert sorted(map(tuple, store.read()["dim_location"].collect())) == [(1, "a"), (2, "b")]


def test_unproven_fact_keys_are_checked(spark):
    store = StarStore(spark, storage.fresh_path(spark, "pub"))
    facts = spark.createDataFrame([("E1",), ("E1",)], "eviction_key string")
    with pytest.raises(PublishError):
        store.publish({"fact_evictions": facts}, proven_unique={"fact_evictions": lambda: False})
    assert store.latest() is None


def test_manifest_records_counts_and_maxima(spark):
    store = StarStore(spark, storage.fresh_path(spark, "pub"))
    dim = spark.createDataFrame([(-1, "Unknown"), (3, "c")], "location_key int, city string")
    v = store.publish({"dim_location": dim})
    m = store.manifest(v)
    assert m["counts"]["dim_location"] == 2 and m["max_keys"]["dim_location"] == 3
    report = store.publish_report(v).collect()
    assert [tuple(r) for r in report] == [("dim_location", 2, "location_key")]


def test_small_tables_are_not_computed_by_one_task(spark):
    store = StarStore(spark, storage.fresh_path(spark, "small"))
    store.publish({"dim_reason": spark.range(0, 8, 1, 4).select(F.col("id").alias("reason_key"), F.spark_partition_id().alias("task"))})
    held = store.read()["dim_reason"]
    assert held.select("task").distinct().count() == 4 and len(held.inputFiles()) == 1
