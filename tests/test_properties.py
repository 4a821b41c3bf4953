"""Properties: reason-set encodings agree, and results ignore partitioning and time zone."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse import storage
from starhouse.functions.reasons import concat_codes, mask_codes, mask_keys, reason_codes, reason_mask
from starhouse.model import REASON_FLAGS, REASONS
from starhouse.plans.loads import build_full_star, census_sources, full_load
from starhouse.plans.store import StarStore
from starhouse.sources.tables import read_table

flag_rows = st.lists(
    st.tuples(*[st.sampled_from([True, False, None]) for _ in REASON_FLAGS]), min_size=1, max_size=60
)


@settings(max_examples=5, deadline=None)
@given(flag_rows)
def test_reason_encodings_round_trip(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{f} boolean" for f in REASON_FLAGS))
    out = df.select(
        reason_codes().alias("codes"),
        mask_codes(reason_mask()).alias("from_mask"),
        mask_keys(reason_mask()).alias("keys"),
        concat_codes(reason_codes()).alias("text"),
    ).collect()
    for flags, got in zip(rows, out):
        expected = [code for code, on in zip(REASON_FLAGS, flags) if on] or ["Unknown"]
        keys = [k for (k, _, _), on in zip(REASONS, flags) if on] or [-1]
        assert got["codes"] == expected and got["from_mask"] == expected
        assert got["keys"] == keys and got["text"] == "|".join(expected)


def _facts(spark, small_dir):
    census = census_sources(
        read_table(spark, small_dir, "district_census"), read_table(spark, small_dir, "neighborhood_census")
    )
    store = StarStore(spark, storage.fresh_path(spark, "prop"))
    star = store.read(full_load(store, read_table(spark, small_dir, "notice_feed"), census))
    return sorted(map(tuple, star["fact_evictions"].collect()))


def test_star_ignores_partitioning_and_time_zone(spark, small_dir):
    base = _facts(spark, small_dir)
    old = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _facts(spark, small_dir) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])


def test_plans_use_no_python_functions(spark, small_dir):
    census = census_sources(
        read_table(spark, small_dir, "district_census"), read_table(spark, small_dir, "neighborhood_census")
    )
    plan = build_full_star(read_table(spark, small_dir, "notice_feed"), census).star["fact_evictions"]
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
