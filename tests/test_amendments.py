"""Longer calendars, repaired areas and missed days on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from builders import d, districts, neighborhoods
from starhouse import storage
from starhouse.operators.nearby import candidates, nearest, reaches
from starhouse.plans.amendments import extend_calendar, repair_unknown_areas
from starhouse.plans.loads import census_sources
from starhouse.plans.store import StarStore
from starhouse.sources.backfill import plan_backfill


@pytest.fixture(scope="module")
def census(spark):
    areas = [("1", {}), ("10", {}), ("Pier", {})]
    return census_sources(districts(spark, areas), neighborhoods(spark, [("Mill Hill", "Mill Hl"), ("Bay View", None), ("BAY  view", "Bay")]))


def store(spark, name):
    return StarStore(spark, storage.fresh_path(spark, name))


def test_nearest_points_equal_a_full_comparison(spark):
    rng = random.Random(4)
    spots = [(89.999, 0.0), (0.0, 179.9995), (37.0, -122.0)]  # at a pole, on the date line, elsewhere
    point = lambda: [c + rng.uniform(-0.003, 0.003) for c in rng.choice(spots)]
    rows = [(i % 2, f"{i:03}", *point()) for i in range(300)]
    rows += [(0, "wrapped", 0.0, -179.9995), (1, "no place", None, 1.0)]
    table = spark.createDataFrame(rows, "kind int, name string, latitude double, longitude double")
    asked, known = table.where("name < '100'"), table.where("name >= '100'")
    got = {(r.kind, r.latitude, r.longitude): r.value for r in nearest(asked, known.withColumn("value", F.col("name")), "kind", "name", "value", 200).collect()}

    def metres(a, b):
        la, oa, lb, ob = map(math.radians, (*a, *b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return math.floor(2 * 6_371_000 * math.asin(math.sqrt(h)) + 0.5)

    wanted = {}
    for kind, name, *place in rows[:100]:
        near = [(metres(place, r[2:]), r[1]) for r in rows[100:] if r[0] == kind and r[2] is not None]
        if min(near)[0] <= 200:
            wanted[kind, *place] = min(near)[1]
    assert got == wanted and len(wanted) > 20


def test_dense_points_meet_few_others(spark):
    """The work for a point does not grow with the number of points around it."""
    grid = spark.range(40_000).select(F.lit(1).alias("kind"), (37 + F.col("id") % 200 * 1e-5).alias("latitude"), (F.floor(F.col("id") / 200) * 1e-5).alias("longitude"))
    held = grid.withColumn("best", F.struct(F.lit("x").alias("name")))
    asked = grid.where("rand(1) < 0.01").localCheckpoint()
    first = reaches(held, "kind", 200)
    assert first[0] < first[-1] == 200
    assert candidates(asked, held, "kind", first[0]).count() <= 200 * asked.count()


def test_missed_days_between_successful_runs(spark):
    look_back = "$query=SELECT:*,* where :created_at>'{0}'  or\n :updated_at > '{0}' ORDER BY :id LIMIT 10 OFFSET 0"
    runs = [  # made-up runs: day, query, status of the first page, whether an empty page ends it
        ("2024-01-01", look_back.format("2023-12-20"), 200, True),
        ("2024-01-10", look_back.format("2024-01-05"), 200, True),
        ("2024-01-12", look_back.format("2024-01-01"), 500, True),
        ("2024-01-14", look_back.format("2024-01-01"), 200, False),
        ("2024-01-16", "$query=SELECT:*,* WHERE zip IS NULL ORDER BY :id LIMIT 10 OFFSET 0", 200, True),
        ("2024-01-20", look_back.format("2024-01-18"), 200, True),
        ("2024-01-21", look_back.format("2024-01-20"), 500, True),
    ]
    pages = []
    for n, (day, query, status, ends) in enumerate(runs):
        pages.append((f"r{n}", query, 0, d(day), status, "[{}]"))
        pages += [(f"r{n}", query, 10, d(day), 200, "[ ]")] * ends
    schema = "run_id string, soql string, page_offset bigint, requested_at timestamp_ntz, status_code int, body string"
    table = spark.createDataFrame(pages, schema)
    got = [(str(r.first_day), str(r.last_day), r.days) for r in plan_backfill(table).orderBy("first_day").collect()]
    assert got == [("2024-01-01", "2024-01-04", 4), ("2024-01-10", "2024-01-17", 8), ("2024-01-20", "2024-01-20", 1)]
    assert "'2024-01-18'" in plan_backfill(table).where("days = 8").first().soql
    whole = spark.createDataFrame([*pages, ("all", "$query=SELECT:*,* ORDER BY :id", 0, d("2024-01-21"), 200, "[]")], schema)
    assert plan_backfill(whole).collect() == [] == plan_backfill(table.limit(0)).collect()
