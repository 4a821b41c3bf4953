"""Buildings, period profiles, hot lookups and level changes against direct computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.functions.segments import level_changes
from starhouse.operators.components import components
from starhouse.operators.hot_keys import heavy_members, lookup
from starhouse.operators.reasons import superset_counts
from starhouse.operators.similar_names import nearest_names
from starhouse.plans import buildings, summaries


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def groups_of(nodes, linked) -> dict:
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components(spark):
    rng = random.Random(3)
    links = [(f"n{rng.randrange(60):02d}", f"n{rng.randrange(60):02d}") for _ in range(45)] + [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(40)]
    wanted = groups_of({n for link in links for n in link}, links)
    assert dict(map(tuple, components(spark.createDataFrame(links, "a string, b string")).collect())) == wanted


def test_address_variants_of_one_building(spark):
    rng = random.Random(6)
    streets = ["VALENCIA", "VALENCI", "VALENSIA", "VALENSYA", "MISSION", "MISSON", "MISION", "ÉLANDER", "ELANDER", "PINE", "PIKE", "HARRISON"]
    rows = [f"{rng.choice([1, 11, 12])} {rng.choice(streets)} {rng.choice(['ST', 'Street', 'AVE', 'St, Unit 4'])}" for _ in range(300)]
    rows += ["100 Block Of 24TH0000 St", "100 Block Of 24TH0001 St", None, " ", ", x", "12  mission st"]
    got = buildings.building_variants(spark.createDataFrame([(a,) for a in rows], "address string")).collect()

    def form(address):
        words = " ".join((address or "").upper().split()).split(",")[0].split()
        return " ".join([*words[:-1], {"ST": "STREET", "AVE": "AVENUE"}.get(words[-1], words[-1])]) if words else None

    def alike(a, b):
        differ = [(i, x, y) for i, (x, y) in enumerate(zip(a.split(), b.split())) if x != y]
        if len(a.split()) != len(b.split()) or len(differ) != 1:
            return False
        i, x, y = differ[0]
        return i > 0 and min(len(x), len(y)) >= 6 and not any(c.isdigit() for c in x + y) and edits(x, y) == 1

    forms = {form(a) for a in rows} - {None}
    label = groups_of(forms, [p for p in combinations(sorted(forms), 2) if alike(*p)])
    count = {f: sum(form(a) == f for a in rows) for f in forms}
    best = {g: min((f for f in forms if label[f] == g), key=lambda f: (-count[f], f)) for g in label.values()}
    total = {g: sum(count[f] for f in forms if label[f] == g) for g in label.values()}
    wanted = {a: (rows.count(a), best[label[form(a)]], total[label[form(a)]]) for a in rows if form(a)}
    assert len(set(label.values())) < len(forms) and {r[0]: tuple(r)[1:] for r in got} == wanted


def test_nearest_names_miss_no_pair(spark):
    rng = random.Random(8)
    known = ["".join(rng.choice("abé ") for _ in range(rng.randint(1, 12))) for _ in range(40)]
    names = sorted({"".join(rng.choice("abé ") for _ in range(rng.randint(1, 12))) for _ in range(150)})
    frame = spark.createDataFrame([(k, i) for i, k in enumerate(known)], "known_name string, member int")
    got = {tuple(r) for r in nearest_names(spark.createDataFrame([(n,) for n in names], "name string"), frame).collect()}
    wanted = set()
    for name in names:
        far = [edits(name, k) for k in known]
        wanted |= {(name, i, d) for i, d in enumerate(far) if d == min(far) and 3 * d <= len(name)}
    assert got == wanted and len(got) > 20


def test_period_profile_within_its_bounds(spark):
    rng = random.Random(1)
    start = dt.datetime(2020, 1, 5)
    rows = []
    for _ in range(20_000):
        filed = start + dt.timedelta(days=rng.randrange(700))
        rows.append((f"{rng.randrange(6_000)} Test St" if rng.random() < 0.9 else None, filed, filed + dt.timedelta(days=int(rng.gammavariate(2, 20)) - 5)))
    rows += [("x", None, start), ("alone", dt.datetime(1990, 3, 1), dt.datetime(1990, 3, 4)), ("", dt.datetime(1990, 4, 1), dt.datetime(1990, 4, 9))]
    current = spark.createDataFrame(rows, "address string, file_date timestamp_ntz, created_at timestamp_ntz")
    got = {r.period: r for r in summaries.period_profile(current).collect()}
    assert set(got) == {"1990", "2020", "2021", "all"} and tuple(got["1990"])[1:] == (2, 2, 3, 8)
    for period, found in got.items():
        mine = [r for r in rows if r[1] and period in ("all", str(r[1].year))]
        lags = sorted((c - f).days for _, f, c in mine)
        exact = len({a for a, _, _ in mine if a is not None})
        assert found.notices == len(mine) and abs(found.addresses - exact) <= 0.05 * exact
        for value, share in ((found.lag_p50, 0.5), (found.lag_p95, 0.95)):
            ranks = [i for i, lag in enumerate(lags, 1) if lag == value]
            wanted = math.ceil(share * len(lags))
            assert min(abs(r - wanted) for r in ranks) <= 0.02 * len(lags)
    spring = summaries.period_profile(current, {"spring": ("2020-03", "2020-05"), "none": ("1980-01", "1980-02")}).collect()
    assert [(r.period, r.notices) for r in spring] == [("spring", sum(1 for r in rows if r[1] and r[1].year == 2020 and r[1].month in (3, 4, 5)))]


def plain_changes(series, least=6):
    """Every way to cut a short series, the best by the same rule."""
    n = len(series)
    price = 3 * math.log(n) * max(1.0, float(np.mean(np.diff(series) ** 2)) / 2)

    def ways(begin):
        yield ()
        for cut in range(begin + least, n - least + 1):
            for rest in ways(cut):
                yield (cut, *rest)

    def cost(way):
        parts = np.split(np.array(series, dtype=float), way)
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(way), 6)

    return list(min(ways(0), key=lambda w: (cost(w), len(w), w)))


def test_level_changes_are_the_cheapest_cuts():
    rng = np.random.default_rng(5)
    found = 0
    for _ in range(60):
        n = int(rng.integers(6, 27))
        series = rng.poisson(3, n) + np.repeat(rng.integers(0, 12, 4), 7)[:n]
        assert level_changes(series) == plain_changes(series)
        found += len(level_changes(series))
    assert found > 10
    assert level_changes(np.full(300, 7)) == [] and level_changes(np.repeat([0, 40, 5], 60)) == [60, 120]


def test_a_hot_key_is_spread_over_tasks(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key = F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 997)
        rows = spark.range(40_000).select("id", key.alias("k"))
        members = spark.range(900).select(F.col("id").alias("k"), (F.col("id") * 10).alias("value"))
        heavy = heavy_members(rows, members, ["k"])
        assert [r.k for r in heavy.collect()] == [0]
        found = lookup(rows, members, ["k"], "value", F.col("id"), heavy)
        plain = lookup(rows, members, ["k"], "value", F.col("id"))
        assert found.exceptAll(plain.select(found.columns)).count() == 0 and found.count() == 40_000
        tasks = sorted(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect())
        assert tasks[-1] <= 2 * tasks[len(tasks) // 2]
        assert heavy_members(rows.limit(0), members, ["k"]) is None
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("masks", [[0b101, 0b101, 0b1, 0], [(1 << 19) - 1, 0b11, 1 << 18]])
def test_superset_counts(spark, masks):
    counts = superset_counts(spark.createDataFrame([(m, 1) for m in masks], "reason_mask int, notices long"))
    got = {r.reason_mask: r.notices for r in counts.where(F.rand(1) < (1 if max(masks) < 1000 else 0.01)).collect()}
    assert got and all(n == sum(m & part == part for m in masks) for part, n in got.items())


def test_bitmaps_answer_any_months_and_districts(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 3), rng.choice([20200115, 20200203, 20210301, 20211231, -1]), f" {rng.randrange(90)} test  st" if rng.random() < 0.9 else None) for _ in range(800)]
    bitmaps = summaries.address_bitmaps(spark.createDataFrame(rows, "district_key int, file_date_key int, street_address string"))
    got = summaries.addresses_in(bitmaps.where("district_key < 3 and month between 2020 * 12 and 2021 * 12 + 2").withColumn("g", F.lit(0)), "g").first()
    mine = [a for d, day, a in rows if d < 3 and 20200101 <= day < 20210401]
    assert (got.notices, got.addresses) == (len(mine), len({a for a in mine if a}))
