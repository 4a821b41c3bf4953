"""Approximate queries stay within their stated error of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starhouse.operators.current import keep_latest
from starhouse.plans import history
from starhouse.sources.tables import read_table


def test_distinct_addresses_within_five_percent(spark, small_dir):
    feed = read_table(spark, small_dir, "notice_feed")
    est = {r["neighborhood"]: r["distinct_addresses"] for r in history.approx_distinct_addresses(feed).collect()}
    exact = feed.groupBy("neighborhood").agg(F.count_distinct("address").alias("n")).collect()
    for r in exact:
        assert abs(est[r["neighborhood"]] - r["n"]) <= 0.05 * r["n"]


def test_lag_quantiles_rank_error(spark, small_dir):
    current = keep_latest(read_table(spark, small_dir, "notice_feed"))
    got = history.approx_filing_lag_quantiles(current).collect()
    lags = (
        current.where("file_date is not null")
        .select("supervisor_district", F.datediff(F.to_date("created_at"), F.to_date("file_date")).alias("lag"))
        .toPandas()
    )
    for row in got:
        values = sorted(lags[lags.supervisor_district.isnull()].lag if row["supervisor_district"] is None
                        else lags[lags.supervisor_district == row["supervisor_district"]].lag)
        n = len(values)
        assert row["notices"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_neighborhoods_are_the_heavy_ones(spark, small_dir):
    feed = read_table(spark, small_dir, "notice_feed")
    total = feed.count()
    got = {r[0]: r[1] for r in history.approx_top_neighborhoods(feed).collect()}
    exact = {r[0]: r[1] for r in feed.where("neighborhood is not null").groupBy("neighborhood").count().collect()}
    for name, n in exact.items():
        if n > 0.05 * total:
            assert name in got
    for name, n in got.items():
        assert exact[name] > 0.04 * total and abs(n - exact[name]) <= 0.01 * total
