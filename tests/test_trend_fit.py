"""The closed-form trend fit agrees with a direct least-squares fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starhouse.functions.dates import key_to_date
from starhouse.plans import analytics, jobs


def test_district_fit_matches_numpy(spark, small_dir):
    star = jobs.published_star(spark, small_dir)
    fits = {r["district"]: r for r in analytics.district_trend_fit(star).collect()}
    facts = star["fact_evictions"].where("file_date_key <> -1")
    names = star["dim_district"].select("district_key", "district")
    months = (
        facts.join(names, "district_key", "left")
        .select(
            F.coalesce("district", F.lit("Unknown")).alias("district"),
            (F.year(key_to_date(F.col("file_date_key"))) * 12 + F.month(key_to_date(F.col("file_date_key"))) - 1).alias("m"),
        )
        .groupBy("district", "m")
        .count()
        .toPandas()
    )
    last = int(months.m.max())
    window = months[months.m > last - 24]
    assert set(fits) == set(window.district)
    for district, rows in window.groupby("district"):
        y = np.zeros(24)
        for m, c in zip(rows.m, rows["count"]):
            y[int(m) - (last - 23)] = c
        slope, intercept = np.polyfit(np.arange(24), y, 1)
        got = fits[district]
        assert got["total"] == int(y.sum())
        assert abs(got["slope"] - slope) < 1e-9 and abs(got["intercept"] - intercept) < 1e-9
        sst = ((y - y.mean()) ** 2).sum()
        if sst > 0:
            sse = ((y - (intercept + slope * np.arange(24))) ** 2).sum()
            assert abs(got["r2"] - (1 - sse / sst)) < 1e-9


def test_forecast_extends_the_line(spark, small_dir):
    star = jobs.published_star(spark, small_dir)
    rows = analytics.notice_volume_forecast(star).collect()
    assert rows and all(r["forecast_notices"] >= 0 for r in rows)
    assert {r["months_ahead"] for r in rows} == {1, 2, 3}
