"""Failure and boundary cases of the loads, checks and calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from starhouse.operators.calendar import build_dim_date
from starhouse.operators.current import lookback_filter
from starhouse.operators.dimensions import CensusError, district_source
from starhouse.plans.loads import census_sources
from tests.builders import districts, neighborhoods


def _census(spark, rows=(("1", {"population": "10"}),)):
    return census_sources(districts(spark, list(rows)), neighborhoods(spark, [("Mission", "Mission")]))


def test_calendar_counts(spark):
    cal = build_dim_date(spark).where("date_key <> -1")
    assert cal.count() == 10957
    assert cal.where("weekend = 'Weekend'").count() == 3130
    assert cal.where("us_holiday = 'Holiday'").count() == 120
    periods = {r["period"]: r["count"] for r in cal.groupBy("period").count().collect()}
    assert periods == {"Normal": 7507, "Summer break": 1860, "Christmas season": 1230, "Winter break": 360}
    row = cal.where("date_key = 20210101").first()
    assert (row["weekday_name"], row["year_calendar_week"], str(row["cw_start"])) == ("Friday", "2020/53", "2020-12-28")


@pytest.mark.parametrize("bad", ["1,234", "1.0", "", "ten"])
def test_unparsable_population_fails(spark, bad):
    with pytest.raises(CensusError):
        district_source(districts(spark, [("1", {"population": bad})]))


def test_blanks_and_null_population_load(spark):
    rows = district_source(districts(spark, [("1", {"population": " 12 "}), ("2", {})])).collect()
    assert {r["district"]: r["population"] for r in rows} == {"1": 12, "2": None}


@pytest.mark.parametrize("rows", [[("1", {}), ("1", {})], [("Unknown", {})]])
def test_bad_census_names_fail(spark, rows):
    with pytest.raises(CensusError):
        census_sources(districts(spark, rows), neighborhoods(spark, [("Mission", "Mission")]))
