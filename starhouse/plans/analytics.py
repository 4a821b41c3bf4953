"""Trend questions over the star: time, reason, area and demographics.

Every query counts facts.  Facts are first reduced to counts per key
(partial aggregation on the executors), and only those counts meet the
small dimensions.  The calendar (10,958 rows), the reasons (20) and the
census areas are broadcast; the bridge is left to adaptive execution.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import key_to_date
from starhouse.model import UNKNOWN, UNKNOWN_KEY

Star = dict[str, DataFrame]


def _facts(star: Star, dated: bool = True) -> DataFrame:
    f = star["fact_evictions"]
    return f.where(F.col("file_date_key") != UNKNOWN_KEY) if dated else f


def _calendar(star: Star, *cols: str) -> DataFrame:
    return F.broadcast(star["dim_date"].select("date_key", *cols))


def monthly_trend(star: Star, start: dt.date | None = None) -> DataFrame:
    """Notices per filing month (``yyyy/MM``), optionally since a start date; undated facts left out."""
    facts = _facts(star)
    if start is not None:
        facts = facts.where(F.col("file_date_key") >= int(start.strftime("%Y%m%d")))
    per_day = facts.groupBy("file_date_key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.join(_calendar(star, "year_month"), per_day.file_date_key == F.col("date_key"))
        .groupBy("year_month")
        .agg(F.sum("n").cast("bigint").alias("notices"))
    )


def reason_members(star: Star) -> DataFrame:
    """(reason_group_key, reason_desc) for every bridge row.

    The bridge is usually small, but its bound (19 rows for each of up to
    2^19 groups) is not, so the planner decides whether to broadcast it.
    """
    return star["br_reason_group"].join(
        F.broadcast(star["dim_reason"].select("reason_key", "reason_desc")), "reason_key"
    ).select("reason_group_key", "reason_desc")


def reason_trend(star: Star) -> DataFrame:
    """Notices per filing month and reason; a notice counts once per member reason."""
    counts = _facts(star).groupBy("file_date_key", "reason_group_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        counts.join(reason_members(star), "reason_group_key")
        .join(_calendar(star, "year_month"), F.col("file_date_key") == F.col("date_key"))
        .groupBy("year_month", "reason_desc")
        .agg(F.sum("n").cast("bigint").alias("notices"))
    )


def _rate(notices: str, households: str) -> F.Column:
    return F.when(
        F.col(households).isNotNull() & (F.col(households) != 0),
        F.col(notices) * F.lit(1000.0) / F.col(households),
    ).cast("double")


def _area_counts(star: Star, key: str) -> DataFrame:
    return star["fact_evictions"].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def district_rates(star: Star) -> DataFrame:
    """Notices and notices per 1,000 households for every district, -1 included."""
    dim = star["dim_district"].select("district_key", "district", "households")
    return (
        dim.join(_area_counts(star, "district_key"), "district_key", "left")
        .select(
            "district",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("notices"),
            F.col("households").cast("int").alias("households"),
        )
        .withColumn("rate", _rate("notices", "households"))
    )


def neighborhood_rates(star: Star) -> DataFrame:
    """Notices and notices per 1,000 households for every neighborhood, -1 included."""
    dim = star["dim_neighborhood"].select("neighborhood_key", "neighborhood", "households")
    return (
        dim.join(_area_counts(star, "neighborhood_key"), "neighborhood_key", "left")
        .select(
            "neighborhood",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("notices"),
            F.col("households").cast("int").alias("households"),
        )
        .withColumn("rate", _rate("notices", "households"))
    )


def band_label(value: F.Column, edges: Sequence[float]) -> F.Column:
    """``[a,b)`` bands over ascending ``edges``; below the first edge ``(,e0)``."""

    def fmt(x: float) -> str:
        return str(int(x)) if float(x).is_integer() else str(x)

    expr = F.when(value.isNull(), F.lit(UNKNOWN)).when(
        value < F.lit(edges[0]), F.lit(f"(,{fmt(edges[0])})")
    )
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(value < F.lit(hi), F.lit(f"[{fmt(lo)},{fmt(hi)})"))
    return expr.otherwise(F.lit(f"[{fmt(edges[-1])},)"))


def demographic_rates(
    star: Star,
    measure: str = "median_household_income",
    edges: Sequence[float] = (0, 50000, 100000, 150000),
) -> DataFrame:
    """Notice rate per band of a neighborhood census measure.

    Each area's notices are counted first, so its households enter the band
    sum once, and areas without notices still count.
    """
    areas = star["dim_neighborhood"].where(F.col("neighborhood_key") != UNKNOWN_KEY)
    per_area = areas.join(_area_counts(star, "neighborhood_key"), "neighborhood_key", "left")
    return (
        per_area.select(
            band_label(F.col(measure), edges).alias("band"),
            F.coalesce("_n", F.lit(0)).alias("n"),
            F.coalesce(F.col("households"), F.lit(0)).alias("hh"),
        )
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("areas"),
            F.sum("n").cast("bigint").alias("notices"),
            F.sum("hh").cast("bigint").alias("households"),
        )
        .withColumn("rate", _rate("notices", "households"))
    )


def _district_names(star: Star) -> DataFrame:
    return F.broadcast(star["dim_district"].select("district_key", "district"))


def reason_mix_by_district(star: Star) -> DataFrame:
    """Share of each district's notices that cite each reason."""
    facts = star["fact_evictions"]
    counts = facts.groupBy("district_key", "reason_group_key").agg(F.count(F.lit(1)).alias("n"))
    totals = facts.groupBy("district_key").agg(F.count(F.lit(1)).alias("total"))
    per_reason = (
        counts.join(reason_members(star), "reason_group_key")
        .groupBy("district_key", "reason_desc")
        .agg(F.sum("n").cast("bigint").alias("notices"))
    )
    return (
        per_reason.join(totals, "district_key")
        .join(_district_names(star), "district_key", "left")
        .select(
            F.coalesce("district", F.lit(UNKNOWN)).alias("district"),
            "reason_desc",
            "notices",
            (F.col("notices") / F.col("total")).cast("double").alias("share"),
        )
    )


def notices_by_period(star: Star) -> DataFrame:
    """Notices per seasonal period of the filing day, with the per-day rate."""
    per_day = star["fact_evictions"].groupBy("file_date_key").agg(F.count(F.lit(1)).alias("n"))
    cal = star["dim_date"]
    days = (
        cal.where(F.col("date_key") != UNKNOWN_KEY)
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    counts = (
        per_day.join(_calendar(star, "period"), F.col("file_date_key") == F.col("date_key"))
        .groupBy("period")
        .agg(F.sum("n").cast("bigint").alias("notices"))
    )
    return counts.join(F.broadcast(days), "period", "left").select(
        "period",
        "notices",
        F.when(F.col("period") != UNKNOWN, F.col("notices") / F.col("days"))
        .cast("double")
        .alias("per_day"),
    )


def weekday_profile(star: Star) -> DataFrame:
    per_day = _facts(star).groupBy("file_date_key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.join(
            _calendar(star, "weekday_name", "weekend"), F.col("file_date_key") == F.col("date_key")
        )
        .groupBy("weekday_name", "weekend")
        .agg(F.sum("n").cast("bigint").alias("notices"))
    )


def holiday_filings(star: Star) -> DataFrame:
    per_day = _facts(star).groupBy("file_date_key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.join(_calendar(star, "year", "us_holiday"), F.col("file_date_key") == F.col("date_key"))
        .groupBy("year", "us_holiday")
        .agg(F.sum("n").cast("bigint").alias("notices"))
        .select(F.col("year").cast("int"), "us_holiday", "notices")
    )


def location_counts(star: Star) -> DataFrame:
    counts = _area_counts(star, "location_key")
    return counts.join(star["dim_location"], "location_key").select(
        "location_key", "city", "state", "zip_code", F.col("_n").cast("bigint").alias("notices")
    )


def district_neighborhood_matrix(star: Star) -> DataFrame:
    counts = star["fact_evictions"].groupBy("district_key", "neighborhood_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    hoods = F.broadcast(star["dim_neighborhood"].select("neighborhood_key", "neighborhood"))
    return (
        counts.join(_district_names(star), "district_key", "left")
        .join(hoods, "neighborhood_key", "left")
        .select(
            F.coalesce("district", F.lit(UNKNOWN)).alias("district"),
            F.coalesce("neighborhood", F.lit(UNKNOWN)).alias("neighborhood"),
            F.col("n").cast("bigint").alias("notices"),
        )
    )


def neighborhood_monthly_trend(star: Star) -> DataFrame:
    counts = _facts(star).groupBy("file_date_key", "neighborhood_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    hoods = F.broadcast(star["dim_neighborhood"].select("neighborhood_key", "neighborhood"))
    return (
        counts.join(_calendar(star, "year_month"), F.col("file_date_key") == F.col("date_key"))
        .join(hoods, "neighborhood_key", "left")
        .groupBy("year_month", F.coalesce("neighborhood", F.lit(UNKNOWN)).alias("neighborhood"))
        .agg(F.sum("n").cast("bigint").alias("notices"))
    )


def _district_day_counts(star: Star) -> DataFrame:
    """Facts per (district name, filing day); undated facts left out."""
    counts = _facts(star).groupBy("district_key", "file_date_key").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(_district_names(star), "district_key", "left").select(
        F.coalesce("district", F.lit(UNKNOWN)).alias("district"),
        key_to_date(F.col("file_date_key")).alias("date"),
        "n",
    )


def yearly_change_by_district(star: Star) -> DataFrame:
    """Notices per district and filing year, gaps filled with 0, and the change."""
    per_year = (
        _district_day_counts(star)
        .groupBy("district", F.year("date").alias("year"))
        .agg(F.sum("n").alias("notices"))
    )
    spans = per_year.groupBy("district").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    years = spans.select("district", F.explode(F.sequence("y0", "y1")).alias("year"))
    full = years.join(per_year, ["district", "year"], "left").select(
        "district", F.col("year").cast("int"), F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices")
    )
    w = Window.partitionBy("district").orderBy("year")
    prev = F.lag("notices").over(w)
    return full.select(
        "district",
        "year",
        "notices",
        prev.alias("prev_notices"),
        F.when(prev != 0, (F.col("notices") - prev) / prev).cast("double").alias("change"),
    )


def rolling_30day_counts(star: Star) -> DataFrame:
    """Per district and filing day, notices of the 30 days ending that day.

    The window frame is a 29-day range over day numbers, so days without
    filings need no padding rows.  Each district's days form one window
    partition, which holds at most one row per calendar day.
    """
    days = _district_day_counts(star).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("district").orderBy("_d").rangeBetween(-29, 0)
    return days.select(
        "district",
        "date",
        F.col("n").cast("bigint").alias("day_notices"),
        F.sum("n").over(w).cast("bigint").alias("rolling_30d"),
    )


def _fit_lines(per_month: DataFrame, keys: list[str], months: int) -> tuple[DataFrame, int]:
    """Least-squares lines through monthly counts ``y`` of each key over the last ``months`` months.

    ``per_month`` holds (keys..., ``_m`` month number, ``y``).  Months without
    rows count as 0.  The fit uses closed-form sums over t = 0..months-1, so
    each key is one small aggregate row.  Returns the fits and the number of
    the window's last month.
    """
    last = per_month.agg(F.max("_m")).first()[0]
    if last is None:
        last = 0
    windowed = per_month.where(F.col("_m") > F.lit(last - months)).withColumn(
        "t", (F.col("_m") - F.lit(last - months + 1)).cast("double")
    )
    n = float(months)
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    sums = windowed.groupBy(*keys).agg(
        F.sum("y").cast("double").alias("sy"),
        F.sum(F.col("t") * F.col("y")).cast("double").alias("sty"),
        F.sum(F.col("y") * F.col("y")).cast("double").alias("syy"),
    )
    denom = n * stt - st * st
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(denom)
    intercept = (F.col("sy") - slope * F.lit(st)) / F.lit(n)
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.lit(n)
    # SSE of the least-squares line: SST minus the explained sum of squares.
    sse = sst - slope * (F.col("sty") - F.col("sy") * F.lit(st) / F.lit(n))
    fits = sums.select(
        *keys,
        F.col("sy").cast("bigint").alias("total"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.when(F.abs(sst) > F.lit(1e-9), F.lit(1.0) - sse / sst).alias("r2"),
    )
    return fits, last


def _month_number(day: F.Column) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def district_trend_fit(star: Star, months: int = 24) -> DataFrame:
    """Least-squares line through each district's monthly counts of the last ``months`` months."""
    per_month = (
        _district_day_counts(star)
        .withColumn("_m", _month_number(F.col("date")))
        .groupBy("district", "_m")
        .agg(F.sum("n").alias("y"))
    )
    fits, _ = _fit_lines(per_month, ["district"], months)
    return fits


def notice_volume_forecast(star: Star, horizon: int = 3, months: int = 24) -> DataFrame:
    """Forecast notices per district and reason for the ``horizon`` months after the last filing month.

    Each (district, reason) series of the last ``months`` months gets a
    least-squares line; the forecast extends it and never goes below 0.
    A notice counts once under each of its reasons.
    """
    counts = _facts(star).groupBy("district_key", "reason_group_key", "file_date_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_month = (
        counts.join(reason_members(star), "reason_group_key")
        .join(_district_names(star), "district_key", "left")
        .select(
            F.coalesce("district", F.lit(UNKNOWN)).alias("district"),
            "reason_desc",
            _month_number(key_to_date(F.col("file_date_key"))).alias("_m"),
            "n",
        )
        .groupBy("district", "reason_desc", "_m")
        .agg(F.sum("n").alias("y"))
    )
    fits, last = _fit_lines(per_month, ["district", "reason_desc"], months)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    out = fits.select("*", ahead)
    month = F.lit(last) + F.col("h")
    label = F.format_string("%04d/%02d", F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"))
    value = F.col("intercept") + F.col("slope") * (F.lit(months - 1) + F.col("h"))
    return out.select(
        "district",
        "reason_desc",
        label.alias("year_month"),
        F.col("h").cast("int").alias("months_ahead"),
        F.greatest(value, F.lit(0.0)).alias("forecast_notices"),
        F.col("total").alias("history_notices"),
        "r2",
    )
