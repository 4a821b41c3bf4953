"""Calendar expressions: date keys and the labels of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.model import CALENDAR_END, CALENDAR_START


def date_key(ts: Column, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """Calendar key ``yyyymmdd`` of a timestamp, or -1.

    A timestamp resolves only when it is exactly midnight and its day lies in
    the calendar range, as a lookup of the timestamp against the calendar's
    dates would.  Computing the key arithmetically avoids joining every fact
    with the calendar.
    """
    day = F.to_date(ts)
    at_midnight = ts == day.cast("timestamp_ntz")
    in_range = day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    key = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.when(ts.isNotNull() & at_midnight & in_range, key.cast("int")).otherwise(F.lit(-1))


def key_to_date(key: Column) -> Column:
    """Inverse of :func:`date_key` for real keys; NULL for -1."""
    return F.when(key > 0, F.to_date(key.cast("string"), "yyyyMMdd"))


def year_month(day: Column) -> Column:
    """``yyyy/MM`` label of a date."""
    return F.date_format(day, "yyyy/MM")


def iso_weekday(day: Column) -> Column:
    """ISO day of week, Monday = 1 .. Sunday = 7."""
    return F.weekday(day) + 1


def mmdd(day: Column) -> Column:
    return F.date_format(day, "MMdd")


def holiday_label(day: Column) -> Column:
    """Holidays of the calendar: 01-01, 07-04, 12-25 and 12-26."""
    return F.when(mmdd(day).isin("0101", "0704", "1225", "1226"), "Holiday").otherwise(
        "No holiday"
    )


def period_label(day: Column) -> Column:
    """Seasonal period; the first matching range wins."""
    md = mmdd(day)
    return (
        F.when(md.between("0701", "0831"), "Summer break")
        .when(md.between("1115", "1225"), "Christmas season")
        .when((md > "1225") | (md <= "0106"), "Winter break")
        .otherwise("Normal")
    )


def weekend_label(day: Column) -> Column:
    return F.when(iso_weekday(day).isin(6, 7), "Weekend").otherwise("Weekday")


def iso_year_week(day: Column) -> Column:
    """ISO week-numbering year and two-digit week, e.g. 2021-01-01 is ``2020/53``."""
    return F.format_string("%04d/%02d", F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day))


def ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive ``datetime`` or date, free of time zones."""
    if hasattr(value, "hour"):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")
