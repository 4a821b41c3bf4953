"""The date dimension: one row per calendar day plus the unknown day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import dates as D
from starhouse.model import CALENDAR_END, CALENDAR_START

UNKNOWN_DATE = dt.date(1900, 1, 1)


def build_dim_date(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """21 calendar columns for every day from ``start`` to ``end`` inclusive, plus -1.

    The size is fixed by the range (10,958 rows by default), so the table
    may be broadcast.
    """
    n_days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    d = F.col("date")
    iso_dow = D.iso_weekday(d)
    days = spark.range(0, n_days, numPartitions=1).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date")
    )
    calendar = days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.weekofyear(d).alias("calendar_week"),
        F.date_format(d, "dd. MM. yyyy").alias("formatted_date"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quartal"),
        F.concat(F.year(d), F.lit("/Q"), F.quarter(d)).alias("year_quartal"),
        D.year_month(d).alias("year_month"),
        D.iso_year_week(d).alias("year_calendar_week"),
        D.weekend_label(d).alias("weekend"),
        D.holiday_label(d).alias("us_holiday"),
        D.period_label(d).alias("period"),
        F.date_sub(d, (iso_dow - 1).cast("int")).alias("cw_start"),
        F.date_add(d, (7 - iso_dow).cast("int")).alias("cw_end"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
    )
    unknown = {
        f.name: (
            -1
            if f.dataType.typeName() == "integer"
            else UNKNOWN_DATE
            if f.dataType.typeName() == "date"
            else "Unknown"
        )
        for f in calendar.schema.fields
    }
    sentinel = spark.createDataFrame([tuple(unknown[c] for c in calendar.columns)], calendar.schema)
    return sentinel.unionByName(calendar)
