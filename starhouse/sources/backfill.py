"""Days whose source changes no extract run has covered, and the queries that fetch them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.sources.api import is_empty_page

# A query's filter, and the filter that runs look back with; white space is collapsed before.
FILTER = r"(?i)\bwhere\b ?(.*?) ?(?:\border by\b|\blimit\b|\boffset\b|$)"
LOOK_BACK = r"(?i)^\(? ?:created_at ?> ?'([0-9]{4}-[0-9]{2}-[0-9]{2})' or :updated_at ?> ?'\1' ?\)?$"
QUERY = (
    "$query=SELECT:*,* WHERE (:created_at >= '{0}' AND :created_at < '{1}') "
    "OR (:updated_at >= '{0}' AND :updated_at < '{1}') ORDER BY :id LIMIT 10000 OFFSET 0"
)


def covered_days(pages: DataFrame) -> DataFrame:
    """Per successful run the first and last day whose changes it has fetched.

    A run succeeded if it reached an empty page and no page before that failed.  Without a filter
    it covers every day before its own (``covered_from`` is NULL), with the look-back filter the days from its date on,
    and with any other filter none.
    """
    first = F.min(F.struct("requested_at", "soql"))
    runs = pages.groupBy("run_id").agg(
        first.alias("first"),
        F.min(F.when(is_empty_page(F.col("body")), F.col("page_offset"))).alias("end"),
        F.min(F.when(F.col("status_code") != 200, F.col("page_offset"))).alias("failed"),
    )
    succeeded = runs.where(F.col("end").isNotNull() & (F.col("failed").isNull() | (F.col("failed") >= F.col("end"))))
    query = F.regexp_replace("first.soql", r"\s+", " ")
    since = F.regexp_extract(F.regexp_extract(query, FILTER, 1), LOOK_BACK, 1).try_cast("date")
    unfiltered = ~query.rlike(r"(?i)\bwhere\b")
    return succeeded.where(unfiltered | since.isNotNull()).select(
        "run_id", since.alias("covered_from"), F.date_sub(F.to_date("first.requested_at"), 1).alias("covered_to")
    )


def plan_backfill(pages: DataFrame) -> DataFrame:
    """The longest unbroken stretches of days that no run covered, with a query for all records changed on them.

    Days count from the table's earliest request to the day before its latest.
    """
    begin, stop = pages.agg(F.to_date(F.min("requested_at")), F.to_date(F.max("requested_at"))).first()
    first = F.lit(begin).cast("date")
    covered = covered_days(pages).select(F.greatest("covered_from", first).alias("day"), "covered_to")
    # One row a day at most, so the window below stays as small as the calendar.
    starts = covered.where("day <= covered_to").groupBy("day").agg(F.max("covered_to").alias("covered_to"))
    edges = starts.unionByName(pages.sparkSession.createDataFrame([(stop, stop)], "day date, covered_to date").dropna())
    before = F.max("covered_to").over(Window.orderBy("day", "covered_to").rowsBetween(Window.unboundedPreceding, -1))
    gaps = edges.select(
        F.coalesce(F.date_add(before, 1), first).alias("first_day"), F.date_sub("day", 1).alias("last_day")
    )
    text = F.lit(QUERY)
    for place, day in enumerate([F.col("first_day"), F.date_add("last_day", 1)]):
        text = F.replace(text, F.lit(f"{{{place}}}"), day.cast("string"))
    days = F.date_diff("last_day", "first_day") + 1
    return gaps.where("first_day <= last_day").select("first_day", "last_day", days.alias("days"), text.alias("soql"))
