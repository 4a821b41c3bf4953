"""Questions about the landed feed itself: versions, snapshots, lags and checks.

All of them aggregate first by the finest key they need (a version, a
notice per snapshot, a notice), so repeated copies and hot keys are
collapsed map-side before any window sees them.  Windows are partitioned by
notice, and a notice has at most one row per snapshot there.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import ntz_lit
from starhouse.functions.text import address_key
from starhouse.model import NOTICE_CONTENT_COLUMNS, REASON_FLAGS
from starhouse.operators.checks import duplicate_keys, required_fields_report
from starhouse.operators.current import (
    first_landing,
    keep_latest,
    latest_with_counts,
    lookback_filter,
)
from starhouse.operators.dimensions import census_cast_errors


def keep_latest_notice(feed: DataFrame) -> DataFrame:
    return latest_with_counts(feed).select(
        "eviction_id", "raw_id", "updated_at", "landed_at", "address", "neighborhood", "versions", "raw_ids"
    )


def required_fields_check(feed: DataFrame) -> DataFrame:
    return required_fields_report(feed)


def unique_key_check(feed: DataFrame) -> DataFrame:
    """Repeated or NULL notice ids in the complete snapshot."""
    return duplicate_keys(first_landing(feed), ["eviction_id"]).select(
        "eviction_id", "occurrences", "distinct_rows"
    )


def latest_landing_date(feed: DataFrame) -> dt.date:
    return feed.agg(F.max("landed_at")).first()[0].date()


def lookback_rows(feed: DataFrame, days: int = 31) -> DataFrame:
    """Rows a lookback extract run on the latest landing date would return."""
    return lookback_filter(feed, latest_landing_date(feed), days).select(
        "raw_id", "eviction_id", "created_at", "updated_at", "landed_at"
    )


def census_errors(districts: DataFrame, hoods: DataFrame) -> DataFrame:
    return census_cast_errors(districts, "district_census", "district").unionByName(
        census_cast_errors(hoods, "neighborhood_census", "acs_name")
    )


def late_arrivals(feed: DataFrame, days: int = 31) -> DataFrame:
    """Versions first landed after the complete snapshot, later than the lookback allows."""
    first = feed.agg(F.min("landed_at")).first()[0]
    versions = feed.groupBy("raw_id", "updated_at").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.min_by(F.struct("eviction_id", "created_at"), "landed_at").alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).select("raw_id", "updated_at", "first_landed_at", "copies", "first.*")
    lag = F.datediff(F.to_date("first_landed_at"), F.to_date("updated_at"))
    return (
        versions.where(F.col("first_landed_at") > ntz_lit(first))
        .withColumn("lag_days", lag.cast("int"))
        .where(
            (F.col("lag_days") > days)
            & (F.datediff(F.to_date("first_landed_at"), F.to_date("created_at")) > days)
        )
        .select("raw_id", "updated_at", "eviction_id", "first_landed_at", "lag_days", "copies")
    )


def notice_version_history(feed: DataFrame) -> DataFrame:
    """Every distinct (raw_id, updated_at) with the columns changed since the version before."""
    content = ["eviction_id"] + NOTICE_CONTENT_COLUMNS
    versions = feed.groupBy("raw_id", "updated_at").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.min_by(F.struct(*content), F.col("landed_at")).alias("_v"),
    ).select("raw_id", "updated_at", "first_landed_at", "_v.*")
    w = Window.partitionBy("raw_id").orderBy("updated_at")
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c))
                for c in NOTICE_CONTENT_COLUMNS
            ]
        )
    )
    number = F.row_number().over(w)
    return versions.select(
        "raw_id",
        "updated_at",
        "eviction_id",
        number.cast("int").alias("version_no"),
        "first_landed_at",
        F.when(number == 1, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def snapshot_diff(feed: DataFrame) -> DataFrame:
    """Per snapshot after the first: new, changed, unchanged and dropped notice ids."""
    per_snap = (
        feed.where(F.col("eviction_id").isNotNull())
        .groupBy("landed_at", "eviction_id")
        .agg(F.max(F.struct("updated_at", "raw_id")).alias("_k"))
        .select("landed_at", "eviction_id", F.col("_k.updated_at").alias("u"))
    )
    # Snapshot sequence numbers: one row per landing, a small table.
    seq = feed.select("landed_at").distinct().withColumn(
        "seq", F.row_number().over(Window.orderBy("landed_at"))
    )
    seq = F.broadcast(seq)
    rows = per_snap.join(seq, "landed_at")
    w = Window.partitionBy("eviction_id").orderBy("seq")
    marked = rows.select(
        "eviction_id",
        "seq",
        "u",
        F.lag("u").over(w).alias("prev_u"),
        F.lag("seq").over(w).alias("prev_seq"),
        F.lead("seq").over(w).alias("next_seq"),
    )
    status = marked.groupBy("seq").agg(
        F.count_if(F.col("prev_seq").isNull()).alias("new_ids"),
        F.count_if(F.col("prev_seq").isNotNull() & (F.col("prev_u") != F.col("u"))).alias("changed_ids"),
        F.count_if(F.col("prev_seq").isNotNull() & (F.col("prev_u") == F.col("u"))).alias("unchanged_ids"),
    )
    dropped = (
        marked.where(F.col("next_seq").isNull() | (F.col("next_seq") != F.col("seq") + 1))
        .groupBy((F.col("seq") + 1).alias("seq"))
        .agg(F.count(F.lit(1)).alias("dropped_ids"))
    )
    return (
        seq.where(F.col("seq") > 1)
        .join(status, "seq", "left")
        .join(dropped, "seq", "left")
        .select(
            "landed_at",
            *[
                F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                for c in ("new_ids", "changed_ids", "unchanged_ids", "dropped_ids")
            ],
        )
    )


def notices_as_of(feed: DataFrame, days_after_first: int = 180) -> DataFrame:
    """The notice table as known at the first landing plus ``days_after_first`` days."""
    first = feed.agg(F.min("landed_at")).first()[0]
    cutoff = first + dt.timedelta(days=days_after_first)
    known = feed.where(F.col("landed_at") <= ntz_lit(cutoff))
    return keep_latest(known, order=("landed_at", "updated_at", "raw_id")).select(
        "eviction_id", "raw_id", "updated_at", "landed_at", "neighborhood"
    )


def _lag_days() -> F.Column:
    return F.datediff(F.to_date("created_at"), F.to_date("file_date"))


def filing_lag_stats(current: DataFrame, late_days: int = 31) -> DataFrame:
    """Days from filing to first appearance in the source, per filing year.

    The exact median buffers one count per distinct lag value, not one per
    notice, so a year holding most notices stays small.
    """
    lags = current.where(F.col("file_date").isNotNull()).select(
        F.year("file_date").alias("file_year"), _lag_days().alias("lag")
    )
    return lags.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.median("lag").cast("double").alias("median_lag"),
        F.avg((F.col("lag") > late_days).cast("int")).cast("double").alias("late_share"),
    ).select(F.col("file_year").cast("int"), "notices", "min_lag", "max_lag", "median_lag", "late_share")


def active_constraints(current: DataFrame, as_of: dt.date) -> DataFrame:
    active = F.col("constraints_date").isNotNull() & (
        F.to_date("constraints_date") > F.lit(as_of.isoformat()).cast("date")
    )
    return current.groupBy("supervisor_district").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_if(active).alias("active"),
        F.max(F.when(active, F.col("constraints_date"))).alias("latest_end"),
    )


def repeat_addresses_topk(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` normalised addresses with most current notices (a top-k report)."""
    counts = (
        current.select(address_key(F.col("address")).alias("address_key"))
        .where(F.col("address_key").isNotNull())
        .groupBy("address_key")
        .agg(F.count(F.lit(1)).alias("notices"))
    )
    top = counts.orderBy(F.col("notices").desc(), F.col("address_key").asc()).limit(k)
    w = Window.orderBy(F.col("notices").desc(), F.col("address_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "address_key", "notices")


def reason_cooccurrence(current: DataFrame) -> DataFrame:
    """Notices citing each pair of reasons, counted for all 171 pairs in one pass."""
    pairs = list(combinations(REASON_FLAGS, 2))
    sums = current.agg(
        F.count(F.lit(1)).alias("_total"),
        *[
            F.count_if(F.coalesce(F.col(a), F.lit(False)) & F.coalesce(F.col(b), F.lit(False))).alias(
                f"{a}__{b}"
            )
            for a, b in pairs
        ],
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("reason_a"), F.lit(b).alias("reason_b"), F.col(f"{a}__{b}").alias("notices")
                )
                for a, b in pairs
            ]
        )
    )
    return (
        sums.select("_total", cells.alias("c"))
        .select("c.reason_a", "c.reason_b", F.col("c.notices").cast("bigint").alias("notices"), "_total")
        .where(F.col("notices") > 0)
        .select("reason_a", "reason_b", "notices", (F.col("notices") / F.col("_total")).cast("double").alias("support"))
    )


def approx_distinct_addresses(feed: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per raw neighborhood value."""
    return feed.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("address", rsd=0.01).cast("bigint").alias("distinct_addresses"),
    )


def approx_filing_lag_quantiles(current: DataFrame) -> DataFrame:
    """Approximate lag quantiles per supervisor district (Greenwald-Khanna summaries)."""
    lags = current.where(F.col("file_date").isNotNull()).select("supervisor_district", _lag_days().alias("lag"))
    q = F.percentile_approx("lag", [0.25, 0.5, 0.75, 0.95], 10000)
    return lags.groupBy("supervisor_district").agg(F.count(F.lit(1)).alias("notices"), q.alias("q")).select(
        "supervisor_district",
        "notices",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def approx_top_neighborhoods(feed: DataFrame, share: float = 0.05) -> DataFrame:
    """Neighborhoods carrying more than ``share`` of all landed rows.

    Counts are combined map-side and exact.
    """
    counts = feed.where(F.col("neighborhood").isNotNull()).groupBy("neighborhood").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") > F.lit(share * feed.count()))


def constraint_expiry_calendar(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Current notices whose constraint period ends after ``as_of``, per month of its end and district."""
    end = F.to_date("constraints_date")
    return (
        current.where(end > F.lit(as_of))
        .groupBy(F.date_format(end, "yyyy/MM").alias("end_month"), "supervisor_district")
        .agg(F.count(F.lit(1)).alias("notices"))
    )


def notices_under_constraint(current: DataFrame) -> DataFrame:
    """Notices whose address received further notices while their constraint period was running.

    Filings are counted per address and day first.  Running totals at the
    filing date and at the end of the period then give the notices between
    them, so notices of one address are never paired with each other.
    """
    own = current.select(
        "eviction_id",
        address_key(F.col("address")).alias("address_key"),
        F.to_date("file_date").alias("file_date"),
        F.to_date("constraints_date").alias("constraints_date"),
    ).where(F.col("address_key").isNotNull() & F.col("file_date").isNotNull())
    by_day = Window.partitionBy("address_key").orderBy("file_date")
    days = (
        own.groupBy("address_key", "file_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("address_key", "file_date", F.sum("n").over(by_day).alias("until"), F.lead("file_date").over(by_day).alias("next_date"))
    )
    held = own.where(F.col("constraints_date") > F.col("file_date")).join(days, ["address_key", "file_date"])
    held = held.where(F.col("next_date") <= F.col("constraints_date"))
    ends = held.select("address_key", F.col("constraints_date").alias("day")).distinct()
    marks = ends.select("*", F.lit(None).cast("bigint").alias("total"), F.lit(True).alias("asked")).unionByName(
        days.select("address_key", F.col("file_date").alias("day"), F.col("until").alias("total"), F.lit(False).alias("asked"))
    )
    in_order = Window.partitionBy("address_key").orderBy("day", "asked")
    totals = marks.select("address_key", "day", "asked", F.last("total", ignorenulls=True).over(in_order).alias("total")).where("asked")
    return held.join(totals.withColumnRenamed("day", "constraints_date"), ["address_key", "constraints_date"]).select(
        "eviction_id",
        "address_key",
        "file_date",
        "constraints_date",
        (F.col("total") - F.col("until")).alias("later_notices"),
        F.col("next_date").alias("first_later_date"),
    )
