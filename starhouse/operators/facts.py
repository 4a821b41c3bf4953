"""Fact building: resolve each notice's natural values to dimension keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key
from starhouse.functions.text import triple_part
from starhouse.model import CALENDAR_END, CALENDAR_START, FACT_COLUMNS, UNKNOWN_KEY
from starhouse.operators.hot_keys import heavy_members, lookup


class FactKeyError(ValueError):
    """A lookup that would duplicate facts."""


def check_alt_names(dim_neighborhood: DataFrame, notices: DataFrame) -> None:
    """Fail if an alternate neighborhood name that notices use is not unique."""
    dupes = (
        dim_neighborhood.where(F.col("neighborhood_alt_name").isNotNull())
        .groupBy("neighborhood_alt_name")
        .count()
        .where("count > 1")
        .select(F.col("neighborhood_alt_name").alias("neighborhood"))
    )
    # Census areas are few; the common case stops here without touching notices.
    if not dupes.limit(1).collect():
        return
    used = notices.join(F.broadcast(dupes), "neighborhood", "left_semi").limit(1).collect()
    if used:
        raise FactKeyError(f"alternate neighborhood name is not unique: {used[0]['neighborhood']}")


TRIPLE = ["_city", "_state", "_zip"]


def _triple(city: str, state: str, zip_code: str) -> list[Column]:
    return [triple_part(F.col(c)).alias(part) for part, c in zip(TRIPLE, (city, state, zip_code), strict=True)]


# Locations that one task can hold at ease, about 10 MB.
FEW_LOCATIONS = 100_000


def few_locations(dim_location: DataFrame) -> bool:
    """Whether the location dimension is small enough to be sent to every task."""
    return dim_location.limit(FEW_LOCATIONS + 1).count() <= FEW_LOCATIONS


def heavy_locations(notices: DataFrame, dim_location: DataFrame) -> DataFrame | None:
    """The locations that hold a large share of the notices, for :func:`resolve_facts`."""
    members = dim_location.select(*_triple("city", "state", "zip_code"), "location_key")
    return heavy_members(notices.select(*_triple("city", "state", "zip")), members, TRIPLE)


def resolve_facts(
    notices: DataFrame,
    dim_location: DataFrame,
    dim_district: DataFrame,
    dim_neighborhood: DataFrame,
    groups: DataFrame,
    heavy: DataFrame | None = None,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One fact per notice (notices carry ``reason_mask``), -1 on any miss.

    Columns to ``keep`` pass from the notices to their facts.

    Census dimensions and the reason-group lookup are bounded and broadcast;
    the location dimension grows with the data and is left to the planner,
    but for its ``heavy`` members, which may hold most notices.  Date keys are computed, not joined.
    """
    loc = dim_location.select(*_triple("city", "state", "zip_code"), "location_key")
    dist = dim_district.where(F.col("district_key") != UNKNOWN_KEY).select(
        F.col("district").alias("supervisor_district"), "district_key"
    )
    hood = dim_neighborhood.where(F.col("neighborhood_alt_name").isNotNull()).select(
        F.col("neighborhood_alt_name").alias("neighborhood"), "neighborhood_key"
    )
    base = notices.select(
        "eviction_id",
        "address",
        "file_date",
        "constraints_date",
        "supervisor_district",
        "neighborhood",
        "reason_mask",
        *_triple("city", "state", "zip"),
        *keep,
    )
    joined = (
        lookup(base, loc, TRIPLE, "location_key", F.col("eviction_id"), heavy)
        .join(F.broadcast(dist), "supervisor_district", "left")
        .join(F.broadcast(hood), "neighborhood", "left")
        .join(F.broadcast(groups.select("reason_mask", "reason_group_key")), "reason_mask", "left")
    )
    return joined.select(
        F.col("eviction_id").alias("eviction_key"),
        F.coalesce("location_key", F.lit(UNKNOWN_KEY)).cast("int").alias("location_key"),
        F.coalesce("district_key", F.lit(UNKNOWN_KEY)).cast("int").alias("district_key"),
        F.coalesce("neighborhood_key", F.lit(UNKNOWN_KEY)).cast("int").alias("neighborhood_key"),
        F.col("reason_group_key").cast("int").alias("reason_group_key"),
        date_key(F.col("file_date"), calendar_start, calendar_end).alias("file_date_key"),
        date_key(F.col("constraints_date"), calendar_start, calendar_end).alias("constraints_date_key"),
        F.col("address").alias("street_address"),
        *keep,
    ).select(*FACT_COLUMNS, *keep)
