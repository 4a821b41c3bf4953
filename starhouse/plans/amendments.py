"""Changes to a published star that no load makes: a longer calendar, and members for unknown areas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key
from starhouse.functions.text import address_key
from starhouse.model import UNKNOWN_KEY
from starhouse.operators.calendar import build_dim_date
from starhouse.operators.nearby import nearest
from starhouse.plans.ranges import upsert_ranges
from starhouse.plans.store import StarStore
from starhouse.storage import cut_lineage

FACTS = "fact_evictions"
NEAR = 200  # metres within which another notice tells the area
DATE_ROLES = {"file_date_key": "file_date", "constraints_date_key": "constraints_date"}


def extend_calendar(source: StarStore, target: StarStore, notices: DataFrame, last_day: dt.date) -> dict[str, DataFrame]:
    """Publish the latest star of ``source`` to ``target`` with a calendar up to ``last_day``.

    Facts without a date key are looked up again among the new days, by the dates of their current
    ``notices``.  Unchanged tables and ranges of facts are shared, not copied.  A calendar that already
    reaches ``last_day`` is left as it is, and nothing is published.
    """
    star, version = source.read(), source.latest()
    first_day = star["dim_date"].agg(F.max("date")).first()[0] + dt.timedelta(days=1)
    if first_day > last_day:
        return star
    first, last = first_day.isoformat(), last_day.isoformat()
    days = build_dim_date(source.spark, first, last).where(F.col("date_key") != UNKNOWN_KEY)
    found = {key: date_key(F.col(day), first, last).alias(f"new_{key}") for key, day in DATE_ROLES.items()}
    dated = notices.select(F.col("eviction_id").alias("eviction_key"), *found.values())
    dated = dated.where(F.greatest(*[f"new_{key}" for key in found]) != UNKNOWN_KEY)
    facts = star[FACTS]
    keys = {key: F.when(F.col(key) == UNKNOWN_KEY, F.col(f"new_{key}")).otherwise(F.col(key)) for key in found}
    changed = cut_lineage(facts.join(dated, "eviction_key").withColumns(keys).select(facts.columns))
    manifest = source.manifest(version)
    ranged = upsert_ranges(source.ranges(version, FACTS), changed, changed.select("eviction_key"), "eviction_key", target.range_rows)
    tables = {**manifest["tables"], "dim_date": star["dim_date"].unionByName(days), FACTS: ranged}
    target.publish(tables, info={**manifest["info"], "calendar_end": last}, previous=manifest)
    return target.read()


def area_name(dimension: Column, name: Column) -> Column:
    """What is left of an area's name when case, white space and, for districts, leading zeros don't matter."""
    plain = address_key(name)
    return F.when(dimension == "district", F.regexp_replace(plain, "^0+(?=.)", "")).otherwise(plain)


def area_members(star: dict[str, DataFrame]) -> DataFrame:
    """Members of both area dimensions with all their names: a few rows for each census area."""
    names = {"district": F.array("district"), "neighborhood": F.array("neighborhood", "neighborhood_alt_name")}
    parts = [
        star[f"dim_{d}"].where(F.col(f"{d}_key") != UNKNOWN_KEY).select(
            F.lit(d).alias("dimension"), F.col(f"{d}_key").alias("member_key"), F.col(d).alias("member"), every.alias("names")
        )
        for d, every in names.items()
    ]
    return parts[0].unionByName(parts[1])


def area_repairs(star: dict[str, DataFrame], notices: DataFrame) -> DataFrame:
    """A member for each fact's unknown district or neighborhood, by spelling or else by the nearest notice.

    A name decides if exactly one member bears it apart from its spelling.  Without a name, the nearest fact
    within ``NEAR`` metres whose own area is known does.  Returns the method (``none`` if neither helps),
    the member and its key.
    """
    raw = {"district": "supervisor_district", "neighborhood": "neighborhood"}
    areas = [F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_key").alias("member_key"), F.col(f"raw_{d}").alias("raw_value")) for d in raw]
    given = notices.select(
        F.col("eviction_id").alias("eviction_key"), *[F.col(c).alias(f"raw_{d}") for d, c in raw.items()],
        "client_location.latitude", "client_location.longitude",
    )
    facts = star[FACTS].select("eviction_key", "district_key", "neighborhood_key").join(given, "eviction_key")
    facts = cut_lineage(facts.select("eviction_key", "latitude", "longitude", F.inline(F.array(*areas))))
    unknown = facts.where(F.col("member_key") == UNKNOWN_KEY).drop("member_key")
    unknown = unknown.withColumn("name", area_name(F.col("dimension"), F.col("raw_value")))

    members = area_members(star)
    spelled = members.select("dimension", "member_key", F.explode("names").alias("name"))
    spelled = spelled.withColumn("name", area_name(F.col("dimension"), F.col("name"))).dropna().distinct()
    spelled = spelled.groupBy("dimension", "name").agg(F.min("member_key").alias("spelled"), F.count("*").alias("n")).where("n = 1").drop("n")
    placed = nearest(
        unknown.where(F.col("name").isNull()), facts.where(F.col("member_key") != UNKNOWN_KEY), "dimension", "eviction_key", "member_key", NEAR
    ).withColumnRenamed("member_key", "placed")

    nameless = F.col("name").isNull()
    return (
        unknown.join(F.broadcast(spelled), ["dimension", "name"], "left")
        .join(placed, ["dimension", "latitude", "longitude"], "left")
        .withColumn("member_key", F.coalesce("spelled", F.when(nameless, F.col("placed"))))
        .withColumn("method", F.when(F.col("spelled").isNotNull(), "spelling").when(F.col("member_key").isNotNull(), "place").otherwise("none"))
        .join(F.broadcast(members.drop("names")), ["dimension", "member_key"], "left")
        .select("eviction_key", "dimension", "raw_value", "method", "member", "member_key")
    )


def repair_unknown_areas(source: StarStore, target: StarStore, notices: DataFrame) -> DataFrame:
    """Publish the latest star of ``source`` to ``target`` with the members of :func:`area_repairs`, and return these.

    All tables are written anew, so the repaired star stands alone.
    """
    star = source.read()
    repairs = cut_lineage(area_repairs(star, notices))
    keys = ["district_key", "neighborhood_key"]
    found = repairs.dropna(subset=["member_key"]).groupBy("eviction_key").agg(
        *[F.max(F.when(F.col("dimension") == key.removesuffix("_key"), F.col("member_key"))).alias(f"new_{key}") for key in keys]
    )
    facts = star[FACTS]
    repaired = facts.join(found, "eviction_key", "left").withColumns({key: F.coalesce(f"new_{key}", key) for key in keys}).select(facts.columns)
    ranged = upsert_ranges([], repaired, facts.select("eviction_key"), "eviction_key", target.range_rows)
    target.publish({**star, FACTS: ranged}, info=source.manifest(source.latest())["info"])
    return repairs
