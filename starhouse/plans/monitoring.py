"""Reports that watch the notices and their source: lasting changes, hotspots, names to mend, data quality."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key
from starhouse.functions.segments import level_changes
from starhouse.functions.text import address_key, triple_part
from starhouse.model import UNKNOWN, UNKNOWN_KEY
from starhouse.operators.current import keep_latest
from starhouse.operators.reasons import superset_counts
from starhouse.operators.similar_names import nearest_names
from starhouse.functions.reasons import concat_codes, mask_codes, reason_count
from starhouse.plans.analytics import reason_members
from starhouse.plans.summaries import month_label, month_number

Star = dict[str, DataFrame]


def trend_breaks(star: Star) -> DataFrame:
    """Months in which the level of notices changed lastingly, per district and reason, with the levels around them."""
    facts = star["fact_evictions"].where(F.col("file_date_key") != UNKNOWN_KEY)
    monthly = facts.groupBy("district_key", "reason_group_key", month_number(F.col("file_date_key")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    span = monthly.agg(F.min("month"), F.max("month")).first()
    first, last = span[0] or 0, span[1] or 0
    series = (
        monthly.join(reason_members(star), "reason_group_key")
        .join(F.broadcast(star["dim_district"].select("district_key", "district")), "district_key")
        .groupBy("district", "reason_desc", "month")
        .agg(F.sum("n").alias("n"))
    )

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows.set_index("month")["n"].reindex(range(first, last + 1), fill_value=0).to_numpy()
        cuts = level_changes(counts)
        levels = [float(counts[a:b].mean()) for a, b in zip([0, *cuts], [*cuts, len(counts)], strict=True)]
        found = {"month": [first + c for c in cuts], "level_before": levels[:-1], "level_after": levels[1:]}
        return pd.DataFrame(found).assign(district=rows["district"].iloc[0], reason_desc=rows["reason_desc"].iloc[0])

    # A series has one row a month, whatever the number of notices.
    schema = "month int, level_before double, level_after double, district string, reason_desc string"
    found = series.groupBy("district", "reason_desc").applyInPandas(changes, schema)
    return found.select("district", "reason_desc", month_label(F.col("month")).alias("year_month"), "level_before", "level_after")


def frequent_reason_sets(masks: DataFrame, one_in: int = 1000) -> DataFrame:
    """Reasons that at least one in ``one_in`` notices cite together, in sets of any size; ``masks`` has one row a notice."""
    counts = masks.groupBy("reason_mask").agg(F.count(F.lit(1)).alias("alone"))
    citing = superset_counts(counts.select("reason_mask", F.col("alone").alias("notices")))
    total = citing.where("reason_mask = 0").select(F.col("notices").alias("total"))  # every notice cites the empty set
    frequent = citing.where("reason_mask <> 0").join(F.broadcast(total), F.col("notices") * one_in >= F.col("total"))
    return frequent.join(F.broadcast(counts), "reason_mask", "left").select(
        concat_codes(mask_codes(F.col("reason_mask"))).alias("reasons"),
        reason_count(F.col("reason_mask")).alias("size"),
        "notices",
        F.coalesce("alone", F.lit(0)).alias("alone"),
        (F.col("notices") / F.col("total")).alias("share"),
    )


def lookup_suggestions(current: DataFrame, dim_neighborhood: DataFrame) -> DataFrame:
    """The most similar known neighborhoods of names that the lookup does not know, with their notices."""
    members = dim_neighborhood.where(F.col("neighborhood_key") != UNKNOWN_KEY)
    alternate = F.broadcast(members.select(F.col("neighborhood_alt_name").alias("neighborhood")))
    unknown = current.where(F.col("neighborhood").isNotNull()).join(alternate, "neighborhood", "left_anti")
    values = unknown.groupBy(F.col("neighborhood").alias("raw_value")).agg(F.count(F.lit(1)).alias("notices"))
    values = values.withColumn("name", address_key(F.col("raw_value")))
    known = members.select(F.col("neighborhood").alias("member"), F.explode(F.array("neighborhood", "neighborhood_alt_name")).alias("known_name"))
    known = known.select("member", address_key(F.col("known_name")).alias("known_name"))
    found = nearest_names(values.select("name").distinct(), known)
    return values.join(found, "name", "left").select("raw_value", F.col("member").alias("suggestion"), F.col("distance").cast("int").alias("distance"), "notices")


def data_quality_trend(feed: DataFrame, districts: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Per landed snapshot, the share of its notices whose district, neighborhood or location cannot be resolved."""
    columns = ["supervisor_district", "neighborhood", "city", "state", "zip"]
    newest = keep_latest(feed.select("landed_at", "eviction_id", "updated_at", "raw_id", *columns), key=["eviction_id", "landed_at"])
    district = F.broadcast(districts.select(F.col("district").alias("supervisor_district"), F.lit(True).alias("in_district")).distinct())
    hood = F.broadcast(neighborhoods.select(F.col("db_name").alias("neighborhood"), F.lit(True).alias("in_hood")).distinct())
    parts = {
        "district_share": F.col("in_district").isNull(),
        "neighborhood_share": F.col("in_hood").isNull(),
        "location_share": (triple_part(F.col("city")) == UNKNOWN) & (triple_part(F.col("state")) == UNKNOWN) & (triple_part(F.col("zip")) == UNKNOWN),
    }
    parts["any_share"] = parts["district_share"] | parts["neighborhood_share"] | parts["location_share"]
    shares = (
        newest.join(district, "supervisor_district", "left")
        .join(hood, "neighborhood", "left")
        .groupBy("landed_at")
        .agg(F.count(F.lit(1)).alias("notices"), *(F.avg(missing.cast("double")).alias(name) for name, missing in parts.items()))
    )
    snapshots = feed.select("landed_at").distinct()  # one without any notice id has no shares
    return snapshots.join(shares, "landed_at", "left").select("landed_at", F.coalesce("notices", F.lit(0)).alias("notices"), *parts)


def notice_hotspots(star: Star, top: int = 10) -> DataFrame:
    """Per district and quarter, the ``top`` locations whose notices rose most over their mean of the four quarters before."""
    facts = star["fact_evictions"].where((F.col("file_date_key") != UNKNOWN_KEY) & (F.col("location_key") != UNKNOWN_KEY))
    quarter = F.floor(month_number(F.col("file_date_key")) / 3).cast("int")
    counts = facts.groupBy("district_key", "location_key", quarter.alias("q")).agg(F.count(F.lit(1)).alias("notices"))
    # Each count stands once for itself and once for the past of each of the next four quarters.
    shifted = counts.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(4))))
    own = F.sum(F.when(F.col("later") == 0, F.col("notices")))
    past = F.coalesce(F.sum(F.when(F.col("later") > 0, F.col("notices"))), F.lit(0)) / 4
    compared = shifted.groupBy("district_key", "location_key", (F.col("q") + F.col("later")).alias("q")).agg(own.alias("notices"), past.alias("past_mean"))
    start = facts.agg(F.min(quarter).alias("start"))
    risen = compared.where(F.col("notices") > F.col("past_mean")).join(F.broadcast(start), F.col("q") >= F.col("start") + 4)
    risen = risen.withColumn("rise", F.col("notices") - F.col("past_mean")).join(star["dim_location"], "location_key")
    order = [F.desc("rise"), F.desc("notices"), F.asc("city"), F.asc("state"), F.asc("zip_code")]
    # The limit on the rank lets Spark drop all but the first rows of a district and quarter before the shuffle.
    ranked = risen.withColumn("rank", F.row_number().over(Window.partitionBy("district_key", "q").orderBy(*order))).where(F.col("rank") <= top)
    label = F.format_string("%04d/Q%d", F.floor(F.col("q") / 4), F.col("q") % 4 + 1)
    return ranked.join(F.broadcast(star["dim_district"].select("district_key", "district")), "district_key").select(
        "district", label.alias("quarter"), "rank", "city", "state", "zip_code", "notices", "past_mean", "rise"
    )


# Months after filing in which the source still gains notices, and the months that its habits are taken from.
LATE_MONTHS, PAST_MONTHS = 6, 24


def nowcast_recent_months(current: DataFrame, landed_at: dt.datetime) -> DataFrame:
    """What the counts of the six months before ``landed_at`` will come to when all notices have arrived.

    Each month's count grows by the factors by which the counts of earlier months grew from one
    month after filing to the next.  One pass over the notices gives all sums.
    """
    last = landed_at.year * 12 + landed_at.month - 2
    key = date_key(F.col("file_date"))
    dated = current.where(key != UNKNOWN_KEY).select(month_number(key).alias("m"), (F.year("created_at") * 12 + F.month("created_at") - 1).alias("created"))
    delay = F.col("created") - F.col("m")

    def held(first: int, until: int, months: int) -> F.Column:
        return F.count_if(F.col("m").between(first, until) & (F.greatest(delay, F.lit(0)) <= months))

    pairs = {d: [held(last - d - PAST_MONTHS + 1, last - d, late) for late in (d, d - 1)] for d in range(1, LATE_MONTHS + 1)}
    sums = dated.agg(
        *(c.alias(f"{name}{d}") for d, pair in pairs.items() for name, c in zip(("after", "before"), pair, strict=True)),
        *(held(last - k, last - k, k).alias(f"seen{k}") for k in range(LATE_MONTHS)),
    )
    growth = {d: F.when(F.col(f"before{d}") > 0, F.col(f"after{d}") / F.col(f"before{d}")).otherwise(1.0) for d in pairs}
    rows = []
    for k in range(LATE_MONTHS):
        factors = [growth[d] for d in range(k + 1, LATE_MONTHS + 1)]
        estimate = math.prod(factors, start=F.col(f"seen{k}").cast("double"))
        rows.append(F.struct(month_label(F.lit(last - k)).alias("year_month"), F.col(f"seen{k}").alias("observed"), estimate.alias("estimate")))
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
