"""Reports that compare reasons over time, areas and census measures.

As in :mod:`starhouse.plans.analytics`, facts are reduced to counts first,
and only those counts meet the small dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import key_to_date, year_month
from starhouse.model import CENSUS_MEASURES, UNKNOWN, UNKNOWN_KEY
from starhouse.plans.analytics import Star, band_label, reason_members

INCOME_BANDS = (0, 50000, 100000, 150000)


def dashboard_feed(star: Star, start: dt.date) -> DataFrame:
    """Notices per month since ``start``, in total and by reason, district, neighborhood and income band.

    Every member counted at least once has a row for every month from the
    month of ``start`` to the last one with notices.
    """
    facts = star["fact_evictions"].where(F.col("file_date_key") >= int(start.strftime("%Y%m%d")))
    counts = (
        facts.groupBy(F.trunc(key_to_date(F.col("file_date_key")), "month").alias("month"), "reason_group_key", "district_key", "neighborhood_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .cache()
    )
    last = counts.agg(F.max("month")).first()[0]
    areas = star["dim_neighborhood"].select("neighborhood_key", "neighborhood", band_label(F.col("median_household_income"), INCOME_BANDS).alias("income"))
    named = counts.join(F.broadcast(star["dim_district"].select("district_key", "district")), "district_key", "left").join(
        F.broadcast(areas), "neighborhood_key", "left"
    )
    subjects = F.array(
        F.struct(F.lit("all").alias("subject"), F.lit("all").alias("member")),
        *[F.struct(F.lit(c).alias("subject"), F.coalesce(c, F.lit(UNKNOWN)).alias("member")) for c in ("district", "neighborhood", "income")],
    )
    reasons = counts.join(reason_members(star), "reason_group_key").select(F.lit("reason").alias("subject"), F.col("reason_desc").alias("member"), "month", "n")
    found = (
        named.select(F.explode(subjects).alias("s"), "month", "n")
        .select("s.subject", "s.member", "month", "n")
        .unionByName(reasons)
        .groupBy("subject", "member", "month")
        .agg(F.sum("n").alias("notices"))
    )
    months = F.sequence(F.lit(start.replace(day=1)), F.lit(last or start.replace(day=1)).cast("date"), F.expr("interval 1 month"))
    every = found.select("subject", "member").distinct().withColumn("month", F.explode(months))
    return every.join(found, ["subject", "member", "month"], "left").select(
        "subject", "member", year_month(F.col("month")).alias("year_month"), F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices")
    )


def reason_mix_yearly_change(star: Star) -> DataFrame:
    """Share of each district's notices citing a reason per filing year, against the year before.

    A positive ``change`` means that the cause grows.
    """
    year = F.floor(F.col("file_date_key") / 10000).cast("int").alias("year")
    dated = star["fact_evictions"].where(F.col("file_date_key") != UNKNOWN_KEY)
    counts = dated.groupBy("district_key", "reason_group_key", year).agg(F.count(F.lit(1)).alias("n")).cache()
    totals = counts.groupBy("district_key", "year").agg(F.sum("n").alias("total"))
    cited = counts.join(reason_members(star), "reason_group_key").groupBy("district_key", "reason_desc", "year").agg(F.sum("n").alias("notices"))
    after = F.col("year") + 1
    rows = cited.select("district_key", "reason_desc", "year").union(cited.select("district_key", "reason_desc", after)).distinct()
    joined = (
        rows.join(totals, ["district_key", "year"])
        .join(cited, ["district_key", "reason_desc", "year"], "left")
        .join(totals.select("district_key", after.alias("year"), F.col("total").alias("prev_total")), ["district_key", "year"], "left")
        .join(cited.select("district_key", "reason_desc", after.alias("year"), F.col("notices").alias("prev")), ["district_key", "reason_desc", "year"], "left")
        .join(F.broadcast(star["dim_district"].select("district_key", "district")), "district_key", "left")
    )
    share = F.coalesce("notices", F.lit(0)) / F.col("total")
    prev_share = F.when(F.col("prev_total").isNotNull(), F.coalesce("prev", F.lit(0)) / F.col("prev_total"))
    return joined.select(
        F.coalesce("district", F.lit(UNKNOWN)).alias("district"),
        "reason_desc",
        "year",
        F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices"),
        share.alias("share"),
        prev_share.alias("prev_share"),
        (share - prev_share).alias("change"),
    )


def reason_demographics(star: Star) -> DataFrame:
    """Correlation of each census measure with each reason's notices per 1,000 households, over neighborhoods."""
    facts = star["fact_evictions"].groupBy("neighborhood_key", "reason_group_key").agg(F.count(F.lit(1)).alias("n"))
    cited = facts.join(reason_members(star), "reason_group_key").select("neighborhood_key", "reason_desc", "n")
    cited = cited.unionByName(facts.select("neighborhood_key", F.lit("All").alias("reason_desc"), "n"))
    cited = cited.groupBy("neighborhood_key", "reason_desc").agg(F.sum("n").alias("n"))
    areas = star["dim_neighborhood"].where((F.col("neighborhood_key") != UNKNOWN_KEY) & (F.col("households") > 0))
    reasons = [r[0] for r in star["dim_reason"].select("reason_desc").collect()] + ["All"]  # 21 names
    measures = [name for _, name, _ in CENSUS_MEASURES]
    listed = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    grid = areas.select("neighborhood_key", "households", listed.alias("measures"), F.explode(F.array(*map(F.lit, reasons))).alias("reason_desc"))
    rated = grid.join(cited, ["neighborhood_key", "reason_desc"], "left").select(
        "reason_desc", (F.coalesce("n", F.lit(0)) * 1000.0 / F.col("households")).alias("rate"), F.explode("measures").alias("m")
    )
    known = F.col("m.value").isNotNull()
    rate, value = F.when(known, F.col("rate")), F.col("m.value")
    varies = (F.count(value) >= 3) & (F.min(rate) < F.max(rate)) & (F.min(value) < F.max(value))
    return rated.groupBy("reason_desc", F.col("m.measure").alias("measure")).agg(
        F.count(value).alias("areas"), F.when(varies, F.corr(value, rate)).alias("correlation")
    )
