"""Small monthly summaries that answer questions about any period without the notices.

Exact numbers of distinct addresses come from bitmaps: every address has a number, and a month
and district keeps one bit for each address with a notice.  Estimates for whole periods come from
mergeable sketches, a few kilobytes a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse import storage
from starhouse.functions.text import address_key
from starhouse.model import UNKNOWN_KEY
from starhouse.operators.keys import number_members

ALL_DISTRICTS = "All"
SPAN = 12
# 2^14 registers: a standard error of 0.8 % of the distinct count.
ADDRESS_SKETCH = 14
# Ranks within about 0.4 % of the number of notices.
LAG_SKETCH = 800


def month_number(date_key: Column) -> Column:
    """Months since year 0 of a yyyymmdd key."""
    return (F.floor(date_key / 10000) * 12 + F.floor(date_key / 100) % 100 - 1).cast("int")


def month_label(number: Column) -> Column:
    return F.format_string("%04d/%02d", F.floor(number / 12), number % 12 + 1)


def address_bitmaps(facts: DataFrame) -> DataFrame:
    """Per month and district: the notices, and the addresses as bits.

    Returns ``district_key``, ``month``, ``bucket``, ``addresses`` (the bits of the addresses that
    are numbered into this bucket) and ``notices`` (in bucket 0, which has no bits).
    """
    dated = facts.where(F.col("file_date_key") != UNKNOWN_KEY).select(
        "district_key", month_number(F.col("file_date_key")).alias("month"), address_key(F.col("street_address")).alias("address")
    )
    seen = storage.cut_lineage(dated.groupBy("district_key", "month", "address").agg(F.count(F.lit(1)).alias("notices")))
    addresses = seen.where("address is not null").select("address").distinct()
    numbered = seen.join(number_members(addresses, ["address"], "id", bounded=False), "address")
    bits = numbered.groupBy("district_key", "month", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("addresses"), F.lit(0).cast("long").alias("notices")
    )
    counts = seen.groupBy("district_key", "month").agg(F.sum("notices").alias("notices"))
    nothing = F.lit(None).cast("binary").alias("addresses")
    return bits.unionByName(counts.select("district_key", "month", F.lit(0).cast("long").alias("bucket"), nothing, "notices"))


def addresses_in(bitmaps: DataFrame, *groups: str) -> DataFrame:
    """Notices and exact number of different addresses of each group of months and districts."""
    merged = bitmaps.groupBy(*groups, "bucket").agg(F.bitmap_or_agg("addresses").alias("addresses"), F.sum("notices").alias("notices"))
    return _counted(merged, *groups)


def _counted(merged: DataFrame, *groups: str) -> DataFrame:
    bits = F.when(F.col("bucket") > 0, F.bitmap_count("addresses")).otherwise(0)
    return merged.select(*groups, "notices", bits.alias("bits")).groupBy(*groups).agg(F.sum("notices").alias("notices"), F.sum("bits").cast("long").alias("addresses"))


def addresses_affected(star: dict[str, DataFrame], span: int = SPAN) -> DataFrame:
    """Different addresses with notices in the ``span`` months up to each month, per district and overall."""
    bitmaps = storage.stored(address_bitmaps(star["fact_evictions"]), "address-bitmaps")
    first, last = bitmaps.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return bitmaps.sparkSession.createDataFrame([], "district string, year_month string, notices long, addresses long")
    names = F.broadcast(star["dim_district"].select("district_key", "district"))
    columns = ["district", "bucket", "month", "addresses", "notices"]
    named = bitmaps.join(names, "district_key").select(*columns)
    overall = bitmaps.groupBy("bucket", "month").agg(F.bitmap_or_agg("addresses").alias("addresses"), F.sum("notices").alias("notices"))
    named = named.unionByName(overall.withColumn("district", F.lit(ALL_DISTRICTS)).select(*columns))
    # A row without notices for every month, so that months in between get their span too.
    every = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("month")
    grid = named.select("district", "bucket").distinct().select("district", "bucket", every, F.lit(None).cast("binary").alias("addresses"), F.lit(0).cast("long").alias("notices"))
    rows = named.withColumn("asked", F.lit(False)).unionByName(grid.withColumn("asked", F.lit(True)))
    # One district and bucket is at most a row of 4 KB a month, however many notices there are.
    until = Window.partitionBy("district", "bucket").orderBy("month").rangeBetween(1 - span, 0)
    merged = rows.select("district", "bucket", "month", "asked", F.bitmap_or_agg("addresses").over(until).alias("addresses"), F.sum("notices").over(until).alias("notices"))
    counted = _counted(merged.where("asked"), "district", "month")
    return counted.select("district", month_label(F.col("month")).alias("year_month"), "notices", "addresses")


def monthly_sketches(current: DataFrame) -> DataFrame:
    """Per filing month: notices, a sketch of their addresses and one of the days until the source held them."""
    lag = F.datediff(F.to_date("created_at"), F.to_date("file_date")).cast("long")
    address = F.when(F.col("address").isNotNull(), F.xxhash64("address"))
    dated = current.where("file_date is not null")
    return dated.groupBy(F.year("file_date").alias("year"), F.month("file_date").alias("month")).agg(
        F.count(F.lit(1)).alias("notices"), F.hll_sketch_agg(address, ADDRESS_SKETCH).alias("addresses"), F.kll_sketch_agg_bigint(lag, LAG_SKETCH).alias("lags")
    )


def profile(months: DataFrame, period: str) -> DataFrame:
    """Merge monthly sketches per ``period``: notices, distinct addresses, median and 95th percentile of the delay."""
    merged = months.groupBy(period).agg(
        F.sum("notices").alias("notices"), F.hll_union_agg("addresses").alias("addresses"), F.kll_merge_agg_bigint("lags").alias("lags")
    )
    quantile = lambda rank: F.kll_sketch_get_quantile_bigint("lags", F.lit(rank)).cast("int")
    return merged.select(period, "notices", F.hll_sketch_estimate("addresses").alias("addresses"), quantile(0.5).alias("lag_p50"), quantile(0.95).alias("lag_p95"))


def period_profile(current: DataFrame, periods: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Addresses affected and reporting delay per period, from stored monthly sketches alone.

    ``periods`` maps a name to its first and last month (``2021-03``); by default each
    calendar year and ``all``.
    """
    months = storage.stored(monthly_sketches(current), "monthly-sketches")
    if periods is None:
        named = F.array(F.col("year").cast("string"), F.lit("all"))
    else:
        number = F.col("year") * 12 + F.col("month")
        inside = [number.between(*(int(m[:-3]) * 12 + int(m[-2:]) for m in span)) for span in periods.values()]
        named = F.array_compact(F.array(*(F.when(i, F.lit(name)) for name, i in zip(periods, inside, strict=True))))
    return profile(months.withColumn("period", F.explode(named)), "period")
