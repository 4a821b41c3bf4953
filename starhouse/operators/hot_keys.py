"""Lookups whose key can be hot: a few values may hold most of the rows.

The heavy keys are counted first.  At most ``1 / share`` keys can each hold ``share`` of the rows,
so their members are few and are broadcast.  Rows with such a key no longer need the shuffled
join and are spread evenly over its tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starhouse.storage import observed

SHARE = 0.01


def heavy_members(rows: DataFrame, members: DataFrame, keys: list[str], share: float = SHARE) -> DataFrame | None:
    """The members whose key holds at least ``share`` of the rows; None if no key does."""
    total = Observation("rows_by_key")
    counts = rows.observe(total, F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc()).limit(int(1 / share)).collect()
    if not top:
        return None
    got = observed(total)
    least = share * (got["n"] if got else rows.count())
    heavy = [tuple(r)[:-1] for r in top if r["_n"] >= least]
    if not heavy:
        return None
    wanted = rows.sparkSession.createDataFrame(heavy, rows.select(*keys).schema)
    return members.join(F.broadcast(wanted), keys, "left_semi")


def lookup(rows: DataFrame, members: DataFrame, keys: list[str], value: str, spread: Column, heavy: DataFrame | None = None) -> DataFrame:
    """Left join that adds ``value`` of the member with the same ``keys``, NULL if there is none.

    ``heavy`` are the members of heavy keys (see :func:`heavy_members`); ``spread`` is any
    expression that differs between rows.
    """
    if heavy is None:
        return rows.join(members.select(*keys, value), keys, "left")
    found = rows.join(F.broadcast(heavy.select(*keys, F.col(value).alias("_heavy"))), keys, "left")
    # Rows that are served already get a salt of their own.  The others' is no constant, which
    # the optimiser would take out of the join's keys.
    salted = found.withColumn("_salt", F.when(F.col("_heavy").isNotNull(), F.xxhash64(spread)).otherwise(F.xxhash64(*keys)))
    rest = members.select(*keys, F.col(value).alias("_value"), F.xxhash64(*keys).alias("_salt"))
    joined = salted.join(rest, [*keys, "_salt"], "left")
    return joined.withColumn(value, F.coalesce("_heavy", "_value")).drop("_heavy", "_value", "_salt")
