"""Version selection over landed notice records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import ntz_lit

LATEST_ORDER = ("updated_at", "raw_id", "landed_at")


def keep_latest(
    df: DataFrame,
    key: str | Sequence[str] = "eviction_id",
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` tuple.

    ``key`` may name several columns; the first must be non-NULL.  Rows
    equal in ``order`` are copies, so the pick is deterministic.  The choice
    is a ``max`` over a struct led by the order columns; it is aggregated
    map-side first, so a key holding a large share of the rows never lands
    whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [c for c in order if c in df.columns and c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = (
        df.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(*order, *rest)).alias("_row"))
    )
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in order + rest]).select(
        *df.columns
    )


def latest_with_counts(df: DataFrame, key: str = "eviction_id") -> DataFrame:
    """:func:`keep_latest` plus ``versions`` (distinct updated_at) and ``raw_ids``."""
    order = [c for c in LATEST_ORDER if c in df.columns]
    rest = [c for c in df.columns if c != key and c not in order]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(F.struct(*order, *rest)).alias("_row"),
            F.count_distinct("updated_at").alias("versions"),
            F.count_distinct("raw_id").alias("raw_ids"),
        )
    )
    return picked.select(
        key, *[F.col("_row." + c).alias(c) for c in order + rest], "versions", "raw_ids"
    )


def lookback_cutoff(as_of: dt.date, days: int) -> dt.datetime:
    """Midnight starting the day ``days`` before ``as_of``."""
    return dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())


def lookback_filter(
    df: DataFrame, as_of: dt.date | None, days: int | None = 31
) -> DataFrame:
    """Rows created or updated strictly after the cutoff; ``None`` means no filter."""
    if as_of is None or days is None:
        return df
    cutoff = ntz_lit(lookback_cutoff(as_of, days))
    return df.where((F.col("created_at") > cutoff) | (F.col("updated_at") > cutoff))


def first_landing(df: DataFrame) -> DataFrame:
    """Rows of the earliest ``landed_at`` (the complete snapshot)."""
    first = df.agg(F.min("landed_at")).first()[0]
    return df.where(F.col("landed_at") == ntz_lit(first))


def later_landings(df: DataFrame) -> DataFrame:
    """Rows landed after the earliest ``landed_at`` (the change batches)."""
    first = df.agg(F.min("landed_at")).first()[0]
    return df.where(F.col("landed_at") > ntz_lit(first))
