"""Data checks.  Each builds a report DataFrame; a thin wrapper raises on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.model import REQUIRED_NOTICE_COLUMNS


class CheckFailed(ValueError):
    """A load-time data check did not pass."""


def required_fields_report(df: DataFrame, columns: Sequence[str] = REQUIRED_NOTICE_COLUMNS) -> DataFrame:
    """One row per required column: NULL row count (over all rows) and pass flag.

    All columns are counted in one pass.
    """
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                for c in columns
            ]
        )
    )
    return counts.select(rows.alias("r")).select(
        "r.column_name", "r.null_rows", (F.col("r.null_rows") == 0).alias("passes")
    )


def require_fields(df: DataFrame, columns: Sequence[str] = REQUIRED_NOTICE_COLUMNS) -> None:
    """Raise when a required column holds a NULL."""
    failed = required_fields_report(df, columns).where(~F.col("passes")).collect()
    if failed:
        detail = ", ".join(f"{r['column_name']}={r['null_rows']}" for r in failed)
        raise CheckFailed(f"required fields missing: {detail}")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, and NULL keys.

    ``occurrences`` counts rows with the key, exact repeats included, and
    ``distinct_rows`` the distinct full rows among them.
    """
    keys = list(keys)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
        )
        .where((F.col("occurrences") > 1) | has_null)
    )


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    bad = duplicate_keys(df, keys).limit(5).collect()
    if bad:
        raise CheckFailed(f"{what}: repeated or NULL key {list(keys)}: {bad}")
