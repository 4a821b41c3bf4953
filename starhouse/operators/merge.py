"""Upserts and inserts on immutable tables: each returns the table after the change.

Parquet tables cannot be updated in place, so every maintenance step is a
DataFrame expression over the old table and the change; the caller writes
the result to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with the same key, NULLs included; others stay."""
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key the target lacks; on a conflict the target row wins."""
    keys = list(keys)
    fresh = source.select(*target.columns).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.dropDuplicates(keys))
