"""Surrogate keys and unknown members.

New members get dense positive keys after the current maximum, numbered in
ascending (binary) order of their natural key, so a rerun numbers the same
members the same way.  Existing keys never change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.storage import cut_lineage


def max_key(df: DataFrame, key_col: str) -> int:
    """Greatest positive key of a dimension; 0 when it has none."""
    value = df.agg(F.max(F.col(key_col))).first()[0]
    return max(int(value or 0), 0)


def number_members(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    key_col: str,
    start: int = 0,
    bounded: bool = True,
) -> DataFrame:
    """Add ``key_col`` = start+1, start+2, ... in ascending order of ``order_cols``.

    ``order_cols`` must identify a row.  ``bounded`` members (census areas,
    reason sets: at most 2^19) are numbered by one global window.  An
    unbounded dimension is range-partitioned, numbered within partitions and
    shifted by the counts of the partitions before it, so no single task
    sees all members.
    """
    if bounded:
        w = Window.orderBy(*order_cols)
        return df.withColumn(key_col, (F.row_number().over(w) + F.lit(start)).cast("int"))
    spark = df.sparkSession
    ranged = cut_lineage(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # One row per partition: bounded by the partition count, not the data.
    parts = (
        ranged.groupBy("_pid")
        .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .orderBy("_pid")
        .collect()
    )
    offsets, running = [], start
    for row in parts:
        offsets.append((row["_pid"], row["_first"], running))
        running += row["_n"]
    off = spark.createDataFrame(offsets, "_pid int, _first long, _offset long")
    return (
        ranged.join(F.broadcast(off), "_pid")
        .withColumn(key_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def with_unknown(members: DataFrame, unknown: dict) -> DataFrame:
    """Prepend the unknown member; columns it does not name are NULL."""
    spark = members.sparkSession
    fields = [f for f in members.schema.fields]
    row = tuple(unknown.get(f.name) for f in fields)
    sentinel = spark.createDataFrame([row], members.schema)
    return sentinel.unionByName(members)
