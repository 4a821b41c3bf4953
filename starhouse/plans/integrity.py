"""Checks over a built star: invariants and lookup misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.reasons import mask_keys
from starhouse.model import UNKNOWN_KEY
from starhouse.operators.reasons import bridge_to_sets, with_reason_mask

FK_RULES = [
    ("location_fk", "location_key", "dim_location", "location_key"),
    ("district_fk", "district_key", "dim_district", "district_key"),
    ("neighborhood_fk", "neighborhood_key", "dim_neighborhood", "neighborhood_key"),
    ("reason_group_fk", "reason_group_key", "br_reason_group", "reason_group_key"),
    ("file_date_fk", "file_date_key", "dim_date", "date_key"),
    ("constraints_date_fk", "constraints_date_key", "dim_date", "date_key"),
]


def star_integrity(star: dict[str, DataFrame], current: DataFrame) -> DataFrame:
    """One row per rule with its violation count; all zero on a correct star."""
    spark = current.sparkSession
    facts = star["fact_evictions"]
    counts: list[DataFrame] = []
    repeated = (
        facts.groupBy("eviction_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
    )
    counts.append(repeated.select(F.lit("fact_key_unique").alias("rule"), "violations"))
    for rule, fk, dim, key in FK_RULES:
        keys = star[dim].select(F.col(key).alias(fk)).distinct()
        missing = facts.join(keys, fk, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
        counts.append(missing.select(F.lit(rule).alias("rule"), "violations"))
    sets = bridge_to_sets(star["br_reason_group"])
    shared = (
        sets.groupBy("rk_array")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
    )
    counts.append(shared.select(F.lit("bridge_groups_distinct").alias("rule"), "violations"))
    flags = with_reason_mask(current).select(
        F.col("eviction_id").alias("eviction_key"), mask_keys(F.col("reason_mask")).alias("flag_keys")
    )
    roundtrip = (
        facts.select("eviction_key", "reason_group_key")
        .join(flags, "eviction_key")
        .join(sets.select("reason_group_key", "rk_array"), "reason_group_key", "left")
        .where(F.col("rk_array").isNull() | (F.col("rk_array") != F.col("flag_keys")))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    counts.append(roundtrip.select(F.lit("bridge_roundtrip").alias("rule"), "violations"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("rule", F.col("violations").cast("bigint"))


def lookup_misses(facts: DataFrame, current: DataFrame) -> DataFrame:
    """Raw values whose lookup fell back to the unknown key, with notice counts."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    joined = facts.join(
        current.select(
            F.col("eviction_id").alias("eviction_key"),
            "supervisor_district",
            "neighborhood",
            "file_date",
            "constraints_date",
        ),
        "eviction_key",
    )
    cells = F.explode(
        F.array(
            F.struct(
                F.lit("district").alias("dimension"),
                F.col("supervisor_district").alias("raw_value"),
                (F.col("district_key") == UNKNOWN_KEY).alias("miss"),
            ),
            F.struct(
                F.lit("neighborhood").alias("dimension"),
                F.col("neighborhood").alias("raw_value"),
                (F.col("neighborhood_key") == UNKNOWN_KEY).alias("miss"),
            ),
            F.struct(
                F.lit("file_date").alias("dimension"),
                F.date_format("file_date", fmt).alias("raw_value"),
                (F.col("file_date_key") == UNKNOWN_KEY).alias("miss"),
            ),
            F.struct(
                F.lit("constraints_date").alias("dimension"),
                F.date_format("constraints_date", fmt).alias("raw_value"),
                (F.col("constraints_date_key") == UNKNOWN_KEY).alias("miss"),
            ),
        )
    )
    return (
        joined.select(cells.alias("c"))
        .where("c.miss")
        .groupBy(F.col("c.dimension").alias("dimension"), F.col("c.raw_value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("notices"))
    )
