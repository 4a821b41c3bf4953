"""Census, location and reason dimensions: builds and type-1 maintenance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.casts import cast_ok, strict_value
from starhouse.functions.text import triple_part
from starhouse.model import (
    CENSUS_MEASURES,
    DIM_REASON_SCHEMA,
    REASONS,
    UNKNOWN,
    UNKNOWN_KEY,
)
from starhouse.operators.keys import max_key, number_members, with_unknown

# Snapshot sequence number of a row when several snapshots are applied at once.
SEQ = "_seq"


class CensusError(ValueError):
    """A census file that must not be loaded."""


def census_cast_errors(raw: DataFrame, table_name: str, name_col: str) -> DataFrame:
    """One row per census cell that does not cast strictly to its target type."""
    cells = raw.select(
        F.col(name_col).alias("area_name"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"),
                        F.col(col).alias("raw_value"),
                        cast_ok(F.col(col), typ).alias("ok"),
                    )
                    for col, _, typ in CENSUS_MEASURES
                ]
            )
        ).alias("c"),
    )
    return cells.where(~F.col("c.ok")).select(
        F.lit(table_name).alias("table_name"),
        "area_name",
        F.col("c.column_name").alias("column_name"),
        F.col("c.raw_value").alias("raw_value"),
    )


def census_name_problems(raw: DataFrame, name_col: str) -> DataFrame:
    """Area names that are NULL, repeated or the reserved unknown name."""
    return (
        raw.groupBy(name_col)
        .count()
        .where(
            F.col(name_col).isNull() | (F.col("count") > 1) | (F.col(name_col) == F.lit(UNKNOWN))
        )
    )


def validate_census(raw: DataFrame, table_name: str, name_col: str) -> None:
    """Raise on a bad name or an unparsable measure.  Census files are small."""
    names = census_name_problems(raw, name_col).limit(20).collect()
    if names:
        raise CensusError(f"{table_name}: bad or repeated {name_col}: {names}")
    errors = census_cast_errors(raw, table_name, name_col).limit(20).collect()
    if errors:
        raise CensusError(f"{table_name}: measures that do not cast: {errors}")


def typed_census(raw: DataFrame, name_cols: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename and strictly cast the 18 measures; ``name_cols`` are (raw, new) names."""
    return raw.select(
        *[F.col(src).alias(dst) for src, dst in name_cols],
        *[strict_value(F.col(src), typ).alias(dst) for src, dst, typ in CENSUS_MEASURES],
    )


DISTRICT_NAMES = [("district", "district")]
NEIGHBORHOOD_NAMES = [("acs_name", "neighborhood"), ("db_name", "neighborhood_alt_name")]


def district_source(raw: DataFrame) -> DataFrame:
    validate_census(raw, "district_census", "district")
    return typed_census(raw, DISTRICT_NAMES)


def neighborhood_source(raw: DataFrame) -> DataFrame:
    validate_census(raw, "neighborhood_census", "acs_name")
    return typed_census(raw, NEIGHBORHOOD_NAMES)


def _census_dim(source: DataFrame, key_col: str, name_col: str) -> DataFrame:
    keyed = number_members(source, [name_col], key_col)
    keyed = keyed.select(key_col, *source.columns)
    return with_unknown(keyed, {key_col: UNKNOWN_KEY, name_col: UNKNOWN})


def build_dim_district(raw: DataFrame) -> DataFrame:
    """District dimension keyed 1..n by district name, plus the unknown member."""
    return _census_dim(district_source(raw), "district_key", "district")


def build_dim_neighborhood(raw: DataFrame) -> DataFrame:
    """Neighborhood dimension keyed 1..n by official name, plus the unknown member."""
    return _census_dim(neighborhood_source(raw), "neighborhood_key", "neighborhood")


def upsert_by_name(
    target: DataFrame,
    source: DataFrame,
    key_col: str,
    name_col: str,
    validated: bool = False,
    start: int | None = None,
) -> DataFrame:
    """Type-1 upsert by natural name.

    A matched name keeps its key and takes every source attribute, NULLs
    included; a new name gets the next key in binary name order; a name
    missing from the source stays as it is; the unknown member never changes.
    ``validated`` sources have passed :func:`validate_census` already;
    ``start`` is the target's greatest key when the caller knows it.
    """
    if not validated:
        problems = census_name_problems(source, name_col).limit(5).collect()
        if problems:
            raise CensusError(f"source {name_col} NULL, repeated or {UNKNOWN!r}: {problems}")
    keys = target.where(F.col(key_col) != UNKNOWN_KEY).select(key_col, name_col)
    matched = source.join(keys, name_col, "inner")
    if start is None:
        start = max_key(target, key_col)
    fresh = number_members(source.join(keys, name_col, "left_anti"), [name_col], key_col, start=start)
    kept = target.join(source.select(name_col), name_col, "left_anti")
    cols = target.columns
    return kept.select(cols).unionByName(matched.select(cols)).unionByName(fresh.select(cols))


def location_triples(notices: DataFrame) -> DataFrame:
    """Distinct (city, state, zip_code) with NULL parts read as 'Unknown'.

    The all-'Unknown' triple is the unknown member and is left out.  When the
    notices span several snapshots (column ``_seq``), each triple carries the
    first snapshot it appears in.
    """
    parts = [
        triple_part(F.col("city")).alias("city"),
        triple_part(F.col("state")).alias("state"),
        triple_part(F.col("zip")).alias("zip_code"),
    ]
    if SEQ in notices.columns:
        # Several snapshots at once: keep the first snapshot each triple appears in.
        triples = notices.groupBy(*parts).agg(F.min(SEQ).alias(SEQ))
    else:
        triples = notices.select(*parts).distinct()
    return triples.where(
        ~((F.col("city") == UNKNOWN) & (F.col("state") == UNKNOWN) & (F.col("zip_code") == UNKNOWN))
    )


LOCATION_ORDER = ["city", "state", "zip_code"]


def build_dim_location(notices: DataFrame) -> DataFrame:
    """Location dimension keyed 1..n in binary order of the triple, plus -1."""
    keyed = number_members(location_triples(notices), LOCATION_ORDER, "location_key", bounded=False)
    keyed = keyed.select("location_key", *LOCATION_ORDER)
    return with_unknown(
        keyed, {"location_key": UNKNOWN_KEY, "city": UNKNOWN, "state": UNKNOWN, "zip_code": UNKNOWN}
    )


def new_locations(previous: DataFrame, notices: DataFrame, start: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Triples of ``notices`` the dimension lacks, keyed after its maximum (or ``start``).

    With ``keep=[SEQ]`` each member carries the first snapshot that it appears in.
    """
    unseen = location_triples(notices).join(
        previous.select(*LOCATION_ORDER), LOCATION_ORDER, "left_anti"
    )
    if start is None:
        start = max_key(previous, "location_key")
    # Members of an earlier snapshot are numbered before those of a later one.
    order = ([SEQ] if SEQ in unseen.columns else []) + LOCATION_ORDER
    keyed = number_members(unseen, order, "location_key", start=start, bounded=False)
    return keyed.select("location_key", *LOCATION_ORDER, *keep)


def extend_location(previous: DataFrame, notices: DataFrame) -> DataFrame:
    """The dimension plus members first seen in ``notices``; old keys unchanged."""
    return previous.unionByName(new_locations(previous, notices))


def build_dim_reason(spark: SparkSession) -> DataFrame:
    """The fixed reason dimension: 19 reasons keyed 1..19 plus the unknown reason."""
    rows = [(UNKNOWN_KEY, UNKNOWN, UNKNOWN)] + [(k, c, d) for k, c, d in REASONS]
    return spark.createDataFrame(rows, DIM_REASON_SCHEMA)
