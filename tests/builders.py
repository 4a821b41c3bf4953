"""Small made-up notice and census rows for tests (all values invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import CENSUS_RAW_MEASURES, DISTRICT_RAW_SCHEMA, NEIGHBORHOOD_RAW_SCHEMA, REASON_FLAGS

T0 = dt.datetime(2020, 4, 2, 8, 0, 0)


def notice(
    eid: str,
    city=None,
    state=None,
    zip_=None,
    district=None,
    hood=None,
    file_date=None,
    constraints=None,
    flags=(),
    all_null=False,
    raw_id=None,
    updated=T0,
    landed=dt.datetime(2020, 5, 1, 6, 0, 0),
    address=None,
):
    """One landed notice row in table order; unlisted flags are False (all NULL if asked)."""
    flag_values = [None if all_null else (f in flags) for f in REASON_FLAGS]
    return (
        raw_id or f"row-{eid}",
        T0,
        updated,
        eid,
        address or f"{eid} Test St",
        city,
        state,
        zip_,
        file_date,
        *flag_values,
        constraints,
        district,
        hood,
        landed,
    )


def census_row(name, *, alt=None, population=None, households=None, neighborhood=False):
    measures = {m: None for m in CENSUS_RAW_MEASURES}
    measures["population"] = population
    measures["households"] = households
    head = (name, alt) if neighborhood else (name,)
    return head + tuple(measures[m] for m in CENSUS_RAW_MEASURES)


def districts(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([census_row(*r[:1], **r[1]) for r in rows], DISTRICT_RAW_SCHEMA)


def neighborhoods(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(
        [census_row(acs, alt=db, neighborhood=True) for acs, db in pairs], NEIGHBORHOOD_RAW_SCHEMA
    )


def d(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
