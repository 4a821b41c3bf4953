"""Nearest points within a distance on the globe, found by cells instead of all pairs."""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.storage import cut_lineage

EARTH_RADIUS = 6_371_000.0  # metres
POINT = ["latitude", "longitude"]
CROWD = 100  # points that the first search may meet around one point
WIDER = 5  # how much wider each further search is
FEW = 20_000  # points whose surroundings are broadcast


def distance(a: str, b: str) -> Column:
    """Metres along the sphere between two struct columns with ``latitude`` and ``longitude``."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(side: float) -> list[Column]:
    """The cube of space that holds a point.  Cubes work alike everywhere, at the poles and the date line too."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(p * EARTH_RADIUS / side).alias(axis) for p, axis in zip(places, "xyz", strict=True)]


def reaches(held: DataFrame, by: str, metres: int) -> list[int]:
    """Growing distances to search, up to ``metres``; the first meets about ``CROWD`` points around a typical one.

    A search costs the points in nine cells, so where points are dense it has to begin near by.
    """
    steps = [metres]
    while steps[0] > 0:
        steps.insert(0, steps[0] // WIDER)
    cells = held.groupBy(by, *_cell(metres + 1)).agg(F.count(F.lit(1)).cast("double").alias("n"))
    typical = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    few = [r for r in steps if 9 * typical * ((r + 1) / (metres + 1)) ** 2 <= CROWD]
    return [r for r in steps if r >= max(few, default=0)]


def candidates(asked: DataFrame, held: DataFrame, by: str, reach: int) -> DataFrame:
    """Pairs of a point ``here`` of ``asked`` and a point ``there`` of ``held``: all within ``reach`` metres, and some beyond."""
    steps = F.array(*[F.struct(*[F.lit(s).alias(f"d{a}") for s, a in zip(step, "xyz", strict=True)]) for step in itertools.product((-1, 0, 1), repeat=3)])
    around = asked.select(by, F.struct(*POINT).alias("here"), *_cell(reach + 1), F.explode(steps).alias("step"))
    around = around.select(by, "here", *[(F.col(a) + F.col(f"step.d{a}")).alias(a) for a in "xyz"])
    if asked.count() <= FEW:
        around = F.broadcast(around)
    return held.select(by, "best", F.struct(*POINT).alias("there"), *_cell(reach + 1)).join(around, [by, "x", "y", "z"])


def nearest(asked: DataFrame, known: DataFrame, by: str, order: str, value: str, metres: int) -> DataFrame:
    """For each distinct point of ``asked`` the ``value`` of the nearest row of ``known`` with the same ``by``.

    Distances are rounded to whole metres and reach up to ``metres``; among equally near rows the smallest ``order``
    wins.  Rows with a NULL or NaN coordinate are ignored.  Both sides shrink to distinct points first,
    so many rows at one place cost no more than one.  The search widens only for points that have found
    nothing yet, so its cost doesn't grow with the number of points within ``metres``.
    """
    real = " and ".join(f"{c} is not null and not isnan({c})" for c in POINT)
    held = cut_lineage(known.where(real).groupBy(by, *POINT).agg(F.min(F.struct(order, value)).alias("best")))
    left = cut_lineage(asked.where(real).select(by, *POINT).distinct())
    parts = []
    for reach in reaches(held, by, metres):
        if parts:
            left = cut_lineage(left.join(parts[-1], [by, *POINT], "left_anti"))
        pairs = candidates(left, held, by, reach).withColumn("metres", F.round(distance("here", "there")))
        found = pairs.where(F.col("metres") <= reach).groupBy(by, "here").agg(F.min(F.struct("metres", "best")).alias("found"))
        parts.append(cut_lineage(found.select(by, "here.latitude", "here.longitude", F.col(f"found.best.{value}").alias(value))))
    return functools.reduce(DataFrame.unionByName, parts)
