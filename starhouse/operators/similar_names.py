"""The nearest known names of misspelt ones, by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A name may differ from a known one in a third of its characters.
TOLERANCE = 3


def _pieces(text: Column, most: Column) -> Column:
    """The text cut into ``most`` + 1 even pieces."""
    size = F.char_length(text)
    cut = lambda i: F.floor(i * size / (most + 1)).cast("int")
    return F.transform(F.sequence(F.lit(0), most), lambda i: F.substr(text, cut(i) + 1, cut(i + 1) - cut(i)))


def _grams(text: Column) -> Column:
    """All different substrings of one to three characters."""
    places = F.sequence(F.lit(1), F.char_length(text))
    return F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(*(F.substr(text, i, F.lit(n)) for n in (1, 2, 3))))))


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``name``, the known names at its least edit distance, if that is at most a third of its length.

    ``names`` holds distinct values of ``name``; ``known`` holds ``known_name`` and ``member``, which
    may have several names.  Of a name with at most d changes, at least one of d + 1 pieces is
    unchanged, so only known names that contain one of its pieces are compared: no pair within
    the distance is missed.  Returns ``name``, ``member`` and ``distance``; ties give several rows.
    """
    most = F.floor(F.char_length("name") / TOLERANCE).cast("int")
    wanted = names.where(F.char_length("name") > 0).select("name", most.alias("most"))
    wanted = wanted.select("name", "most", F.explode(_pieces(F.col("name"), F.col("most"))).alias("piece"))
    blocks = known.where(F.char_length("known_name") > 0).select("known_name", "member", F.explode(_grams(F.col("known_name"))).alias("piece"))
    pairs = wanted.join(blocks, "piece").select("name", "most", "known_name", "member").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "known_name")).where("distance <= most")
    near = near.groupBy("name", "member").agg(F.min("distance").alias("distance"))
    least = near.groupBy("name").agg(F.min("distance").alias("distance"))
    return near.join(least, ["name", "distance"]).select("name", "member", "distance")
