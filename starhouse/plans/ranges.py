"""Tables stored by ranges of their key, so that a load rewrites only the ranges it touches.

A version's manifest lists the ranges of such a table in key order: the lowest key, the folder and
the rows of each.  A load finds the ranges that its keys fall into, rewrites those and
points at the folders of the others.  A range that would outgrow twice the wanted size is cut
into even pieces on the way.  Ids that grow with time make daily loads touch few ranges.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Rows of one range when it is cut: about 100 MB of facts.
RANGE_ROWS = 1_000_000
RANGE = "key_range"


@dataclass(frozen=True)
class KeyRange:
    """A folder with the rows whose keys lie from ``low`` (None: from the smallest) to the next range."""

    low: str | None
    path: str
    rows: int


@dataclass
class RangedRows:
    """What a load writes of a table: new rows by range, and the ranges it leaves as they are."""

    rows: DataFrame
    key: str
    bounds: list[str]
    kept: list[KeyRange]
    empty: bool

    def write(self, path: str) -> list[KeyRange]:
        """Write the rows below ``path``, one folder a range; all ranges of the table in key order."""
        spark, schema = self.rows.sparkSession, self.rows.schema
        if self.empty or not self.bounds:
            folder = f"{path}/{RANGE}=0"
            self.rows.write.mode("overwrite").parquet(folder)
            made = {0: spark.read.schema(schema).parquet(folder).count()}
        else:
            ranged = self.rows.withColumn(RANGE, range_of(F.col(self.key), self.bounds)).repartition(RANGE)
            # No marker file beside the ranges, since each can be removed on its own.
            unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
            ranged.write.mode("overwrite").options(**unmarked).partitionBy(RANGE).parquet(path)
            written = spark.read.schema(StructType([*schema, StructField(RANGE, IntegerType())])).parquet(path)
            made = dict(map(tuple, written.groupBy(RANGE).count().collect()))
        new = [KeyRange(self.bounds[i - 1] if i else None, f"{path}/{RANGE}={i}", n) for i, n in made.items() if n or not self.kept]
        every = sorted([*self.kept, *new], key=lambda r: (r.low is not None, r.low or ""))
        return [replace(r, low=r.low if i else None) for i, r in enumerate(every)]


def range_of(key: Column, bounds: list[str]) -> Column:
    """How many of the ascending ``bounds`` are not above the key, by binary search."""
    if not bounds:
        return F.lit(0)
    lows = F.array(*map(F.lit, bounds))
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]

    def step(at: Column, width: Column) -> Column:
        return F.when(F.try_element_at(lows, at + width) <= key, at + width).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def cut_points(keys: DataFrame, key: str, pieces: int) -> list[str]:
    """The smallest key of each of about ``pieces`` even parts: one value a part."""
    parts = keys.select(key).repartitionByRange(pieces, key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("low"))
    return sorted(r.low for r in parts.collect() if r.low is not None)


def upsert_ranges(held: list[KeyRange], rows: DataFrame, keys: DataFrame, key: str, wanted: int = RANGE_ROWS) -> RangedRows:
    """Replace the rows with the given ``keys`` by ``rows``, which hold no other keys.

    ``held`` are the table's ranges (none for a new table).  ``keys`` is read several times and should
    be materialised; repeated keys do no harm.  Only the folders of touched ranges are read.
    """
    bounds = [r.low for r in held[1:]]
    own = range_of(F.col(key), bounds)
    # One row per touched range: bounded by the number of ranges.
    coming = {r[0]: r[1] for r in keys.groupBy(own.alias(RANGE)).agg(F.count("*")).collect()}

    def stored(numbers: list[int]) -> DataFrame:
        paths = [held[i].path for i in numbers]
        reader = rows.sparkSession.read.schema(rows.schema)
        return reader.parquet(*paths) if paths else rows.sparkSession.createDataFrame([], rows.schema)

    total = {i: n + (held[i].rows if held else 0) for i, n in coming.items()}
    crowded = [i for i, n in total.items() if n > 2 * wanted]
    if crowded:
        pieces = sum(-(-total[i] // wanted) for i in crowded)
        inside = keys.select(key).where(own.isin(crowded)).unionByName(stored(crowded if held else []).select(key))
        bounds = sorted({*bounds, *cut_points(inside, key, pieces)[1:]})
    touched = sorted(coming) if held else []
    if touched:
        rows = stored(touched).join(keys.select(key), key, "left_anti").unionByName(rows)
    return RangedRows(rows, key, bounds, [r for i, r in enumerate(held) if i not in coming], not coming)
