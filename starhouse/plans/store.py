"""Versioned star storage on plain Parquet.

Each load writes its tables into a new version folder and commits the
version by writing its manifest last.  Readers only see committed versions,
so a failed or interrupted load leaves the previous output intact, and
switching to the new output is the single manifest write.  A version may
point at an unchanged table of an earlier version, or at single key ranges of
one (see :mod:`starhouse.plans.ranges`), instead of copying them.  It may also
add rows next to those of earlier versions (:class:`AddedRows`).
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse import storage
from starhouse.storage import observed
from starhouse.model import STAR_TABLE_KEYS
from starhouse.operators.current import keep_latest
from starhouse.plans.ranges import RANGE_ROWS, KeyRange, RangedRows

MANIFEST = "_MANIFEST.json"
# Concurrent table writes of one version.
WRITERS = 4

# Surrogate keys whose maximum each version records, so the next load can
# number new members without scanning the dimension.
MAX_KEY_COLUMNS = {
    "dim_district": "district_key",
    "dim_neighborhood": "neighborhood_key",
    "dim_location": "location_key",
    "br_reason_group": "reason_group_key",
}


class PublishError(ValueError):
    """A star that may not be published."""


def key_problem_rows(df: DataFrame, key: str, table: str) -> DataFrame:
    """(table, key value, rows) for NULL or repeated keys of one table."""
    return (
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("key_value").isNull() | (F.col("rows") > 1))
        .select(F.lit(table).alias("table_name"), "key_value", "rows")
    )


# The number of the load that wrote a row, in tables whose later rows replace earlier ones.
LOAD = "load_number"


@dataclass
class AddedRows:
    """Rows written next to those of the previous version, by which the table grows by ``gained`` rows.

    ``new_keys`` is how many surrogate keys they add (by default one a row), numbered without gaps.  With ``replacing`` they take the place of earlier rows with the same key when the table is read, so a
    small load costs its own rows and not the table.
    """

    rows: DataFrame
    gained: int
    new_keys: int | None = None
    replacing: bool = False


def _paths(table: str | list[str]) -> list[str]:
    """The folders of a table as its manifest lists them."""
    return [table] if isinstance(table, str) else table


class StarStore:
    """A folder of star versions, ``<root>/<version>/<table>``; ``range_rows`` sizes the ranges of the fact table."""

    def __init__(self, spark: SparkSession, root: str, range_rows: int = RANGE_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.range_rows = range_rows
        self.written: dict[str, list[str]] = {}  # table folders of the versions published by this object

    def versions(self) -> list[str]:
        """Committed versions in ascending order."""
        names = storage.list_children(self.spark, self.root)
        return [
            n for n in names if storage.exists(self.spark, f"{self.root}/{n}/{MANIFEST}")
        ]

    def latest(self) -> str | None:
        """The newest committed version: one listing, then newest first."""
        for name in reversed(storage.list_children(self.spark, self.root)):
            if storage.exists(self.spark, f"{self.root}/{name}/{MANIFEST}"):
                return name
        return None

    def manifest(self, version: str) -> dict:
        return storage.read_json(self.spark, f"{self.root}/{version}/{MANIFEST}")

    def read(self, version: str | None = None) -> dict[str, DataFrame]:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed star under {self.root}")
        m = self.manifest(version)
        schemas = m.get("schemas", {})
        out = {}
        for name, path in m["tables"].items():
            reader = self.spark.read
            if name in schemas:
                # The recorded schema saves reading Parquet footers.
                schema = T.StructType.fromJson(json.loads(schemas[name]))
                reader = reader.schema(schema)
            if name in m.get("replacing", {}):
                # Rows of the oldest folders have no load number, which sorts first.
                numbered = reader.schema(T.StructType([*schema, T.StructField(LOAD, T.IntegerType())]))
                out[name] = keep_latest(numbered.parquet(*_paths(path)), STAR_TABLE_KEYS[name], [LOAD]).drop(LOAD)
            else:
                out[name] = reader.parquet(*_paths(path))
        return out

    def is_layered(self, version: str, table: str) -> bool:
        """Whether later rows of a table replace earlier ones only when it is read."""
        return table in self.manifest(version).get("replacing", {})

    def ranges(self, version: str, table: str) -> list[KeyRange]:
        """The key ranges of a table; one that was written whole is a single range."""
        m = self.manifest(version)
        if table in m.get("ranges", {}):
            return [KeyRange(*r) for r in m["ranges"][table]]
        return [KeyRange(None, m["tables"][table], m["counts"][table])]

    def folders(self, version: str) -> set[str]:
        """Every folder that a version reads."""
        m = self.manifest(version)
        return {p for t in [*m["tables"].values(), *m.get("aside", {}).values()] for p in _paths(t)}

    def set_aside(self, version: str | None = None) -> dict[str, DataFrame]:
        """Input rows that a version's load could not use, by reason."""
        m = self.manifest(version or self.latest())
        return {name: self.spark.read.parquet(path) for name, path in m.get("aside", {}).items()}

    def next_version(self) -> str:
        taken = storage.list_children(self.spark, self.root)
        seq = 1 + max([int(n[1:]) for n in taken if n[:1] == "v" and n[1:].isdigit()] or [0])
        return f"v{seq:06d}"

    def publish(
        self,
        tables: dict,
        version: str | None = None,
        check_keys: bool = True,
        info: dict | None = None,
        previous: dict | None = None,
        proven_unique: dict | None = None,
        small: tuple[str, ...] = ("dim_district", "dim_neighborhood", "dim_reason", "dim_date"),
        aside: dict[str, DataFrame] | None = None,
    ) -> str:
        """Write the tables, check their keys, then commit the version.

        Tables are written by concurrent jobs; a callable value is called
        after the others are written and returns a DataFrame or a path.  A path or a
        list of them names an unchanged table of an earlier version, whose
        row count and key maximum come from the ``previous`` manifest.  Row
        counts and key maxima of written tables are observed during the
        writes rather than computed again, and all key checks run as one job.
        ``proven_unique`` maps a table to a callable that, after the writes,
        may prove its keys unique without a check.  :class:`RangedRows` are written
        by key range, next to the ranges they keep, and :class:`AddedRows` next to all that
        the ``previous`` version holds.  The tables ``aside`` belong to the
        version but not to the star.
        """
        version = version or self.next_version()
        base = f"{self.root}/{version}"
        paths, counts, maxima, schemas, ranges, replacing = {}, {}, {}, {}, {}, {}
        fresh: dict[str, str] = {}  # the only folder of a table whose keys need a check
        prev_counts = (previous or {}).get("counts", {})
        prev_max = (previous or {}).get("max_keys", {})
        prev_schemas = (previous or {}).get("schemas", {})
        def reuse(name: str, path: str | list[str]) -> None:
            paths[name] = path
            for src, dst in ((prev_counts, counts), (prev_max, maxima), (prev_schemas, schemas)):
                if name in src:
                    dst[name] = src[name]
            for old, new in (("ranges", ranges), ("replacing", replacing)):
                if name in (previous or {}).get(old, {}):
                    new[name] = previous[old][name]

        def write_ranges(name: str, table: RangedRows) -> None:
            schemas[name] = table.rows.schema.json()
            found = table.write(f"{base}/{name}")
            shared = {r.path for r in table.kept}
            unused = [f"{base}/{name}"] if table.empty and shared else []
            self.written.setdefault(version, []).extend(unused + [r.path for r in found if r.path not in shared])
            ranges[name] = [[r.low, r.path, r.rows] for r in found]
            paths[name] = [r.path for r in found]
            counts[name] = sum(r.rows for r in found)

        def add_rows(name: str, table: AddedRows) -> None:
            reuse(name, previous["tables"][name])
            rows, path = table.rows, f"{base}/{name}"
            if table.replacing:
                replacing[name] = replacing.get(name, 0) + 1
                rows = rows.withColumn(LOAD, F.lit(replacing[name]))
            rows.write.mode("overwrite").parquet(path)
            self.written.setdefault(version, []).append(path)
            paths[name], fresh[name] = [*_paths(paths[name]), path], path
            counts[name] += table.gained
            if name in maxima:
                maxima[name] += table.gained if table.new_keys is None else table.new_keys

        def write(name: str, table: DataFrame | RangedRows | AddedRows) -> None:
            if isinstance(table, RangedRows):
                return write_ranges(name, table)
            if isinstance(table, AddedRows):
                return add_rows(name, table)
            schemas[name] = table.schema.json()
            path = f"{base}/{name}"
            obs = Observation(f"{name}-{version}")
            metrics = [F.count(F.lit(1)).alias("rows")]
            key = MAX_KEY_COLUMNS.get(name)
            if key is not None:
                metrics.append(F.max(key).alias("max_key"))
            out = table.observe(obs, *metrics)
            if name in small:
                # A shuffle, since one task that ran all steps before it would hold the buffers of each of their partitions.
                out = out.repartition(1)
            out.write.mode("overwrite").parquet(path)
            paths[name] = path
            self.written.setdefault(version, []).append(path)
            got = observed(obs)
            if got is None:
                written = self.spark.read.parquet(path)
                got = written.agg(
                    F.count(F.lit(1)).alias("rows"), *([F.max(key).alias("max_key")] if key else [])
                ).first().asDict()
            counts[name] = int(got["rows"])
            if key is not None:
                maxima[name] = max(int(got["max_key"] or 0), 0)

        def write_aside(name: str, rows: DataFrame) -> None:
            set_aside[name] = f"{base}/aside/{name}"
            rows.write.mode("overwrite").parquet(set_aside[name])
            self.written.setdefault(version, []).append(set_aside[name])

        set_aside: dict[str, str] = {}

        def write_all(items: list[tuple[str, object]]) -> None:
            frames = []
            for name, table in items:
                if isinstance(table, str | list):
                    reuse(name, table)
                else:
                    frames.append((name, table))
            # Independent tables are written by concurrent jobs.
            with ThreadPoolExecutor(max_workers=WRITERS) as pool:
                for f in [pool.submit(write, name, table) for name, table in frames]:
                    f.result()

        # Callables decide after the other tables are written (e.g. on their
        # observed counts), so they go second.
        write_all([(n, t) for n, t in tables.items() if not callable(t)])
        later = [(n, t()) for n, t in tables.items() if callable(t)]
        for name, table in later:
            tables[name] = table
        write_all(later)
        for name, rows in (aside or {}).items():
            write_aside(name, rows)
        if check_keys:
            proven = {n for n, proof in (proven_unique or {}).items() if n in paths and proof()}
            checks = [
                key_problem_rows(self.spark.read.parquet(*_paths(fresh.get(name, paths[name]))), key, name)
                for name, key in STAR_TABLE_KEYS.items()
                if key is not None
                and name in paths
                and not isinstance(tables[name], str | list)
                and name not in proven
            ]
            if checks:
                union = checks[0]
                for c in checks[1:]:
                    union = union.unionByName(c)
                bad = union.limit(5).collect()
                if bad:
                    raise PublishError(f"NULL or repeated keys: {bad}")
        storage.write_json(
            self.spark,
            f"{base}/{MANIFEST}",
            {
                "version": version,
                "tables": paths,
                "counts": counts,
                "max_keys": maxima,
                "schemas": schemas,
                "ranges": ranges,
                "replacing": replacing,
                "aside": set_aside,
                "info": info or {},
            },
        )
        return version

    def expire(self, keep: int = 1) -> list[str]:
        """Remove versions older than the ``keep`` newest; returns the removed ones.

        Only versions that this object has published are removed.  A table
        or range folder stays as long as any remaining version reads it.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        versions = self.versions()
        old = [v for v in versions[:-keep] if v in self.written]
        used = {path for v in versions if v not in old for path in self.folders(v)}
        for version in old:
            # Without its manifest the version is gone for readers; its files follow.
            storage.remove(self.spark, f"{self.root}/{version}/{MANIFEST}")
        for version in list(self.written):
            if version in versions and version not in old:
                continue
            for path in [p for p in self.written[version] if p not in used]:
                storage.remove(self.spark, path)
                self.written[version].remove(path)
            if not self.written[version]:
                storage.remove(self.spark, f"{self.root}/{version}")
                del self.written[version]
        return old

    def publish_report(self, version: str | None = None) -> DataFrame:
        """One row per table of a committed version: name, row count and key column."""
        version = version or self.latest()
        m = self.manifest(version)
        rows = [
            (name, int(m["counts"][name]), STAR_TABLE_KEYS.get(name))
            for name in m["tables"]
        ]
        return self.spark.createDataFrame(
            rows, "table_name string, row_count bigint, key_column string"
        )
