"""Rebuilding the warehouse history by replaying every landed snapshot in order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starhouse import storage
from starhouse.functions.dates import ntz_lit
from starhouse.model import CALENDAR_END, RAW_NOTICE_COLUMNS, REQUIRED_NOTICE_COLUMNS
from starhouse.operators.checks import CheckFailed, require_unique
from starhouse.operators.dimensions import SEQ, new_locations
from starhouse.operators.facts import check_alt_names, heavy_locations, resolve_facts
from starhouse.operators.reasons import bridge_rows, group_lookup, new_groups
from starhouse.plans.loads import (
    NOTICE_ID,
    STAR_TABLES,
    WITHOUT_ID,
    CensusSources,
    latest_notices,
    snapshot_numbers,
)
from starhouse.plans.store import AddedRows, PublishError, StarStore
from starhouse.streaming.snapshots import Landed, StarHandler, applied_snapshots, snapshots_info


def feed_run_stats(feed: DataFrame) -> DataFrame:
    """Per landing: rows, distinct notices and notices seen for the first time."""
    per_run = feed.groupBy("landed_at").agg(
        F.count(F.lit(1)).alias("rows_in_batch"),
        F.count_distinct("eviction_id").alias("notices_in_batch"),
    )
    first_seen = (
        feed.where(F.col("eviction_id").isNotNull())
        .groupBy("eviction_id")
        .agg(F.min("landed_at").alias("landed_at"))
        .groupBy("landed_at")
        .agg(F.count(F.lit(1)).alias("new_notices"))
    )
    return per_run.join(first_seen, "landed_at", "left").select(
        "landed_at",
        "rows_in_batch",
        "notices_in_batch",
        F.coalesce("new_notices", F.lit(0)).cast("bigint").alias("new_notices"),
    )


RUN = "run"


def _per_run(rows: DataFrame) -> dict[int, int]:
    """Rows of each run: one value a run."""
    return dict(map(tuple, rows.groupBy(SEQ).count().collect()))


class PreparedRuns:
    """Landings that follow a committed star, ready to be applied to it one at a time.

    What the runs share is done once for all of them: picking each run's latest version of a notice,
    numbering new locations and reason groups in the order of the runs, and looking up keys.  A run then
    adds its new members, and its facts next to those that they replace.
    """

    def __init__(self, feed: DataFrame, stamps: list[dt.datetime], store: StarStore):
        spark, base = feed.sparkSession, store.latest()
        star, manifest = store.read(base), store.manifest(base)
        self.store, self.hoods = store, star["dim_neighborhood"]
        self.kept_info = {k: v for k, v in manifest["info"].items() if k in ("census", "alt_dupes", "calendar_end")}
        rows = feed.join(F.broadcast(snapshot_numbers(spark, stamps)), "landed_at")
        self.notices = storage.stored(latest_notices(rows), "run-notices")
        first = self.notices.groupBy("eviction_id").agg(F.min(SEQ).alias(SEQ))
        held = star["fact_evictions"].select(F.col("eviction_key").alias("eviction_id"))
        self.new_notices = _per_run(first.join(held, "eviction_id", "left_anti"))

        top, locations, bridge = manifest["max_keys"], star["dim_location"], star["br_reason_group"]
        self.locations = storage.stored(new_locations(locations, self.notices, top["dim_location"], keep=[SEQ]), "run-locations")
        groups = storage.stored(new_groups(bridge, self.notices, start=top["br_reason_group"], keep=[SEQ]), "run-groups")
        self.bridge = storage.stored(bridge_rows(groups, keep=[SEQ]), "run-bridge")
        self.new_locations, self.new_groups, self.new_bridge_rows = map(_per_run, (self.locations, groups, self.bridge))
        # Members of later runs do no harm in the lookups: no notice of an earlier run names them.
        members = locations.unionByName(self.locations.drop(SEQ))
        require_unique(members, ["location_key"], "dim_location")
        lookup = group_lookup(bridge).unionByName(groups.select("reason_mask", "reason_group_key"))
        facts = resolve_facts(
            self.notices,
            members,
            star["dim_district"],
            self.hoods,
            lookup,
            heavy=heavy_locations(self.notices, members),
            calendar_end=self.kept_info.get("calendar_end", CALENDAR_END),
            keep=[SEQ],
        )
        self.schema, self.path = facts.drop(SEQ).schema, storage.fresh_path(spark, "run-facts")
        # One folder a run, in few files each.
        facts.withColumnRenamed(SEQ, RUN).hint("rebalance", RUN).write.partitionBy(RUN).parquet(self.path)
        self.sizes = _per_run(spark.read.parquet(self.path).withColumnRenamed(RUN, SEQ))
        # Left joins may repeat a notice but never drop one, so equal counts prove that no fact repeats.
        if self.sizes != _per_run(self.notices):
            raise PublishError("a lookup has repeated facts")

    def apply(self, run: int, landed: Landed, without_id: int = 0, aside: DataFrame | None = None) -> None:
        """Apply one run to the latest version and commit the star after it."""
        manifest = self.store.manifest(self.store.latest())
        tables: dict[str, object] = {name: manifest["tables"][name] for name in STAR_TABLES}
        own = F.col(SEQ) == run
        if run in self.new_locations:
            tables["dim_location"] = AddedRows(self.locations.where(own).drop(SEQ), self.new_locations[run])
        if run in self.new_groups:
            added = self.bridge.where(own).drop(SEQ)
            tables["br_reason_group"] = AddedRows(added, self.new_bridge_rows[run], self.new_groups[run])
        if run in self.sizes:
            if self.kept_info.get("alt_dupes"):
                check_alt_names(self.hoods, self.notices.where(own))
            facts = self.store.spark.read.schema(self.schema).parquet(f"{self.path}/{RUN}={run}")
            tables["fact_evictions"] = AddedRows(facts, self.new_notices.get(run, 0), replacing=True)
        self.store.publish(
            tables,
            check_keys=False,  # all runs' keys were checked together
            info={**self.kept_info, **snapshots_info([*applied_snapshots(manifest), landed]), WITHOUT_ID: without_id},
            previous=manifest,
            aside={} if aside is None else {WITHOUT_ID: aside},
        )


def _apply_later(feed: DataFrame, runs: list[Row], store: StarStore) -> None:
    prepared = PreparedRuns(feed, [r["landed_at"] for r in runs], store)
    without_id = None
    if any(r[NOTICE_ID] for r in runs):
        columns = [c for c in [*RAW_NOTICE_COLUMNS, "landed_at"] if c in feed.columns]
        without_id = storage.stored(feed.select(*columns).where(F.col(NOTICE_ID).isNull()), "runs-without-id")
    for number, run in enumerate(runs, 1):
        missing = {c: run[c] for c in REQUIRED_NOTICE_COLUMNS if run[c] and c != NOTICE_ID}
        if missing:
            raise CheckFailed(f"required fields missing: {missing}")
        landed = Landed(run["landed_at"], "")
        aside = without_id.where(F.col("landed_at") == ntz_lit(landed.time)) if run[NOTICE_ID] else None
        prepared.apply(number, landed, run[NOTICE_ID], aside)


def _sizes_after(store: StarStore, runs: list[Row]) -> list[tuple[int, int, int]]:
    """Facts, groups and locations of the first version that holds each run."""
    sizes: dict[dt.datetime, tuple[int, int, int]] = {}
    for version in store.versions():
        manifest = store.manifest(version)
        counts = manifest["counts"]
        # Group keys are dense from 1, so the greatest key is the group count.
        groups = int(manifest["max_keys"].get("br_reason_group", 0))
        for landed in applied_snapshots(manifest):
            sizes.setdefault(landed.time, (int(counts["fact_evictions"]), groups, int(counts["dim_location"]) - 1))
    return [sizes[r["landed_at"]] for r in runs]


def replay_daily_loads(feed: DataFrame, census: CensusSources, store: StarStore) -> DataFrame:
    """Apply each landing of ``feed`` in order: the first as a full load, the rest incrementally.

    The star is committed after every run, so an interrupted replay resumes
    at the first run not yet committed in ``store``.  Returns one row per run
    with batch sizes and the star's size after it.
    """
    spark = feed.sparkSession
    handler = StarHandler(store, census)
    # One row per landing run: the run list is metadata, not data.
    missing = [F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_NOTICE_COLUMNS]
    runs = feed.groupBy("landed_at").agg(*missing).orderBy("landed_at").collect()
    held = set(handler.applied(store.latest()))
    pending = [r for r in runs if Landed(r["landed_at"], "") not in held]
    with storage.small_tasks(spark, feed):
        if pending:
            # An ordinary load, which also brings the census dimensions up to date.
            first = Landed(pending[0]["landed_at"], "")
            handler.apply(feed.where(F.col("landed_at") == ntz_lit(first.time)), [first], store.latest())
        if len(pending) > 1:
            _apply_later(feed, pending[1:], store)
    after = [(r["landed_at"], *sizes) for r, sizes in zip(runs, _sizes_after(store, runs), strict=True)]
    star_stats = spark.createDataFrame(
        after, "landed_at timestamp_ntz, facts_after bigint, groups_after bigint, locations_after bigint"
    )
    return feed_run_stats(feed).join(star_stats, "landed_at").select(
        "landed_at",
        "rows_in_batch",
        "notices_in_batch",
        "new_notices",
        "facts_after",
        "groups_after",
        "locations_after",
    )
