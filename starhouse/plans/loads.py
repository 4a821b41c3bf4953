"""The two load pipelines: full rebuild and incremental change batches.

Both are the same transformation -- apply a batch of current notices and the
census files to a star -- so they cannot drift apart.  The full load applies
every current notice to an empty seed star; the incremental load applies a
change batch to the last published star.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starhouse.model import (
    BRIDGE_SCHEMA,
    CALENDAR_END,
    DIM_DISTRICT_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_NEIGHBORHOOD_SCHEMA,
    FACT_SCHEMA,
    RAW_NOTICE_COLUMNS,
    REQUIRED_NOTICE_COLUMNS,
    UNKNOWN,
    UNKNOWN_KEY,
)
from starhouse.operators.calendar import build_dim_date
from starhouse.operators.checks import CheckFailed
from starhouse.operators.current import LATEST_ORDER, keep_latest
from starhouse.operators.dimensions import (
    SEQ,
    build_dim_reason,
    district_source,
    neighborhood_source,
    new_locations,
    upsert_by_name,
)
from starhouse.operators.facts import check_alt_names, few_locations, heavy_locations, resolve_facts
from starhouse.operators.keys import max_key, with_unknown
from starhouse.operators.merge import upsert
from starhouse.operators.reasons import (
    GROUP_ORDER_CODES,
    GROUP_ORDER_TEXT,
    bridge_rows,
    group_lookup,
    new_groups,
    with_reason_mask,
)
from starhouse.plans.ranges import upsert_ranges
from starhouse.plans.store import StarStore
from starhouse.storage import cut_lineage, observed, small_tasks, stored

STAR_TABLES = [
    "dim_district",
    "dim_neighborhood",
    "dim_location",
    "dim_reason",
    "br_reason_group",
    "dim_date",
    "fact_evictions",
]


def seed_star(spark: SparkSession) -> dict[str, DataFrame]:
    """The empty star: unknown members, the fixed reasons and the calendar."""

    def empty(schema):
        return spark.createDataFrame([], schema)

    return {
        "dim_district": with_unknown(
            empty(DIM_DISTRICT_SCHEMA), {"district_key": UNKNOWN_KEY, "district": UNKNOWN}
        ),
        "dim_neighborhood": with_unknown(
            empty(DIM_NEIGHBORHOOD_SCHEMA),
            {"neighborhood_key": UNKNOWN_KEY, "neighborhood": UNKNOWN},
        ),
        "dim_location": with_unknown(
            empty(DIM_LOCATION_SCHEMA),
            {"location_key": UNKNOWN_KEY, "city": UNKNOWN, "state": UNKNOWN, "zip_code": UNKNOWN},
        ),
        "dim_reason": build_dim_reason(spark),
        "br_reason_group": empty(BRIDGE_SCHEMA),
        "dim_date": build_dim_date(spark),
        "fact_evictions": empty(FACT_SCHEMA),
    }


# What facts and dimensions take from a notice besides its id and reasons.
FACT_SOURCE_COLUMNS = [
    "address",
    "city",
    "state",
    "zip",
    "file_date",
    "constraints_date",
    "supervisor_district",
    "neighborhood",
]


# A notice without an id cannot become a fact: such rows are set aside, the load goes on.
NOTICE_ID = "eviction_id"
WITHOUT_ID = "notices_without_id"


@dataclass
class CurrentBatch:
    """Current notices of a batch (with ``reason_mask``), its landed row count, and its rows without a notice id."""

    notices: DataFrame
    raw_rows: int
    without_id: DataFrame | None = None
    rows_without_id: int = 0

    def aside(self) -> dict[str, DataFrame]:
        return {WITHOUT_ID: self.without_id} if self.rows_without_id else {}


def snapshot_numbers(spark: SparkSession, snapshots: Sequence[dt.datetime]) -> DataFrame:
    """Landing times with their place in the order, from 1.

    For a join, since a map in the plan would be searched from its start for every row.
    """
    return spark.createDataFrame([(t, i) for i, t in enumerate(snapshots, 1)], f"landed_at timestamp_ntz, {SEQ} int")


def fact_source(rows: DataFrame) -> DataFrame:
    """The columns of landed rows that a load checks, compares or takes over, with the reason mask."""
    columns = dict.fromkeys(["eviction_id", SEQ, *REQUIRED_NOTICE_COLUMNS, *LATEST_ORDER, *FACT_SOURCE_COLUMNS])
    # The flags shrink to one mask before the rows are counted, compared and shuffled.
    return with_reason_mask(rows).select(*[c for c in columns if c in rows.columns], "reason_mask")


def latest_versions(rows: DataFrame) -> DataFrame:
    """The latest version of each notice (and snapshot, if column ``_seq`` numbers them) of :func:`fact_source` rows."""
    seq = [SEQ] if SEQ in rows.columns else []
    order = [c for c in LATEST_ORDER if c in rows.columns]
    narrow = rows.select("eviction_id", *seq, *order, *FACT_SOURCE_COLUMNS, "reason_mask")
    return keep_latest(narrow, key=["eviction_id", *seq])


def latest_notices(rows: DataFrame) -> DataFrame:
    """The latest version of each notice (and snapshot, if column ``_seq`` numbers them), with its reason mask."""
    return latest_versions(fact_source(rows))


def current_batch(raw: DataFrame, snapshots: Sequence[dt.datetime] | None = None) -> CurrentBatch:
    """Validate landed rows and keep the latest version of each notice, with its reason mask.

    With ``snapshots`` (the landing times that the rows span, in order) the latest
    version is kept per notice *and snapshot*, numbered by column ``_seq``,
    so several snapshots can be applied at once.  The result is written
    once as Parquet in the shared folder, since dimensions, groups and facts all read
    it, most of them a few columns only.  The same job counts the landed rows and the NULLs in required
    fields, over every landed row.  A NULL row id or system time fails the load;
    rows without a notice id are set aside and counted.
    """
    cols = [c for c in RAW_NOTICE_COLUMNS + ["landed_at"] if c in raw.columns]
    obs = Observation("batch")
    checked = fact_source(raw).observe(
        obs,
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_NOTICE_COLUMNS],
    )
    if snapshots:
        checked = checked.join(F.broadcast(snapshot_numbers(raw.sparkSession, snapshots)), "landed_at", "left")
    with small_tasks(raw.sparkSession, raw):
        current = stored(latest_versions(checked), "current-notices")
    metrics = observed(obs)
    if metrics is None:
        # The observed input was optimised away: count it directly.
        metrics = raw.select(*cols).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_NOTICE_COLUMNS],
        ).first().asDict()
    missing = {c: metrics[c] for c in REQUIRED_NOTICE_COLUMNS if metrics[c] and c != NOTICE_ID}
    if missing:
        raise CheckFailed(f"required fields missing: {missing}")
    without_id = raw.select(*cols).where(F.col(NOTICE_ID).isNull())
    return CurrentBatch(current, int(metrics["_rows"]), without_id, int(metrics[NOTICE_ID]))


# The seed star's key maxima: every dimension starts empty.
SEED_PRIOR = {
    "max_keys": {"dim_district": 0, "dim_neighborhood": 0, "dim_location": 0, "br_reason_group": 0}
}


def current_notices(raw: DataFrame) -> DataFrame:
    """See :func:`current_batch`; only the notices."""
    return current_batch(raw).notices


@dataclass
class CensusSources:
    """Validated, typed census inputs, ready to upsert into the area dimensions.

    ``ident`` names this pair of inputs; a star built from the same census
    files carries it, so applying them again can skip the census refresh.
    """

    districts: DataFrame
    neighborhoods: DataFrame
    ident: str = field(default_factory=lambda: uuid.uuid4().hex)


def census_sources(district_raw: DataFrame, neighborhood_raw: DataFrame) -> CensusSources:
    """Check both census files once (names and strict casts) and type them.

    Census files hold one row per area, so the typed rows are cached for
    the batches that reuse them.
    """
    return CensusSources(
        district_source(district_raw).cache(), neighborhood_source(neighborhood_raw).cache()
    )


@dataclass
class BatchResult:
    """The star after a batch, the batch's own fact rows with their keys, and what changed."""

    star: dict[str, DataFrame]
    fact_delta: DataFrame
    fact_keys: DataFrame
    new_locations: DataFrame
    new_bridge_rows: DataFrame
    census_changed: bool = True
    info: dict = field(default_factory=dict)
    added_locations: Observation | None = None
    added_groups: Observation | None = None
    resolved: tuple[Observation, Observation] | None = None

    def facts_unique(self) -> bool:
        """True when the written facts cannot repeat a key.

        The previous facts were checked when published, and the batch rows
        pass through left joins only, which can multiply rows but never
        drop them: equal counts before and after the joins prove no key
        repeats.  Valid once the fact table has been written.
        """
        if self.resolved is None:
            return False
        got = [observed(o) for o in self.resolved]
        if any(g is None for g in got):
            return False
        return int(got[0]["n"]) == int(got[1]["n"])


def _alt_name_dupes(dim_neighborhood: DataFrame) -> list[str]:
    rows = (
        dim_neighborhood.where(F.col("neighborhood_alt_name").isNotNull())
        .groupBy("neighborhood_alt_name")
        .count()
        .where("count > 1")
        .collect()
    )
    return sorted(r[0] for r in rows)


def apply_batch(
    star: dict[str, DataFrame],
    batch: CurrentBatch,
    census: CensusSources,
    group_order: str = GROUP_ORDER_CODES,
    prior: dict | None = None,
) -> BatchResult:
    """Apply a batch of current notices and the census files to a star.

    Census dimensions are upserted by name; unseen locations and reason sets
    get keys after the current maxima; facts of the batch replace their
    earlier rows wholesale.  The reason and date dimensions never change.

    ``prior`` is the previous version's manifest: its key maxima save
    scanning the dimensions, and when it was built from the same census
    inputs the census dimensions are reused as they are.
    """
    prior = {} if prior is None else prior
    info = prior.get("info", {})
    maxima = prior.get("max_keys")
    census_changed = info.get("census") != census.ident
    notices = batch.notices
    known = maxima or {}
    if census_changed:
        dim_district = upsert_by_name(
            star["dim_district"],
            census.districts,
            "district_key",
            "district",
            validated=True,
            start=known.get("dim_district"),
        )
        dim_neighborhood = upsert_by_name(
            star["dim_neighborhood"],
            census.neighborhoods,
            "neighborhood_key",
            "neighborhood",
            validated=True,
            start=known.get("dim_neighborhood"),
        )
        alt_dupes = _alt_name_dupes(dim_neighborhood)
    else:
        dim_district, dim_neighborhood = star["dim_district"], star["dim_neighborhood"]
        alt_dupes = info.get("alt_dupes", [])
    if alt_dupes:
        check_alt_names(dim_neighborhood, notices)
    if maxima is None:
        maxima = {
            "dim_location": max_key(star["dim_location"], "location_key"),
            "br_reason_group": max_key(star["br_reason_group"], "reason_group_key"),
        }
    locations = new_locations(star["dim_location"], notices, start=int(maxima.get("dim_location") or 0))
    dim_location = star["dim_location"].unionByName(locations)
    text_seq = 1 if group_order == GROUP_ORDER_TEXT else None
    groups = new_groups(
        star["br_reason_group"],
        notices,
        group_order,
        start=int(maxima.get("br_reason_group") or 0),
        text_seq=text_seq,
    )
    new_bridge = bridge_rows(groups)
    bridge = star["br_reason_group"].unionByName(new_bridge)
    # The fact plan counts the new members as it runs, so unchanged
    # dimensions need no write of their own.
    added_locations, added_groups = Observation("new_locations"), Observation("new_groups")
    counted_locations = locations.observe(added_locations, F.count(F.lit(1)).alias("n"))
    counted_groups = groups.observe(added_groups, F.count(F.lit(1)).alias("n"))
    lookup = group_lookup(star["br_reason_group"]).unionByName(
        counted_groups.select("reason_mask", "reason_group_key")
    )
    if SEQ in notices.columns:
        # Each notice's row from the latest snapshot that holds it; read by every table made from the facts.
        notices = cut_lineage(keep_latest(notices, order=(SEQ,)).drop(SEQ))
    members = star["dim_location"].unionByName(counted_locations)
    # The planner cannot foresee how few locations the notices have, and would shuffle all notices to find theirs.
    few = few_locations(dim_location)
    before, after = Observation("batch_notices"), Observation("batch_facts")
    delta = resolve_facts(
        notices.observe(before, F.count(F.lit(1)).alias("n")),
        F.broadcast(members) if few else members,
        dim_district,
        dim_neighborhood,
        lookup,
        heavy=None if few else heavy_locations(notices, dim_location),
        calendar_end=info.get("calendar_end", CALENDAR_END),
    )
    delta = delta.observe(after, F.count(F.lit(1)).alias("n"))
    # The keys come from the notices, so the lookups run once.
    replaced = batch.notices.select(F.col("eviction_id").alias("eviction_key"))
    if prior is SEED_PRIOR:
        fact = delta
    else:
        fact = star["fact_evictions"].join(replaced, "eviction_key", "left_anti").unionByName(delta)
    out = dict(star)
    out.update(
        dim_district=dim_district,
        dim_neighborhood=dim_neighborhood,
        dim_location=dim_location,
        br_reason_group=bridge,
        fact_evictions=fact,
    )
    new_info = {"census": census.ident, "alt_dupes": alt_dupes, WITHOUT_ID: batch.rows_without_id}
    if "calendar_end" in info:  # a calendar that was extended after the full load
        new_info["calendar_end"] = info["calendar_end"]
    return BatchResult(
        out,
        delta,
        replaced,
        locations,
        new_bridge,
        census_changed,
        new_info,
        added_locations,
        added_groups,
        (before, after),
    )


# Derives extra tables from (previous star or None, batch result).
Extras = Callable[[dict[str, DataFrame] | None, BatchResult], dict[str, DataFrame]]


def build_full_star(notices_raw: DataFrame, census: CensusSources) -> BatchResult:
    """The star of a full load, lazily: every current notice applied to the seed."""
    return _from_seed(current_batch(notices_raw), census)


def _from_seed(batch: CurrentBatch, census: CensusSources) -> BatchResult:
    seed = seed_star(batch.notices.sparkSession)
    return apply_batch(seed, batch, census, group_order=GROUP_ORDER_TEXT, prior=SEED_PRIOR)


def with_merged_facts(store: StarStore, version: str) -> str:
    """The version, or a new one of the same star if rows of later loads lie next to those that they replace."""
    if not store.is_layered(version, "fact_evictions"):
        return version
    manifest = store.manifest(version)
    facts = cut_lineage(store.read(version)["fact_evictions"])
    ranged = upsert_ranges([], facts, facts, "eviction_key", store.range_rows)
    return store.publish({**manifest["tables"], "fact_evictions": ranged}, info=manifest["info"], previous=manifest)


def apply_and_publish(
    store: StarStore,
    batch: CurrentBatch,
    census: CensusSources,
    version: str | None = None,
    info: dict | None = None,
    extras: Extras | None = None,
    base_version: str | None = None,
    from_seed: bool = False,
) -> str | None:
    """Apply a batch to a star of ``store`` (by default its latest, or the seed if it has none) and commit.

    With ``from_seed`` the store's earlier versions are ignored.

    On an empty store this is a full load: the first snapshot's reason sets
    are numbered by their code text.  The fact table is written first, and only
    in the key ranges that the batch touches; the location dimension and the bridge are rewritten only when the batch
    added members, and other unchanged tables are shared with the previous
    version.  An empty batch of an incremental load commits nothing.
    """
    base_version = None if from_seed else base_version or store.latest()
    if base_version is None:
        previous, manifest, order = None, SEED_PRIOR, GROUP_ORDER_TEXT
        star = seed_star(store.spark)
    else:
        if batch.raw_rows == 0:
            return None
        base_version = with_merged_facts(store, base_version)
        manifest = store.manifest(base_version)
        previous = store.read(base_version)
        star, order = previous, GROUP_ORDER_CODES
    result = apply_batch(star, batch, census, group_order=order, prior=manifest)
    paths = manifest.get("tables", {})
    held = [] if previous is None else store.ranges(base_version, "fact_evictions")
    facts = upsert_ranges(held, result.fact_delta, result.fact_keys, "eviction_key", store.range_rows)
    tables: dict[str, object] = {"fact_evictions": facts}
    for name in STAR_TABLES:
        if name == "fact_evictions":
            continue
        reusable = previous is not None and (
            name in ("dim_reason", "dim_date")
            or (name in ("dim_district", "dim_neighborhood") and not result.census_changed)
        )
        tables[name] = paths[name] if reusable else result.star[name]
    if previous is not None:
        tables["dim_location"] = _unless_added(result.added_locations, paths["dim_location"], result.star["dim_location"])
        tables["br_reason_group"] = _unless_added(
            result.added_groups, paths["br_reason_group"], result.star["br_reason_group"]
        )
    if extras is not None:
        tables.update(extras(previous, result))
    return store.publish(
        tables,
        version=version,
        info={**result.info, **(info or {})},
        previous=manifest,
        proven_unique={"fact_evictions": result.facts_unique},
        aside=batch.aside(),
    )


def _unless_added(added: Observation, old_path: str, table: DataFrame):
    """The old table's path when no member was added, else the new table (decided after the fact write)."""

    def pick():
        got = observed(added)
        return table if got is None or int(got["n"] or 0) > 0 else old_path

    return pick


def full_load(
    store: StarStore,
    notices_raw: DataFrame,
    census: CensusSources,
    version: str | None = None,
    info: dict | None = None,
    extras: Extras | None = None,
) -> str:
    """Rebuild all seven tables into a new version of ``store`` and commit it.

    ``store`` must be new or its earlier versions are ignored: the star is
    built from the seed.  ``extras`` may derive further tables from the
    result, committed with it.  Rows without a notice id are set aside (see
    :meth:`StarStore.set_aside`) and their number is part of the manifest.
    """
    with small_tasks(store.spark, notices_raw):
        batch = current_batch(notices_raw)
        result = _from_seed(batch, census)
        facts = upsert_ranges([], result.fact_delta, result.fact_keys, "eviction_key", store.range_rows)
        tables = {**result.star, "fact_evictions": facts}
        if extras is not None:
            tables.update(extras(None, result))
        return store.publish(
            tables,
            version=version,
            info={**result.info, **(info or {})},
            proven_unique={"fact_evictions": result.facts_unique},
            aside=batch.aside(),
        )


def incremental_load(
    store: StarStore,
    batch_raw: DataFrame,
    census: CensusSources,
    version: str | None = None,
    base_version: str | None = None,
    info: dict | None = None,
    extras: Extras | None = None,
) -> str | None:
    """Apply one change batch to the latest (or ``base_version``) star.

    An empty batch skips everything, the census refresh included, and
    returns ``None``.  Otherwise the new star is committed as a new version;
    unchanged tables are shared with the previous version, not copied.
    """
    base_version = base_version or store.latest()
    if base_version is None:
        raise FileNotFoundError(f"no star to update under {store.root}")
    with small_tasks(store.spark, batch_raw):
        return apply_and_publish(
            store, current_batch(batch_raw), census, version, info, extras, base_version
        )
