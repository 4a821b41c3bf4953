"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding ``notice_feed``,
``district_census``, ``neighborhood_census``, ``api_pages`` and
``landed_objects`` as Parquet, and returns its result as a DataFrame.

Trend queries read the published star.  A star built from exactly the same
input files (same paths, sizes and modification times) is reused rather
than rebuilt; otherwise a full load builds and publishes it first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import storage
from starhouse.model import REASON_FLAGS, STAR_TABLE_KEYS
from starhouse.operators import dimensions as dims
from starhouse.operators import reasons
from starhouse.operators.checks import require_unique
from starhouse.operators.current import LATEST_ORDER, first_landing, keep_latest, later_landings
from starhouse.operators.merge import insert_missing
from starhouse.plans import amendments, analytics, buildings, history, insights, integrity, monitoring, replay, summaries
from starhouse.plans.loads import (
    BatchResult,
    CensusSources,
    apply_batch,
    build_full_star,
    census_sources,
    current_batch,
    full_load,
    incremental_load,
)
from starhouse.plans.store import StarStore
from starhouse.sources.tables import (
    DISTRICT_CENSUS,
    NEIGHBORHOOD_CENSUS,
    NOTICE_FEED,
    inputs_store_path,
    read_table,
)

STAR_INPUTS = [NOTICE_FEED, DISTRICT_CENSUS, NEIGHBORHOOD_CENSUS]


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NOTICE_FEED)


def census(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, DISTRICT_CENSUS),
        read_table(spark, data_dir, NEIGHBORHOOD_CENSUS),
    )


def checked_census(spark: SparkSession, data_dir: str) -> CensusSources:
    return census_sources(*census(spark, data_dir))


def full_store(spark: SparkSession, data_dir: str) -> StarStore:
    """The store of these inputs' full-load star, which is built and published on first use."""
    store = StarStore(spark, inputs_store_path(spark, data_dir, STAR_INPUTS, "full"))
    if store.latest() is None:
        full_load(store, notices(spark, data_dir), checked_census(spark, data_dir))
    return store


def published_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The full-load star of these inputs."""
    return full_store(spark, data_dir).read()


def current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current notices, the latest version of each notice id, with ``columns`` (all if none are named)."""
    feed = notices(spark, data_dir)
    if columns:
        feed = feed.select("eviction_id", *LATEST_ORDER, *[c for c in columns if c not in LATEST_ORDER])
    return keep_latest(feed)


def build_dim_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """District dimension from the district census file (key measures shown; all 18 kept)."""
    return dims.build_dim_district(census(spark, data_dir)[0]).select(
        "district_key", "district", "population", "households", "median_age", "percent_in_poverty"
    )


def build_dim_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood dimension from the neighborhood census file (key measures shown; all 18 kept)."""
    return dims.build_dim_neighborhood(census(spark, data_dir)[1]).select(
        "neighborhood_key",
        "neighborhood",
        "neighborhood_alt_name",
        "population",
        "households",
        "median_household_income",
    )


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension from the current notices' (city, state, zip) triples."""
    return dims.build_dim_location(current(spark, data_dir, "city", "state", "zip"))


def notice_reason_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current notice's ordered reason codes."""
    return reasons.notice_reason_sets(current(spark, data_dir, *REASON_FLAGS))


def _groups_with_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    masked = reasons.with_reason_mask(current(spark, data_dir, *REASON_FLAGS))
    return reasons.build_reason_groups(masked), masked


def build_reason_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One key per distinct reason combination, with its member keys and notice count."""
    groups, masked = _groups_with_counts(spark, data_dir)
    counts = masked.groupBy("reason_mask").agg(F.count(F.lit(1)).alias("notices"))
    return groups.join(F.broadcast(counts), "reason_mask").select(
        "reason_group_key", "concat_reason", "reason_keys", "notices"
    )


def build_reason_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows linking each reason group to its member reasons."""
    groups, _ = _groups_with_counts(spark, data_dir)
    return reasons.bridge_rows(groups)


def assign_reason_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current notice's reason group key."""
    groups, masked = _groups_with_counts(spark, data_dir)
    return reasons.assign_groups(masked, groups).select("eviction_id", "reason_group_key")


def bridge_to_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's sorted member key list, rebuilt from the bridge."""
    groups, _ = _groups_with_counts(spark, data_dir)
    return reasons.bridge_to_sets(reasons.bridge_rows(groups)).select("reason_group_key", "rk_array")


def build_fact_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per current notice, checked for repeated keys."""
    star = build_full_star(notices(spark, data_dir), checked_census(spark, data_dir)).star
    fact = storage.cut_lineage(star["fact_evictions"])
    require_unique(fact.select("eviction_key"), ["eviction_key"], "fact_evictions")
    return fact


def full_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seven star tables into a new location; returns the fact table."""
    store = StarStore(spark, storage.fresh_path(spark, "full-load"))
    version = full_load(store, notices(spark, data_dir), checked_census(spark, data_dir))
    return store.read(version)["fact_evictions"]


def publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the built (staging) star to a new published location after key checks.

    Surrogate keys are copied as they are; one row per published table.
    """
    staging = published_star(spark, data_dir)
    store = StarStore(spark, storage.fresh_path(spark, "published"))
    return store.publish_report(store.publish(dict(staging)))


def monthly_trend(spark: SparkSession, data_dir: str, start: dt.date | None = None) -> DataFrame:
    """Notices filed per calendar month, optionally since a start date."""
    return analytics.monthly_trend(published_star(spark, data_dir), start)


def reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices filed per month and reason (the flagship trend)."""
    return analytics.reason_trend(published_star(spark, data_dir))


def district_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per district and per 1,000 households."""
    return analytics.district_rates(published_star(spark, data_dir))


def neighborhood_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per neighborhood and per 1,000 households."""
    return analytics.neighborhood_rates(published_star(spark, data_dir))


def demographic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notice rate per band of median household income."""
    return analytics.demographic_rates(published_star(spark, data_dir))


def reason_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each district's notices citing each reason."""
    return analytics.reason_mix_by_district(published_star(spark, data_dir))


def notices_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per seasonal period of the filing day."""
    return analytics.notices_by_period(published_star(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per weekday of the filing day."""
    return analytics.weekday_profile(published_star(spark, data_dir))


def holiday_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices filed on holidays versus other days, per year."""
    return analytics.holiday_filings(published_star(spark, data_dir))


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per location member."""
    return analytics.location_counts(published_star(spark, data_dir))


def district_neighborhood_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per (district, neighborhood)."""
    return analytics.district_neighborhood_matrix(published_star(spark, data_dir))


def neighborhood_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per filing month and neighborhood."""
    return analytics.neighborhood_monthly_trend(published_star(spark, data_dir))


def yearly_change_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per district and year with the change from the year before."""
    return analytics.yearly_change_by_district(published_star(spark, data_dir))


def rolling_30day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and filing day, notices of the 30 days ending that day."""
    return analytics.rolling_30day_counts(published_star(spark, data_dir))


def notice_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next three months' notices per district and reason from a 24-month linear trend."""
    return analytics.notice_volume_forecast(published_star(spark, data_dir))


def district_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of monthly notice counts per district over the last 24 months."""
    return analytics.district_trend_fit(published_star(spark, data_dir))


def keep_latest_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per notice id, with version and raw-id counts."""
    return history.keep_latest_notice(notices(spark, data_dir))


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required notice fields."""
    return history.required_fields_check(notices(spark, data_dir))


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL notice ids in the complete snapshot."""
    return history.unique_key_check(notices(spark, data_dir))


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows created or updated within 31 days before the latest landing date."""
    return history.lookback_rows(notices(spark, data_dir))


def census_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census cells that do not cast strictly to their numeric type."""
    return history.census_errors(*census(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that landed later than the lookback window allows."""
    return history.late_arrivals(notices(spark, data_dir))


def notice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of each notice with its changed columns."""
    feed = notices(spark, data_dir)
    with storage.small_tasks(spark, feed):
        return storage.stored(history.notice_version_history(feed), "version-history")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed, unchanged and dropped notices per landed snapshot."""
    return history.snapshot_diff(notices(spark, data_dir))


def notices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notice table as landed snapshots showed it 180 days after the first."""
    return history.notices_as_of(notices(spark, data_dir))


def filing_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing-to-source lag statistics per filing year."""
    return history.filing_lag_stats(current(spark, data_dir, "file_date", "created_at"))


def active_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current notices with a running constraint period, per district."""
    held = current(spark, data_dir, "constraints_date", "supervisor_district")
    return history.active_constraints(held, history.latest_landing_date(notices(spark, data_dir)))


def constraint_expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current notices per month in which their constraint period ends, and district."""
    held = current(spark, data_dir, "constraints_date", "supervisor_district")
    return history.constraint_expiry_calendar(held, history.latest_landing_date(notices(spark, data_dir)))


def notices_under_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices followed by others at their address while their constraint period was running."""
    return history.notices_under_constraint(current(spark, data_dir, "address", "file_date", "constraints_date"))


def dashboard_feed(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2020, 4, 1)) -> DataFrame:
    """Monthly notices since ``start`` by reason, district, neighborhood and income band."""
    return insights.dashboard_feed(published_star(spark, data_dir), start)


def reason_mix_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reason's share of a district's notices per year, and its change from the year before."""
    return insights.reason_mix_yearly_change(published_star(spark, data_dir))


def reason_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How census measures go with notice rates per reason across neighborhoods."""
    return insights.reason_demographics(published_star(spark, data_dir))


def repeat_addresses_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 addresses with the most current notices."""
    return history.repeat_addresses_topk(current(spark, data_dir, "address"))


def reason_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of reasons is cited on one notice."""
    return history.reason_cooccurrence(current(spark, data_dir, *REASON_FLAGS))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per neighborhood."""
    return history.approx_distinct_addresses(notices(spark, data_dir))


def approx_filing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate filing-lag quantiles per supervisor district."""
    return history.approx_filing_lag_quantiles(current(spark, data_dir, "file_date", "created_at", "supervisor_district"))


def approx_top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhoods holding more than 5% of landed rows."""
    return history.approx_top_neighborhoods(notices(spark, data_dir))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the star's invariants."""
    star = published_star(spark, data_dir)
    with storage.small_tasks(spark, notices(spark, data_dir)):
        return storage.stored(integrity.star_integrity(star, current(spark, data_dir, *REASON_FLAGS)), "integrity")


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that resolve to no dimension member."""
    star = published_star(spark, data_dir)
    return integrity.lookup_misses(star["fact_evictions"], current(spark, data_dir))


def base_star(spark: SparkSession, data_dir: str) -> StarStore:
    """Store holding the star built from the complete (earliest) snapshot alone."""
    store = StarStore(spark, inputs_store_path(spark, data_dir, STAR_INPUTS, "base"))
    if store.latest() is None:
        full_load(store, first_landing(notices(spark, data_dir)), checked_census(spark, data_dir))
    return store


def applied_changes(spark: SparkSession, data_dir: str) -> BatchResult:
    """The later-landed change batch applied, lazily, to the complete snapshot's star."""
    batch = current_batch(later_landings(notices(spark, data_dir)))
    store = base_star(spark, data_dir)
    prior = store.manifest(store.latest())
    return apply_batch(store.read(), batch, checked_census(spark, data_dir), prior=prior)


def incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete snapshot, then apply all later landings as one change batch."""
    feed = notices(spark, data_dir)
    checked = checked_census(spark, data_dir)
    store = StarStore(spark, storage.fresh_path(spark, "incremental"))
    full_load(store, first_landing(feed), checked)
    version = incremental_load(store, later_landings(feed), checked)
    return store.read(version or store.latest())["fact_evictions"]


def extend_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension after adding every triple of the later landings."""
    previous = base_star(spark, data_dir).read()["dim_location"]
    return dims.extend_location(previous, later_landings(notices(spark, data_dir)))


def extend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows of the reason sets first seen in the change batch."""
    return applied_changes(spark, data_dir).new_bridge_rows


def resolve_reason_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch notice's reason group after the bridge is extended."""
    delta = fact_delta(spark, data_dir)
    return delta.select(F.col("eviction_key").alias("eviction_id"), "reason_group_key")


def fact_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the change batch against the extended dimensions, written as a new staging table."""
    feed = notices(spark, data_dir)
    with storage.small_tasks(spark, feed):
        return storage.stored(applied_changes(spark, data_dir).fact_delta, "staging-facts")


def merge_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete snapshot's facts with the change batch's facts upserted."""
    feed = notices(spark, data_dir)
    with storage.small_tasks(spark, feed):
        return storage.stored(applied_changes(spark, data_dir).star["fact_evictions"], "merged-facts")


def merge_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete snapshot's bridge plus the pairs the change batch adds."""
    target = base_star(spark, data_dir).read()["br_reason_group"]
    source = target.unionByName(applied_changes(spark, data_dir).new_bridge_rows)
    return insert_missing(target, source, ["reason_group_key", "reason_key"])


def insert_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete snapshot's locations plus extended members with new keys."""
    target = base_star(spark, data_dir).read()["dim_location"]
    return insert_missing(target, extend_location(spark, data_dir), ["location_key"])


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed snapshot in order, one load per run; one row per run."""
    store = StarStore(spark, storage.fresh_path(spark, "replay"))
    return replay.replay_daily_loads(notices(spark, data_dir), checked_census(spark, data_dir), store)


def expire_star_versions(spark: SparkSession, data_dir: str, keep: int = 1) -> DataFrame:
    """Publish the complete snapshot's star and its update, then remove all but the ``keep`` newest versions.

    Returns each published version's tables with their row counts and whether the version is kept.
    """
    feed, checked = notices(spark, data_dir), checked_census(spark, data_dir)
    store = StarStore(spark, storage.fresh_path(spark, "expiring"))
    full_load(store, first_landing(feed), checked)
    incremental_load(store, later_landings(feed), checked)
    published = store.versions()
    counts = {v: store.manifest(v)["counts"] for v in published}
    removed = store.expire(keep)
    for v in store.versions():  # what is kept must still be whole
        counts[v] = {table: df.count() for table, df in store.read(v).items()}
    rows = [
        (number, table, int(counts[v][table]), v not in removed)
        for number, v in enumerate(published, 1)
        for table in STAR_TABLE_KEYS
    ]
    return spark.createDataFrame(rows, "version int, table_name string, row_count bigint, kept boolean")


def addresses_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different addresses with notices in the twelve months up to each month, per district and overall."""
    return summaries.addresses_affected(published_star(spark, data_dir))


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated addresses affected and reporting delay per year, from monthly sketches."""
    return summaries.period_profile(current(spark, data_dir, "address", "file_date", "created_at"))


def building_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address with the building that it is a variant of."""
    return buildings.building_variants(current(spark, data_dir, "address"))


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which the level of notices changed lastingly, per district and reason."""
    return monitoring.trend_breaks(published_star(spark, data_dir))


def frequent_reason_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons that at least one in 1,000 notices cite together."""
    return monitoring.frequent_reason_sets(reasons.with_reason_mask(current(spark, data_dir, *REASON_FLAGS)))


def lookup_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar known neighborhoods for names that the lookup does not know."""
    hoods = dims.build_dim_neighborhood(census(spark, data_dir)[1])
    return monitoring.lookup_suggestions(current(spark, data_dir, "neighborhood"), hoods)


def data_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of notices with an unresolved area or location, per landed snapshot."""
    return monitoring.data_quality_trend(notices(spark, data_dir), *census(spark, data_dir))


def notice_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten locations per district and quarter whose notices rose most."""
    star = published_star(spark, data_dir)
    with storage.small_tasks(spark, notices(spark, data_dir)):
        return storage.stored(monitoring.notice_hotspots(star), "hotspots")


def nowcast_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated final notice counts of the latest six filing months."""
    latest = notices(spark, data_dir).agg(F.max("landed_at")).first()[0]
    return monitoring.nowcast_recent_months(current(spark, data_dir, "file_date", "created_at"), latest or dt.datetime.now())


def extend_calendar(spark: SparkSession, data_dir: str, last_day: dt.date = dt.date(2036, 12, 31)) -> DataFrame:
    """Facts of the star whose calendar is extended to ``last_day``."""
    target = StarStore(spark, storage.fresh_path(spark, "longer-calendar"))
    dated = current(spark, data_dir, "file_date", "constraints_date")
    facts = amendments.extend_calendar(full_store(spark, data_dir), target, dated, last_day)["fact_evictions"]
    return facts.select(
        "eviction_key", "file_date_key", "constraints_date_key", "location_key", "district_key", "neighborhood_key", "reason_group_key", "street_address"
    )


def repair_unknown_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members found for unknown districts and neighborhoods, published in a repaired star."""
    target = StarStore(spark, storage.fresh_path(spark, "repaired"))
    given = current(spark, data_dir, "supervisor_district", "neighborhood", "client_location")
    return amendments.repair_unknown_areas(full_store(spark, data_dir), target, given).drop("member_key")
