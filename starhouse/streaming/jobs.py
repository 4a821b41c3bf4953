"""Streaming jobs over a folder of input tables.

The notice feed's snapshots are landed once into a landing store below the
shared folder (keyed by the input files), and every consumer runs its own
stream with its own checkpoint over that store until all snapshots are
consumed.  A consumer run again finds nothing new and returns at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse import storage
from starhouse.plans.jobs import checked_census, notices
from starhouse.plans.store import StarStore
from starhouse.sources.landing import land_feed
from starhouse.sources.tables import NOTICE_FEED, inputs_store_path
from starhouse.streaming.changes import append_changes
from starhouse.streaming.snapshots import (
    LandingAuditHandler,
    LatestStateHandler,
    SnapshotHandler,
    StarHandler,
    run_snapshot_stream,
)

LANDED_MARKER = "_LANDED"


def landed_feed(spark: SparkSession, data_dir: str) -> str:
    """The landing store of this feed, landed once and shared by every consumer."""
    landing = inputs_store_path(spark, data_dir, [NOTICE_FEED], "landing")
    if not storage.exists(spark, f"{landing}/{LANDED_MARKER}"):
        land_feed(notices(spark, data_dir), landing)
        storage.write_text(spark, f"{landing}/{LANDED_MARKER}", "")
    return landing


def _run(spark: SparkSession, landing: str, name: str, handler: SnapshotHandler) -> None:
    run_snapshot_stream(spark, landing, f"{landing}/_checkpoints/{name}", handler)


def streamed_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Stream every snapshot not yet consumed into the star; the latest star.

    The star carries the monthly reason counts, kept current per batch.
    """
    landing = landed_feed(spark, data_dir)
    store = StarStore(spark, f"{landing}/star")
    _run(spark, landing, "star", StarHandler(store, checked_census(spark, data_dir), reason_trend=True))
    return store.read()


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after streaming every landed snapshot into the star."""
    return streamed_star(spark, data_dir)["fact_evictions"]


def stream_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reason counts kept current while snapshots stream into the star."""
    return streamed_star(spark, data_dir)["reason_trend"]


def streamed_state(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Stream every snapshot not yet consumed into the latest-state table."""
    landing = landed_feed(spark, data_dir)
    store = StarStore(spark, f"{landing}/state")
    _run(spark, landing, "state", LatestStateHandler(store))
    return store.read()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed row of every notice after all snapshots streamed in."""
    return streamed_state(spark, data_dir)["latest_state"].select(
        "eviction_id", "raw_id", "updated_at", "landed_at", "address"
    )


def stream_notice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held notices per filing month after all snapshots streamed in."""
    return streamed_state(spark, data_dir)["month_counts"]


def stream_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per streamed snapshot."""
    landing = landed_feed(spark, data_dir)
    handler = LandingAuditHandler(StarStore(spark, f"{landing}/audit-log"))
    _run(spark, landing, "audit", handler)
    return handler.audit()


def stream_notice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new or changed notice of every streamed snapshot, once."""
    landing = landed_feed(spark, data_dir)
    append_changes(spark, landing, f"{landing}/changes", f"{landing}/_checkpoints/changes")
    return spark.read.parquet(f"{landing}/changes")
