"""A feed of notice changes: each new or changed notice once, as its snapshot lands.

The state store keeps the last content of every notice, many notices to an entry, so a micro-batch
costs the entries that its rows fall into and not a pass over the table.  State, source position and output files commit together: after a
restart nothing is missing and nothing comes twice.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from starhouse.model import RAW_NOTICE_COLUMNS
from starhouse.sources.landing import LANDED_SCHEMA, NTZ_TEXT, data_dir
from starhouse.storage import small_tasks

CONTENT = RAW_NOTICE_COLUMNS[RAW_NOTICE_COLUMNS.index("address") :]
CHANGES = "eviction_id string, landed_at timestamp_ntz, kind string, updated_at timestamp_ntz, changed_columns array<string>"
# Entries of the state store.  Each call to the store takes far longer than comparing a notice, so many notices share one.
ENTRIES = 1 << 16
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _change(notice: str, row: Row, kind: str, columns: list[str]) -> Row:
    return Row(eviction_id=notice, landed_at=row.landed_at, kind=kind, updated_at=row.updated_at, changed_columns=columns)


class ChangeFinder(StatefulProcessor):
    """Compares the rows of an entry's notices, snapshot by snapshot, with the content that came before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # JSON text: landing time and content by notice id.
        self.held = handle.getValueState("held", "notices string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        newest: dict = {}
        for row in rows:
            at = row.eviction_id, row.landed_at
            best = newest.get(at)
            if best is None or (row.updated_at, row.raw_id) > (best.updated_at, best.raw_id):
                newest[at] = row
        stored = self.held.get()
        held = json.loads(stored[0]) if stored else {}
        moved = False
        for notice, time in sorted(newest):
            landed, before = held.get(notice, (None, None))
            if landed is not None and time <= dt.datetime.fromisoformat(landed):
                continue  # the content of a later snapshot has been reported already
            row = newest[notice, time]
            if before is None:
                yield _change(notice, row, "new", [])
            elif before != row.content:
                pairs = zip(CONTENT, json.loads(before), json.loads(row.content), strict=True)
                yield _change(notice, row, "changed", [name for name, a, b in pairs if a != b])
            held[notice], moved = (time.isoformat(), row.content), True
        if moved:
            self.held.update((json.dumps(held),))

    def close(self) -> None:
        pass


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Keep state in RocksDB, which keyed state needs, for the stream started inside."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


def notice_changes(rows: DataFrame) -> DataFrame:
    """New and changed notices in a stream of landed rows.

    A notice counts once per snapshot, by its row with the greatest (updated_at, raw_id).  One that
    lands again with the same content gives no row.  Snapshots must arrive in landed order; of one
    that arrives late, only notices that no later snapshot held are reported.  Rows
    without a notice id are left out.
    """
    content = F.to_json(F.array(*(F.col(c).cast("string") for c in CONTENT))).alias("content")
    entry = F.pmod(F.xxhash64("eviction_id"), F.lit(ENTRIES)).alias("entry")
    keyed = rows.where("eviction_id is not null").select(entry, "eviction_id", "landed_at", "updated_at", "raw_id", content)
    schema = StructType.fromDDL(CHANGES)
    return keyed.groupBy("entry").transformWithState(ChangeFinder(), schema, "Append", "None")


def append_changes(spark: SparkSession, landing: str, target: str, checkpoint: str, interval: str | None = None) -> None:
    """Append the changes of all snapshots in a landing store to the Parquet table ``target``.

    Without ``interval`` the stream takes what is there and stops; with one it keeps running.
    """
    rows = spark.readStream.schema(LANDED_SCHEMA).option("timestampNTZFormat", NTZ_TEXT).json(data_dir(landing))
    writer = notice_changes(rows).writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    with _keyed_state(spark), small_tasks(spark):
        writer.trigger(**({"processingTime": interval} if interval else {"availableNow": True})).start().awaitTermination()
