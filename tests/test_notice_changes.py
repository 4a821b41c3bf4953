"""The stream of notice changes against a comparison of whole snapshots."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from starhouse.operators.current import keep_latest
from starhouse.plans import jobs
from starhouse.streaming import changes
from starhouse.streaming.changes import CONTENT
from starhouse.streaming.jobs import stream_notice_changes
from tests.builders import notice


def compared(feed):
    """Every snapshot's notices next to the last snapshot that held them."""
    rows = keep_latest(feed, key=["eviction_id", "landed_at"])
    before = Window.partitionBy("eviction_id").orderBy("landed_at")
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.lag(c).over(before)), F.lit(c)) for c in CONTENT)))
    first = F.row_number().over(before) == 1
    found = rows.select("eviction_id", "landed_at", F.when(first, "new").otherwise("changed").alias("kind"), "updated_at", F.when(first, F.array()).otherwise(changed).alias("columns"))
    return found.where((F.col("kind") == "new") | (F.size("columns") > 0))


def test_equals_a_comparison_of_snapshots(spark, small_dir):
    got = sorted(map(repr, (tuple(r) for r in stream_notice_changes(spark, small_dir).collect())))
    assert got == sorted(map(repr, (tuple(r) for r in compared(jobs.notices(spark, small_dir)).collect())))
