"""The small table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from starhouse.plans import history, jobs


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table copy next to the scale folders")
    return path


def test_star_leaves_out_rows_without_a_notice_id(spark, odd_dir):
    feed = jobs.notices(spark, odd_dir)
    facts = jobs.full_load_job(spark, odd_dir)
    wanted = feed.where("eviction_id is not null").select("eviction_id").distinct()
    assert facts.count() == wanted.count() == facts.join(wanted, facts.eviction_key == wanted.eviction_id).count()
    assert {r["violations"] for r in jobs.star_integrity_check(spark, odd_dir).collect()} == {0}


def test_feed_queries_handle_odd_rows(spark, odd_dir):
    feed = jobs.notices(spark, odd_dir)
    latest = history.keep_latest_notice(feed)
    ids = feed.where("eviction_id is not null").select("eviction_id").distinct().count()
    assert latest.count() == ids
    report = {r["column_name"]: r["null_rows"] for r in history.required_fields_check(feed).collect()}
    assert report["eviction_id"] == feed.where("eviction_id is null").count()
    dupes = history.unique_key_check(feed)
    assert dupes.where("eviction_id is null").count() <= 1
    versions = history.notice_version_history(feed)
    assert versions.count() == feed.select("raw_id", "updated_at").distinct().count()
