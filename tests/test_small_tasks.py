"""Tasks stay small when inputs grow."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import districts, neighborhoods
from starhouse import storage
from starhouse.plans import jobs

DAY = dt.datetime(2020, 5, 1, 6)


def test_settings_return_after_a_failure(spark, tmp_path):
    before = spark.conf.get(storage.SCAN_CONF)
    with pytest.raises(ValueError), storage.small_tasks(spark):
        raise ValueError
    assert spark.conf.get(storage.SCAN_CONF) == before
