"""Loads and address keys do costly steps once, on the columns that they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from builders import districts, neighborhoods
from starhouse.functions.text import address_key


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_address_keys_ignore_case_and_any_white_space(spark):
    texts = ["1 Main St", " 1  main\tst ", "1\u00a0Main\u2003St", "1\r\nmain\x0b\x0cst", "S\u00f8ndre  Court", "a\x1fb", "", " ", "\t", "\u00a0", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", address_key(F.col("t")).alias("k"))
    wanted = ["1 MAIN ST"] * 4 + ["S\u00d8NDRE COURT", "A\x1fB"] + [None] * 5
    assert [r.k for r in df.orderBy("i").collect()] == wanted


def test_address_keys_are_computed_once(spark, tmp_path):
    spark.createDataFrame([("a",)], "t string").write.parquet(str(tmp_path / "t"))
    assert plan(spark.read.parquet(str(tmp_path / "t")).select(address_key(F.col("t")).alias("k"))).count("regexp_replace") == 1
