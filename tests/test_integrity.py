"""A built star satisfies its invariants, and every unknown key is explained."""

from __future__ import annotations

from pyspark.sql import functions as F

from starhouse.plans import jobs


def test_star_has_no_violations(spark, small_dir):
    rules = {r["rule"]: r["violations"] for r in jobs.star_integrity_check(spark, small_dir).collect()}
    assert len(rules) == 9
    assert all(v == 0 for v in rules.values()), rules


def test_every_unknown_key_is_reported(spark, small_dir):
    facts = jobs.published_star(spark, small_dir)["fact_evictions"]
    misses = {r["dimension"]: r["n"] for r in jobs.lookup_miss_report(spark, small_dir).groupBy("dimension").agg(F.sum("notices").alias("n")).collect()}
    expected = facts.agg(
        F.count_if(F.col("district_key") == -1).alias("district"),
        F.count_if(F.col("neighborhood_key") == -1).alias("neighborhood"),
        F.count_if(F.col("file_date_key") == -1).alias("file_date"),
        F.count_if(F.col("constraints_date_key") == -1).alias("constraints_date"),
    ).first().asDict()
    assert {k: misses.get(k, 0) for k in expected} == expected
