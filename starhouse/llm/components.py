"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.storage import cut_lineage


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with the smallest of ``a`` and its neighbours ``b`` as ``low``."""
    low = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a long, b long) with the smallest node it can reach.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node next to it, so paths shorten geometrically and each component ends as
    a star.  The smallest neighbour is found by a partial aggregate, so a node with very
    many links needs no task of its own.  Returns (node, component), one row per node;
    links of a node with itself only make it a component.  Null ends are ignored.
    """
    links = links.select("a", "b").dropna()
    alone = links.filter("a = b").select(F.col("a").alias("node"))
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        ends = _with_smallest(larger)
        smaller = ends.select(F.col("b").alias("a"), F.col("low").alias("b")).union(ends.select("a", F.col("low").alias("b")))
        links = cut_lineage(smaller.filter("a <> b").distinct())
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).union(alone)
    return nodes.union(roots.select("node", F.col("node").alias("component"))).groupBy("node").agg(F.min("component").alias("component"))
