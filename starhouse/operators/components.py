"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.storage import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Label each node of the links (``a``, ``b``) with the smallest node that it can reach.

    Every round a node takes the smallest label around it and then the label of that
    label's node, so the distance covered about doubles.  Returns ``node`` and ``component``.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut_lineage(both.distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    moved = 1
    while moved:
        around = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(around, F.col("node") == F.col("a")).select("node", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        step = cut_lineage(step)
        root = step.select(F.col("node").alias("next"), F.col("next").alias("component"))
        labels = cut_lineage(step.join(root, "next").select("node", "component", "was"))
        moved = labels.where("component <> was").count()
        labels = labels.select("node", "component")
    return labels
