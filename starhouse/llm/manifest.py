"""A Merkle tree over the rows of a dataset, with a proof for every row.

Whoever holds the root can check a single row against it without the other rows.  Rows of one
group (a source, a host) form a tree of their own, and the roots of all groups form the top tree.
Each level of a tree is one aggregation: conditional aggregates spread the children of a parent
into as many columns as a parent has slots, and the hash of the columns end to end is the parent.
A child's siblings are the same columns without its own.

Nothing but fixed-size hashes is shuffled.  A group is never gathered in one task, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.storage import cut_lineage

FANOUT = 3


def content_hash(*values: Column) -> Column:
    """SHA-256 of some values: each as its number of UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level.left, node, level.right), 256))


def siblings(path: Column) -> Column:
    """The hashes on a path end to end: level by level from the leaf up, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level.left, level.right)), "")


def _in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, ``place`` and ``size``: a number for each group, ascending with it, the row's place in it from 0, its rows.

    Rows are sorted in ranges; a large group spans several, and only their counts are compared.
    """
    keys = [F.asc_nulls_first(group), *map(F.asc_nulls_first, order)]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = cut_lineage(ranges.withColumn("range", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    shares = ranges.groupBy("range", F.col(group).alias("of_group")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of_group")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        F.col("range").alias("part"),
        "of_group",
        "first",
        F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
    )
    placed = ranges.join(shares, (F.col("range") == F.col("part")) & F.col(group).eqNullSafe(F.col("of_group")))
    return placed.select(*rows.columns, "tree", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of all trees, with the children of each node; a tree's last node stays as it is."""
    slots = [f"slot{i}" for i in range(FANOUT)]
    spread = [F.max(F.when(F.col("place") % FANOUT == i, F.col("hash"))).alias(s) for i, s in enumerate(slots)]
    rows = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("parent"), "size").agg(*spread)
    return rows.select(
        "tree",
        F.col("parent").alias("place"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        F.when(F.col("size") > 1, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("slot0")).alias("hash"),
        F.array(*slots).alias("children"),
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels, lowest first; the last holds one node of each tree."""
    levels, widest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        levels.append(cut_lineage(_parents(levels[-1])))
        widest = -(-widest // FANOUT)
    return levels


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Add ``path`` to the leaves: what stands left and right of each node up to the root, then the path of the tree's root.

    ``roots`` holds ``tree``, ``path`` and further columns, which every leaf of the tree receives.
    """
    own = (F.col("place") % FANOUT).cast("int")
    left, right = F.slice("family", F.lit(1), own), F.slice("family", own + 2, F.lit(FANOUT))
    beside = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
    found = levels[-1].join(roots, "tree")
    for nodes in reversed(levels[:-1]):
        passed = [c for c in roots.columns if c not in ("tree", "path")]
        above = found.select("tree", F.col("place").alias("parent"), F.col("children").alias("family"), F.col("path").alias("rest"), *passed)
        joined = nodes.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(above, ["tree", "parent"])
        path = F.when(F.col("size") > 1, F.concat(F.array(beside), "rest")).otherwise(F.col("rest"))
        found = joined.withColumn("path", path).drop("parent", "family", "rest")
    return found


def merkle_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source", **also: Column) -> DataFrame:
    """Hash every row into a tree per group and a top tree over the groups, and give each row its proof.

    A leaf is the ``content_hash`` of ``columns``.  Leaves of a group ascend by ``id_col``, groups by
    ``group_col``, null first and texts by their bytes.  Every three neighbours become one node, the
    last ones of a level even if they are fewer, until one is left; a single leaf is its group's root.

    Returns ``id_col``, ``leaf``, ``subroot`` (of the group), ``root`` and ``path`` (for ``folded_root`` and
    ``siblings``), one row per input row, and the columns ``also``, which are computed from the input.
    Rows that repeat an id are ordered by their hashes.  An empty table gives no rows.
    """
    hashed = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), content_hash(*map(F.col, columns)).alias("hash"), *(c.alias(f"also_{n}") for n, c in also.items()))
    levels = _levels(cut_lineage(_in_order(cut_lineage(hashed), "group", ["id", "hash"])))
    subroots = levels[-1].select(F.lit(0).alias("all"), F.col("tree").alias("member"), "hash")
    tops = _levels(cut_lineage(_in_order(subroots, "all", ["member"])))
    root = tops[-1].select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    groups = _with_paths(tops, root).select(F.col("member").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    proven = _with_paths(levels, cut_lineage(groups))
    return proven.select(F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "path", *(F.col(f"also_{n}").alias(n) for n in also))
