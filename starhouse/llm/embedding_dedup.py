"""Near-duplicate vectors by cosine, found by hashing to cells of the E8 lattice.

Equal vectors become one node.  Each of several tables projects the directions onto eight
random axes and decodes them to the nearest point of the E8 lattice.  A node lives in that
point's cell and also visits the nearest neighbouring cells, because close vectors often lie
on both sides of a border.  Nodes that meet in a cell are compared by their exact cosine.

With the default tables, a pair at a cosine of 0.95 is missed with a chance below 1 in 10,000
in 64 dimensions, and closer pairs far less often.  Crowded cells are split into blocks that
are compared block by block, so links are counted without listing all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import hashing
from starhouse.llm.components import connected_components
from starhouse.llm.groups import whole_groups
from starhouse.storage import cut_lineage

TABLES = 8
VISITS = 2  # neighbouring cells that a node visits
SCALE = 1.8  # length of a direction's projection, in units of the lattice
BLOCK_ROWS = 1024


def shortest_vectors() -> np.ndarray:
    """The 240 differences between a lattice point and its nearest neighbours."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(pairs + halves)


NEIGHBOURS = shortest_vectors()


def _even_sum(x: np.ndarray) -> np.ndarray:
    """The nearest points with integer coordinates of even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Decode rows of eight numbers to the nearest points of the E8 lattice."""
    whole, half = _even_sum(x), _even_sum(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(directions: np.ndarray) -> np.ndarray:
    """Codes of the cells of each unit vector: one row per table, the home cell first, then those visited."""
    size = directions.shape[1]
    out = np.empty((len(directions), TABLES, 1 + VISITS), dtype=np.uint64)
    for table in range(TABLES):
        rng = np.random.default_rng([10, table, size])
        axes = rng.normal(size=(size, 8))
        if size >= 8:
            axes = np.linalg.qr(axes)[0] * np.sqrt(size / 8)
        place = directions @ axes * SCALE + rng.uniform(0, 2, 8)
        home = nearest_points(place)
        near = np.argsort(-((place - home) @ NEIGHBOURS.T), axis=1, kind="stable")[:, :VISITS]
        points = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[near]], axis=1)
        code = hashing.mix(np.full(points.shape[:2], size * TABLES + table, dtype=np.uint64))
        for k in range(8):
            code = hashing.mix(code + (2 * points[:, :, k]).astype(np.int64).view(np.uint64))
        out[:, table] = code
    return out


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            x = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, size)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            cells = lattice_cells(x).view(np.int64).reshape(len(x), -1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.record_batch({"node": part.column("node"), "copies": part.column("copies"), "vector": part.column("vector"), "cells": lists})


def _found_first(cells_a: np.ndarray, cells_b: np.ndarray, table: int, cell: np.uint64, a_lower: np.ndarray) -> np.ndarray:
    """Whether pairs meet in no earlier table and, of two cells of this table, in the home of the lower node."""
    first = np.ones(len(cells_a), dtype=bool)
    for t in range(table + 1):
        at_b = (cells_a[:, t] == cells_b[:, t, :1]).any(axis=1)
        at_a = (cells_b[:, t] == cells_a[:, t, :1]).any(axis=1)
        if t < table:
            first &= ~(at_a | at_b)
    home = np.where(at_a & (a_lower | ~at_b), cells_a[:, table, 0], cells_b[:, table, 0])
    return first & (at_a | at_b) & (home == cell)


def _links(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begins in whole_groups(batches, ["cell", "i", "j"]):
            node, copies, table, cell, own, i, j = (rows.column(c).to_numpy() for c in ("node", "copies", "table", "cell", "own", "i", "j"))
            cells = rows.column("cells").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), TABLES, -1)
            vectors = rows.column("vector").combine_chunks()
            values, offsets = vectors.flatten().to_numpy(), np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for a, b in zip(begins[:-1], begins[1:], strict=True):
                x = values[offsets[a] : offsets[b]].astype(np.float64).reshape(b - a, -1)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                linked = np.triu(x @ x.T >= least, 1)
                if i[a] != j[a]:
                    linked &= own[a:b, None] != own[None, a:b]
                if not linked.any():
                    continue
                links, root = np.zeros(b - a, dtype=np.int64), np.arange(b - a)
                for at in np.flatnonzero(linked.any(axis=1)):
                    to = np.flatnonzero(linked[at])
                    first = _found_first(
                        np.broadcast_to(cells[a + at], (len(to), *cells.shape[1:])), cells[a + to], table[a], cell[a : a + 1].view(np.uint64)[0], node[a + at] < node[a + to]
                    )
                    links[at] += copies[a + to[first]].sum()
                    links[to[first]] += copies[a + at]
                    joined = np.unique(root[np.append(to, at)])
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
                told = np.flatnonzero(linked.any(axis=0) | linked.any(axis=1))
                out.append((node[a + told], node[a + root[told]], links[told]))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors of equal length whose cosine, in double precision, is at least ``cosine``.

    Returns ``id_col``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable by links, its own included) and ``kept`` (whether that is its own id), one row per
    input row.  Vectors that are null, empty, zero, or hold null or non-finite numbers are linked
    with nothing.  Rows that repeat an id are separate vectors.  Other columns are ignored.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    named = source.select("id", "vector", F.when(usable, F.xxhash64("vector")).alias("node"))
    classes = named.dropna(subset=["node"]).groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("low"), F.first("vector").alias("vector"))
    classes = cut_lineage(classes)
    kind = vectors.schema[vector_col].dataType.simpleString()
    located = cut_lineage(
        classes.select("node", "copies", "vector").mapInArrow(_located, f"node long, copies long, vector {kind}, cells array<long>")
    )
    visits = located.select("node", F.posexplode("cells").alias("place", "cell")).withColumn("table", F.floor(F.col("place") / (1 + VISITS)).cast("int"))
    met = visits.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.struct(F.least(k, F.col("own")).alias("i"), F.greatest(k, F.col("own")).alias("j")))
    found = cut_lineage(
        visits.join(met, "cell")
        .withColumn("own", own)
        .select("node", "cell", "table", "own", F.explode(blocks).alias("block"))
        .join(located, "node")
        .select("node", "cell", "table", "own", "block.i", "block.j", "copies", "vector", "cells")
        .repartition("cell", "i", "j")
        .sortWithinPartitions("cell", "i", "j")
        .mapInArrow(_links(cosine), "a long, b long, links long")
        .groupBy("a", "b")
        .agg(F.sum("links").alias("links"))
    )
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found).withColumnRenamed("component", "root")
    rooted = classes.select("node", "low", "copies").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    labels = rooted.join(lowest, "root").join(links, "node", "left")
    labels = labels.select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return named.select("id", "node").join(labels, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
