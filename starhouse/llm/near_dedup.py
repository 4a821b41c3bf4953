"""Near-duplicate documents by word shingles, found with an LSH forest of MinHash signatures.

Documents with equal shingle sets become one node.  Each tree of the forest sorts the
nodes by another order of their signature values; nodes that follow each other are
candidates when their common prefix is long enough.  How long depends on the region: a
short prefix is enough where few nodes share it, while crowded regions ask for more, so
that frequent phrases do not join everything.  Candidates only decide which nodes are
compared.  Each cluster of candidates then compares full shingle sets until all its links
are known, so no link inside a cluster is lost.

At the default similarity of 0.8 a lone pair is missed with a chance below 1 in 1,000.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import hashing
from starhouse.llm.components import connected_components
from starhouse.storage import cut_lineage

SIGNATURE = 128
TREES = 40
DEPTH = 8  # signature values in a tree's sort key, one byte each
LEAST_DEPTH = 5
CROWD = 16  # nodes that share a prefix before another value is asked for
BLOCK_BYTES = 24 << 20  # text of one cluster that is compared in one task

_rng = np.random.default_rng(20)
MULTIPLIERS = _rng.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ORDERS = np.stack([_rng.permutation(SIGNATURE)[:DEPTH] for _ in range(TREES)])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, end to end, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    words = hashing.words(texts, lower=True)
    counts = np.diff(words.first)
    text = words.text_of_word()
    runs = hashing.run_hashes(words.hash, size)
    whole = text[: len(runs)] == text[size - 1 :]
    shingles, owner = runs[whole], text[: len(runs)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        alone = np.array([hashing.run_hashes(words.hash[words.first[i] : words.first[i + 1]], int(counts[i]))[0] for i in short])
        shingles = np.concatenate([shingles, hashing.mix(alone + counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signatures(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches, "text"):
            sets, first = shingle_sets(batch.column("text"), size)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            node = np.zeros(len(counts), dtype=np.uint64)
            keys = np.zeros((len(counts), TREES), dtype=np.int64)
            if len(full):
                begins = first[full]
                node[full] = hashing.mix(np.add.reduceat(hashing.mix(sets), begins) + counts[full].astype(np.uint64))
                values = np.stack([np.minimum.reduceat(sets * m >> np.uint64(8), begins) for m in MULTIPLIERS], axis=1)
                values = hashing.mix(values) & np.uint64(255)
                for place in range(DEPTH):
                    keys[full] = keys[full] << 8 | values[:, ORDERS[:, place]].astype(np.int64)
            empty = counts == 0
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "doc": batch.column("doc"),
                    "n_shingles": pa.array(counts.astype(np.int64)),
                    "node": pa.array(node.view(np.int64), mask=empty),
                    "keys": pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), TREES).cast(pa.list_(pa.int64())),
                }
            )

    return run


def neighbour_links(keys: np.ndarray) -> np.ndarray:
    """Which sorted keys are candidates with the key before them.

    Two neighbours count if they share ``LEAST_DEPTH`` leading values, or one more for each time
    that the nodes sharing that prefix outnumber ``CROWD`` again, ``DEPTH`` at most.
    """
    if not len(keys):
        return np.zeros(0, dtype=bool)
    keys = keys.view(np.uint64)
    linked = np.zeros(len(keys), dtype=bool)
    for depth in range(LEAST_DEPTH, DEPTH + 1):
        prefix = keys >> np.uint64(8 * (DEPTH - depth))
        begins = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
        sizes = np.diff(np.append(begins, len(keys)))
        most = CROWD ** (depth - LEAST_DEPTH + 1) if depth < DEPTH else len(keys)
        inside = np.repeat(sizes <= most, sizes)
        inside[begins] = False
        linked |= inside
    return linked


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours in rows sorted by tree and key; the last row is carried from batch to batch."""
    last = None
    for batch in batches:
        tree, key, node = (batch.column(c).to_numpy() for c in ("tree", "key", "node"))
        if last is not None:
            tree, key, node = (np.append(a, b) for a, b in zip(last, (tree, key, node), strict=True))
        last = tree[-1:], key[-1:], node[-1:]
        for part in np.split(np.arange(len(tree)), np.flatnonzero(np.diff(tree)) + 1):
            at = part[neighbour_links(key[part])]
            if len(at):
                yield pa.record_batch({"a": pa.array(node[at]), "b": pa.array(node[at - 1])})


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it reaches by links, found breadth first.

    Each set is counted against all those not reached yet, with one pass over their elements.
    """
    sizes = np.array([len(s) for s in sets])
    values, elements = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    starts = np.append(0, np.cumsum(sizes))
    own = [elements[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    root, live = np.full(len(sets), -1), len(sets)
    marked = np.zeros(len(values), dtype=bool)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue:
            at = queue.pop()
            marked[own[at]] = True
            if 2 * (unreached := np.count_nonzero(root < 0)) < live:
                left = root[owner] < 0
                elements, owner, live = elements[left], owner[left], unreached
            common = np.bincount(owner[marked[elements]], minlength=len(sets))
            marked[own[at]] = False
            found = np.flatnonzero((root < 0) & (100 * common >= percent * (sizes + sizes[at] - common)))
            root[found] = seed
            queue.extend(found.tolist())
    return root


def _compare(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        sets = []
        for batch in hashing.text_slices(iter(block.to_batches()), "text"):
            values, first = shingle_sets(batch.column("text"), size)
            sets += [values[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        node = block.column("node").to_numpy()
        return pa.table({"a": pa.array(node), "b": pa.array(node[linked_roots(sets, percent)])})

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    A-Z are lower-cased; words are separated by spaces, tabs and line breaks.  Returns ``id_col``,
    ``n_shingles``, ``component_id`` (the smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own id), one row per input row.  Fewer words than a shingle form
    one shingle.  A null or empty text has no shingles and is linked with nothing.  Rows that
    repeat an id are separate documents and may both be kept; a null id is never the smallest
    unless the whole group has none.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    kind = docs.schema[id_col].dataType.simpleString()
    signed = cut_lineage(
        source.mapInArrow(_signatures(shingle), f"id {kind}, doc long, n_shingles long, node long, keys array<long>")
    )
    nodes = signed.dropna(subset=["node"]).groupBy("node").agg(F.min("id").alias("low"), F.min("doc").alias("doc"), F.min("keys").alias("keys"))
    links = (
        nodes.select("node", F.posexplode("keys").alias("tree", "key"))
        .repartitionByRange("tree", "key")
        .sortWithinPartitions("tree", "key")
        .mapInArrow(_candidate_links, "a long, b long")
        .distinct()
    )
    clusters = connected_components(links).join(nodes.select("node", "doc"), "node")
    texts = cut_lineage(source.join(clusters, "doc").groupBy("doc").agg(*(F.first(c).alias(c) for c in ("component", "node", "text"))))
    parts = texts.groupBy("component").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    confirmed = (
        texts.join(parts, "component")
        .select("component", "node", "text", F.explode(pairs).alias("block"))
        .repartition("component", "block")  # or all blocks of a cluster stay in the task of the join
        .groupBy("component", "block")
        .applyInArrow(_compare(shingle, percent), "a long, b long")
    )
    groups = connected_components(confirmed).withColumnRenamed("component", "root")
    rooted = nodes.select("node", "low").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    labels = rooted.join(lowest, "root").select("node", "component_id")
    component = F.coalesce("component_id", "id")
    return signed.join(labels, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
