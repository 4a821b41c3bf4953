"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the distinct n-grams of its lower-cased bytes, hashed into a
fixed number of buckets.  Each is scaled by its naive Bayes log-count ratio between toxic
and other labelled texts, and a logistic regression is trained on the scaled features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import hashing

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
LEAST_TEXTS, LEAST_RATIO = 3, 0.7
TABLES = np.random.default_rng(9).integers(0, BUCKETS, (max(SIZES), 256), dtype=np.uint32)
SIZE_SALT = {size: np.uint32(size * 0x9E37 % BUCKETS) for size in SIZES}


@dataclass
class Classifier:
    """A weight for each bucket, and the score of a text without features, before the logistic function."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature buckets of each text, in no particular order."""
    data, offsets = hashing.text_buffer(texts)
    data = hashing.LOWER[data]
    grams, mixed = {}, np.zeros(len(data), dtype=np.uint32)
    for place in range(max(SIZES)):
        mixed = mixed[: max(0, len(data) - place)] ^ TABLES[place][data[place:]]
        if place + 1 in SIZES:
            grams[place + 1] = mixed ^ SIZE_SALT[place + 1]
    last = np.zeros(BUCKETS, dtype=np.int64)
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        found = np.concatenate([grams[size][begin : max(begin, end - size + 1)] for size in SIZES])
        order = np.arange(len(found))
        last[found] = order
        yield found[last[found] == order]


def _sliced_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Features of many texts, computed for a bounded part of them at a time."""
    for part in hashing.text_slices(iter([pa.record_batch({"text": texts})]), "text"):
        yield from features(part.column("text"))


def train(texts: pa.Array, toxic: np.ndarray, smoothing: float = 1.0, penalty: float = 1e-3, steps: int = 80) -> Classifier:
    """Fit the classifier to labelled texts; without both labels every text gets the share of toxic ones.

    Buckets that fewer than ``LEAST_TEXTS`` texts hold, or whose log-count ratio is near zero, get no weight.
    """
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(toxic)) < 2:
        return Classifier(np.zeros(BUCKETS, dtype=np.float32), bias)
    counts = np.full((2, BUCKETS), smoothing)
    for label, found in zip(toxic, _sliced_features(texts), strict=True):
        counts[label, found] += 1
    negative, positive = counts
    ratio = np.log(positive / (toxic.sum() + 2 * smoothing)) - np.log(negative / ((toxic == 0).sum() + 2 * smoothing))
    ratio[(positive + negative < LEAST_TEXTS + 2 * smoothing) | (np.abs(ratio) < LEAST_RATIO)] = 0
    told = [found[ratio[found] != 0] for found in _sliced_features(texts)]
    bucket, text = np.concatenate(told), np.repeat(np.arange(len(told), dtype=np.int32), [len(t) for t in told])
    scaled = ratio[bucket]
    weights = np.zeros(BUCKETS)
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    balance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    for step in range(1, steps + 1):
        score = np.bincount(text, weights[bucket] * scaled, minlength=len(told)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) * balance / len(told)
        slope = np.append(np.bincount(bucket, scaled * error[text], minlength=BUCKETS) + penalty * weights, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Classifier((weights * ratio).astype(np.float32), float(bias))


def _scores(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value.weights, model.value.bias
        for batch in hashing.text_slices(batches, "text"):
            sums = np.array([weights[f].sum(dtype=np.float64) for f in features(batch.column("text"))]) + bias
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], [*batch.schema.names[1:], "score"])

    return run


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = 3000
) -> Classifier:
    """Train on the texts of at most ``most`` ids of each label (1 toxic, 0 not), picked by a hash of the id.

    Null ids, null texts and other labels are left out.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    first = [marks.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    table = texts.join(F.broadcast(first[0].union(first[1])), "id").select("text", "label").toArrow()
    found = pa.concat_arrays(table.column("text").chunks) if table.num_rows else pa.array([], pa.string())
    return train(found, table.column("label").to_numpy().astype(np.int64))


def score(docs: DataFrame, model: Classifier, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` with the toxicity of the whole text from 0 to 1 as ``score_col``.

    A null or empty text has no features and gets the score of the bias alone.  A column
    named ``score_col`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != score_col.lower()]
    source = docs.select(F.col(text_col).alias("text"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)))
    kinds = ", ".join(f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept))
    scored = source.mapInArrow(_scores(docs.sparkSession.sparkContext.broadcast(model)), f"{kinds}, score double")
    return scored.toDF(*kept, score_col)
