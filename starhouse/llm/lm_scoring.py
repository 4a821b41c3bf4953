"""Masked pseudo-likelihood of documents under a small bidirectional network.

Each word is predicted from the words on both sides of it, itself hidden, and a document's
score is the sum of these conditional log-probabilities.  The network predicts a class in two
steps, first its group, then its place in the group, so 4,096 classes cost as much as 128.
Frequent words are classes of their own, all others share one per word ending.  Within such
a class a word has the share that its count in the corpus gives it.

Counts come from all documents.  Every word is trained on once: each partition takes Adam steps
on its words, one slice of texts after the other, and the partitions' networks are averaged
after each round.  What is learned grows with the corpus while no task holds more than a slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import hashing

GROUPS, IN_GROUP = 64, 64
CLASSES = GROUPS * IN_GROUP
ENDINGS = 256
FREQUENT = CLASSES - ENDINGS
KNOWN, KNOWN_ENDINGS = 448, 64  # what the network sees of a neighbour: the most frequent words, and coarser endings
SEEN = KNOWN + KNOWN_ENDINGS
PLACES = (-3, -2, -1, 1, 2, 3)  # neighbours that a word is predicted from
HIDDEN = 32
COUNT_BITS = (12, 20)  # counts of rare words are kept in about four buckets a word, within these bounds
ROUNDS = 2  # each takes every second word
BATCH = 2048
BLOCK = 8192  # words that are scored at a time
RATE = 0.005
LARGEST = 1.0  # bound on output weights, which keeps the exponentials finite


@dataclass
class Vocabulary:
    """Sorted hashes of frequent words with their ranks, counts by rank, and counts of rare words by bucket and ending."""

    frequent: np.ndarray
    rank: np.ndarray
    frequent_count: np.ndarray
    bucket_count: np.ndarray
    ending_count: np.ndarray

    def classes(self, words: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word, and what its neighbours see of it."""
        ending = endings(words)
        out = FREQUENT + ending
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words.hash), len(self.frequent) - 1)
            out = np.where(self.frequent[at] == words.hash, self.rank[at], out)
        return out, np.where(out < KNOWN, out, KNOWN + ending % KNOWN_ENDINGS)

    def log_share(self, words: hashing.Words, classes: np.ndarray) -> np.ndarray:
        """Log-probability of each word within its class: 0 for frequent words."""
        bits = len(self.bucket_count).bit_length() - 1
        count = self.bucket_count[(words.hash >> np.uint64(64 - bits)).astype(np.int64)] + 1
        total = self.ending_count[np.maximum(classes - FREQUENT, 0)] + 1
        return np.where(classes < FREQUENT, 0, np.log(np.minimum(count / total, 1)))


def endings(words: hashing.Words) -> np.ndarray:
    """Class of a word's last two bytes."""
    last, before = words.data[words.end - 1].astype(np.uint64), words.data[np.maximum(words.end - 2, words.start)]
    return (hashing.mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []

    def added() -> tuple[np.ndarray, ...]:
        word, ending, count = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.argsort(word, kind="stable")
        begins = np.flatnonzero(np.append(True, np.diff(word[order].view(np.int64)) != 0))
        return word[order][begins], ending[order][begins], np.add.reduceat(count[order], begins)

    for batch in hashing.text_slices(batches, "text"):
        words = hashing.words(batch.column("text"), lower=True)
        if len(words.hash):
            word, first, count = np.unique(words.hash, return_index=True, return_counts=True)
            held.append((word, endings(words)[first], count))
        if len(held) == 32:
            held = [added()]
    if held:
        word, ending, count = added()
        yield pa.record_batch({"word": pa.array(word.view(np.int64)), "ending": pa.array(ending), "count": pa.array(count)})


def corpus_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count the words of all texts; what reaches the driver grows with the number of words up to a bound."""
    counts = texts.mapInArrow(_word_counts, "word long, ending long, count long").groupBy("word", "ending").agg(F.sum("count").alias("count"))
    counts = counts.persist()
    best = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
    top = np.array([r.word for r in best], dtype=np.int64)
    rare = counts.filter(~F.col("word").isin(top.tolist())) if len(top) else counts
    bits = min(max(int(rare.count()).bit_length() + 2, COUNT_BITS[0]), COUNT_BITS[1])
    bucket = F.shiftrightunsigned("word", 64 - bits)
    sums = []
    for key, size in ((bucket, 1 << bits), (F.col("ending"), ENDINGS)):
        table = rare.groupBy(key.alias("key")).agg(F.sum("count").alias("count")).toArrow()
        sums.append(np.zeros(size, dtype=np.int64))
        sums[-1][table.column("key").to_numpy()] = table.column("count").to_numpy()
    counts.unpersist()
    order = np.argsort(top.view(np.uint64))
    return Vocabulary(top.view(np.uint64)[order], order, np.array([r["count"] for r in best], dtype=np.int64), *sums)


def add_rows(out: np.ndarray, index: np.ndarray, rows: np.ndarray, times: int = 1) -> None:
    """Set each row of ``out`` to the sum of the ``rows`` with its index; each row has ``times`` indices in a row."""
    index, columns = index.astype(np.intp), np.ascontiguousarray(rows.T, dtype=np.float64)
    # Column by column, which takes half the time of adding up sorted rows.
    out[:] = np.array([np.bincount(index, np.repeat(column, times), len(out)) for column in columns]).T


def softmax(logits: np.ndarray, total: float = 1) -> np.ndarray:
    """Probabilities by row, scaled to this ``total``."""
    np.exp(logits, out=logits)
    logits *= total / logits.sum(axis=1, keepdims=True)
    return logits


def log_softmax(logits: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """Log-probability of the column picked in each row."""
    own = logits[np.arange(len(picked)), picked]
    np.exp(logits, out=logits)
    return own - np.log(logits.sum(axis=1))


class Network:
    """Position-wise embeddings of the neighbours, one hidden layer, a softmax over groups and one over places.

    All groups share the weights of the second softmax; each scales the hidden layer in its own
    way and has its own offsets.
    """

    SHAPES = ((len(PLACES), SEEN + 1, HIDDEN), (HIDDEN,), (HIDDEN, GROUPS), (GROUPS,), (GROUPS, HIDDEN), (HIDDEN, IN_GROUP), (GROUPS, IN_GROUP))

    def __init__(self, flat: np.ndarray | None = None) -> None:
        if flat is None:
            rng = np.random.default_rng(7)
            flat = np.concatenate([rng.normal(0, 0.1, int(np.prod(s))) for s in self.SHAPES]).astype(np.float32)
        self.flat = flat.astype(np.float32)
        self.step, self.mean, self.square = 0, np.zeros_like(self.flat), np.zeros_like(self.flat)
        edges = np.cumsum([0, *(int(np.prod(s)) for s in self.SHAPES)])
        self.parts = [self.flat[a:b].reshape(s) for a, b, s in zip(edges[:-1], edges[1:], self.SHAPES, strict=True)]

    @classmethod
    def of_counts(cls, vocabulary: Vocabulary) -> Network:
        """A network that starts from the classes' shares of the corpus."""
        network = cls()
        count = np.ones((GROUPS, IN_GROUP))
        count.flat[: len(vocabulary.frequent_count)] += vocabulary.frequent_count
        count.flat[FREQUENT:] += vocabulary.ending_count
        groups = count.sum(axis=1)
        network.parts[3][:], network.parts[6][:] = np.log(groups / groups.sum()), np.log(count / groups[:, None])
        return network

    def predict(self, around: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hidden layer as the groups and as the places see it, and the logits of both."""
        inputs, shift, to_group, group_bias, scale, to_place, place_bias = self.parts
        hidden = inputs[0].take(around[:, 0], axis=0)
        for k in range(1, len(PLACES)):
            hidden += inputs[k].take(around[:, k], axis=0)
        hidden += shift
        np.tanh(hidden, out=hidden)
        scaled = (1 + scale).take(group, axis=0)
        scaled *= hidden
        groups, places = hidden @ to_group, scaled @ to_place
        groups += group_bias
        places += place_bias.take(group, axis=0)
        return hidden, scaled, groups, places

    def log_probability(self, around: np.ndarray, classes: np.ndarray) -> np.ndarray:
        out = np.empty(len(classes))
        for at in range(0, len(classes), BLOCK):
            part = slice(at, at + BLOCK)
            group, place = np.divmod(classes[part], IN_GROUP)
            _, _, groups, places = self.predict(around[part], group)
            out[part] = log_softmax(groups, group) + log_softmax(places, place)
        return out

    def train(self, around: np.ndarray, classes: np.ndarray) -> None:
        """One pass of Adam steps on the cross entropy, which go on from those of earlier calls."""
        slopes = Network(np.zeros_like(self.flat))
        mean, square = self.mean, self.square
        _, _, to_group, group_bias, scale, to_place, place_bias = self.parts
        tables = (np.arange(len(PLACES)) * (SEEN + 1)).astype(np.int16)
        for at in range(0, len(classes), BATCH):
            self.step += 1
            x, (group, place) = around[at : at + BATCH], np.divmod(classes[at : at + BATCH].astype(np.int16), IN_GROUP)
            hidden, scaled, groups, places = self.predict(x, group)
            each, share = np.arange(len(x)), 1 / len(x)
            for found, right in ((softmax(groups, share), group), (softmax(places, share), place)):
                found[each, right] -= share
            from_place = places @ to_place.T
            back = (groups @ to_group.T + from_place * (1 + scale[group])) * (1 - hidden**2)
            add_rows(slopes.parts[0].reshape(-1, HIDDEN), (x + tables).ravel(), back, len(PLACES))
            slopes.parts[1][:] = back.sum(axis=0)
            slopes.parts[2][:], slopes.parts[3][:] = hidden.T @ groups, groups.sum(axis=0)
            add_rows(slopes.parts[4], group, from_place * hidden)
            slopes.parts[5][:] = scaled.T @ places
            add_rows(slopes.parts[6], group, places)
            mean += 0.1 * (slopes.flat - mean)
            square += 0.01 * (slopes.flat**2 - square)
            self.flat -= RATE * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.99**self.step)) + 1e-6)
            for weights in (to_group, to_place, scale):
                np.clip(weights, -LARGEST, LARGEST, out=weights)
            for bias in (group_bias, place_bias):
                np.clip(bias, -30, 20, out=bias)


def surroundings(seen: np.ndarray, text: np.ndarray) -> np.ndarray:
    """What each word sees of its neighbours; ``SEEN`` stands for places outside its text."""
    out = np.full((len(seen), len(PLACES)), SEEN, dtype=np.int16)
    for k, step in enumerate(PLACES):
        here = np.arange(max(0, -step), len(seen) - max(0, step))
        here = here[text[here] == text[here + step]]
        out[here, k] = seen[here + step]
    return out


def _trained(shared, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, flat = shared.value
        network, trained, rng = Network(flat.copy()), 0, np.random.default_rng(turn)
        for batch in hashing.text_slices(batches, "text"):
            words = hashing.words(batch.column("text"), lower=True)
            classes, seen = vocabulary.classes(words)
            picked = rng.permutation(np.arange(turn, len(classes), ROUNDS))
            network.train(surroundings(seen, words.text_of_word())[picked], classes[picked])
            trained += len(picked)
        if trained:
            yield pa.record_batch({"weight": pa.array([trained]), "network": pa.array([network.flat.tobytes()], pa.binary())})

    return run


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, weight = None, 0
    for batch in batches:
        for n, network in zip(batch.column("weight").to_pylist(), batch.column("network"), strict=True):
            values = np.frombuffer(network.as_buffer(), dtype=np.float32).astype(np.float64) * n
            total, weight = values if total is None else total + values, weight + n
    if weight:
        yield pa.record_batch({"weight": pa.array([weight]), "network": pa.array([(total / weight).astype(np.float32).tobytes()], pa.binary())})


def train(docs: DataFrame, text_col: str = "text") -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary and network of a corpus."""
    texts = docs.select(F.col(text_col).alias("text"))
    context = docs.sparkSession.sparkContext
    vocabulary = corpus_vocabulary(texts)
    flat = Network.of_counts(vocabulary).flat
    for turn in range(ROUNDS):
        kind = "weight long, network binary"
        rows = texts.mapInArrow(_trained(context.broadcast((vocabulary, flat)), turn), kind).repartition(8).mapInArrow(_averaged, kind).collect()
        if rows:
            flat = np.average([np.frombuffer(r.network, dtype=np.float32) for r in rows], axis=0, weights=[r.weight for r in rows]).astype(np.float32)
    return vocabulary, flat


def _scores(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, flat = shared.value
        network = Network(flat)
        for batch in hashing.text_slices(batches, "text"):
            words = hashing.words(batch.column("text"), lower=True)
            (classes, seen), text = vocabulary.classes(words), words.text_of_word()
            found = network.log_probability(surroundings(seen, text), classes) + vocabulary.log_share(words, classes)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_words": pa.array(np.diff(words.first)),
                    "log_likelihood": pa.array(np.bincount(text, found, minlength=batch.num_rows), pa.float64()),
                }
            )

    return run


def pseudo_likelihood(docs: DataFrame, model: tuple[Vocabulary, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: ``id_col``, ``n_words``, ``log_likelihood`` and ``per_word``, its mean over the words.

    Words are separated by spaces, tabs and line breaks, with A-Z lower-cased.  A null or empty
    text has a log-likelihood of 0 and a null mean.  One row per input row; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    scored = source.mapInArrow(_scores(shared), f"id {kind}, n_words long, log_likelihood double")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.withColumnRenamed("id", id_col).withColumn("per_word", mean)
