"""Pseudo-likelihood of unseen texts that follow the corpus or not, and its probabilities."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from starhouse.llm import hashing, lm_scoring

SCHEMA = "doc_id long, text string, n_words string"


def test_ordered_text_scores_above_shuffled_text(spark):
    rng = random.Random(3)
    cycle = ["the", "old", "cat", "sat", "on", "a", "mat", "and", "then", "it", "slept"]

    def text(n: int) -> list[str]:
        start = rng.randrange(len(cycle))
        return [cycle[(start + i) % len(cycle)] for i in range(n)]

    rows = [(i, " ".join(text(400)), "clash") for i in range(300)]
    model = lm_scoring.train(spark.createDataFrame(rows, SCHEMA).repartition(2))
    unseen = text(200)
    shuffled = rng.sample(unseen, len(unseen))
    tests = [" ".join(unseen), " ".join(shuffled), " ".join("zq" + w for w in unseen), "", None, "cat"]
    got = lm_scoring.pseudo_likelihood(spark.createDataFrame([(i, t, "") for i, t in enumerate(tests)], SCHEMA), model)
    assert got.columns == ["doc_id", "n_words", "log_likelihood", "per_word"]
    score = {r.doc_id: r for r in got.collect()}
    assert score[0].per_word > score[1].per_word + 1 > score[2].per_word
    assert (score[3].n_words, score[3].log_likelihood, score[3].per_word) == (0, 0, None) == tuple(score[4])[1:]
    assert score[5].n_words == 1 and score[5].log_likelihood < 0


def test_class_probabilities_add_up_to_one():
    around = np.random.default_rng(0).integers(0, lm_scoring.SEEN + 1, (3, len(lm_scoring.PLACES)))
    network = lm_scoring.Network()
    every = [network.log_probability(around, np.full(3, c)) for c in range(lm_scoring.CLASSES)]
    assert np.allclose(np.exp(every).sum(axis=0), 1, atol=1e-4)


def test_neighbours_stay_inside_their_text():
    words = hashing.words(pa.array(["a b", "c"]))
    around = lm_scoring.surroundings(np.array([5, 6, 7]), words.text_of_word())
    out = lm_scoring.SEEN
    assert around.tolist() == [[out, out, out, 6, out, out], [out, out, 5, out, out, out], [out] * 6]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert lm_scoring.pseudo_likelihood(docs, lm_scoring.train(docs)).collect() == []


def test_every_word_is_trained_on_once():
    none = np.zeros(0, np.int64)
    vocabulary = lm_scoring.Vocabulary(np.zeros(0, np.uint64), none, none, np.zeros(1 << 12, np.int64), np.zeros(lm_scoring.ENDINGS, np.int64))
    shared = SimpleNamespace(value=(vocabulary, lm_scoring.Network().flat))
    batches = [pa.record_batch({"text": pa.array(["a b c " * 300, "d e"])}), pa.record_batch({"text": pa.array(["f g h"])})]
    turns = [lm_scoring._trained(shared, turn)(iter(batches)) for turn in range(lm_scoring.ROUNDS)]
    assert sum(out.column("weight")[0].as_py() for turn in turns for out in turn) == 905


def test_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(1)
    around, classes = rng.integers(0, lm_scoring.SEEN + 1, (50, len(lm_scoring.PLACES))).astype(np.int16), rng.integers(0, lm_scoring.CLASSES, 50)
    network = lm_scoring.Network()
    before = network.log_probability(around, classes).mean()
    start = network.flat.copy()
    network.train(around, classes)
    slope = network.mean * 10  # after one step the mean holds a tenth of it
    for part in rng.choice(np.flatnonzero(np.abs(slope) > 1e-3), 20, replace=False):
        moved = start.copy()
        moved[part] += 1e-2
        change = lm_scoring.Network(moved).log_probability(around, classes).mean() - before
        assert abs(-change / 1e-2 - slope[part]) < 0.02 * abs(slope[part]) + 1e-3
