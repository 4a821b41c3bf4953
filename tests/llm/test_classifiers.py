"""Held-out accuracy of the language and toxicity classifiers on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from starhouse.llm import language_id, toxicity

ALPHABETS = {"aa": "abcde", "bb": "vwxyzé"}


def invented(rng: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, ALPHABETS[lang], rng.randint(5, 120)), lang, 1) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    net = language_id.fit(docs.filter("doc_id < 80"))
    got = {r.doc_id: r for r in language_id.identify(docs, net).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows[80:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_of_odd_texts(spark):
    texts = [None, "", "12 + 3 !", "abcd", "abcd " * 50_000, "abcd", "vvzz é"]
    docs = spark.createDataFrame([(i, t, "aa" if t else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.fit(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "aa", "aa", "aa", "aa"]
    assert language_id.fit(docs.limit(0)) is None
    assert language_id.identify(docs, None).filter("lang_pred = 'und'").count() == len(texts)


def test_windows_cover_whole_texts():
    texts = ["x" * 700, "", "é" * 128, "ab"]
    rows, text, length = language_id.windows(pa.array(texts))
    assert text.tolist() == [0, 0, 0, 2, 3] and length.tolist() == [256, 256, 188, 256, 2]
    assert b"".join(r.tobytes()[:n] for r, n in zip(rows, length, strict=True)) == "".join(texts).encode()


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = invented(rng, "abcdefgh", rng.randint(5, 60)).split()
        if i % 3 == 0:  # invented insults
            words[:0] = rng.sample(["zorkface", "grumpoid", "blathead"], 2)
        rows.append((i, " ".join(words), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "toxicity"}
    assert np.mean([(r.toxicity >= 0.7) == (r.doc_id % 3 == 0) for r in got if r.doc_id >= 200]) > 0.97


def test_toxicity_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "ab"), (4, "word " * 50_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
