"""The corpus pipeline on a few documents whose texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_its_own_cases(spark, tmp_path):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    text = lambda n=60: " ".join(word() for _ in range(n))
    benchmark = [(1, text(20)), (2, text(30))]
    toxic = lambda: text(20) + " zorkface grumpoid " + text(20) + " blathead"
    rows = {i: toxic() if i % 4 == 0 else text() for i in range(100)}
    copied = text(200)
    rows |= {200: copied, 201: copied, 202: copied + " end", 203: "start " + copied}
    rows |= {300: text() + " " + benchmark[0][1], 301: benchmark[1][1].upper()}
    rows |= {400 + i: f"{text()}\nall rights reserved by us\n{text()}" for i in range(8)}
    rows |= {500: None, 501: "", 502: "\n"}
    data = [(i, t, "aa", "made", len(t) if t is not None else None, "clash") for i, t in rows.items()]
    docs = spark.createDataFrame(data + data[101:102], "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(70)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert name == "piece encoding" or found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    clean = [i for i in range(100) if i % 4]
    rest = [*range(400, 408), 500, 501, 502]
    assert kept["toxicity"] == sorted([*clean, 200, 201, 201, 202, 203, 300, 301, *rest])
    assert kept["line dedup"] == kept["toxicity"]
    assert kept["near dedup"] == [*clean, 200, 300, 301, *rest]
    assert kept["decontamination"] == kept["piece encoding"] == [*clean, 200, *rest]
    lines = spark.read.parquet(f"{tmp_path}/line dedup").filter("doc_id >= 400 and text is not null")
    assert not any("reserved" in r.text or r.n_chars != len(r.text) for r in lines.collect())
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*kept["piece encoding"]}
