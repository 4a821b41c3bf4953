"""Piece encoding against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import os
import random
import time

from sentencepiece import SentencePieceProcessor

from starhouse.llm.pieces import Encoder, decode_texts, encode_texts, load_vocabulary


def test_ids_equal_those_of_the_library(spark):
    rng = random.Random(6)
    texts = ["", " ", "   ", "a", "  Two  spaces \n\t tab ", "漢字 😀😀 ﬁ é\x00\x7f", "x" * 2000, "aaaaaaaaaaaaa bbbb", "word", "word", None]
    texts += ["".join(rng.choice("etaoinshrdlucmé  \n.,0") for _ in range(rng.randint(1, 90))) for _ in range(400)]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    vocabulary = load_vocabulary()
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, n_pieces int").repartition(3), vocabulary)
    got = {r.doc_id: r for r in encoded.collect()}
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [got[i].piece_ids for i in range(len(texts))] == [None if t is None else library.encode(t) for t in texts]
    assert all(r.restored and r.n_pieces == len(r.piece_ids or []) for r in got.values())
    assert {r.doc_id: r.text for r in decode_texts(encoded, vocabulary).collect()} == dict(enumerate(texts))


def test_long_texts_without_spaces():
    rng = random.Random(7)
    letters = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "+/"
    encoded = "".join(rng.choice(letters) for _ in range(100_000))  # looks like base64
    han = "".join(chr(rng.randint(0x4E00, 0x5200)) if rng.random() < 0.9 else "的。" for _ in range(100_000))
    code = "".join(rng.choice(["for(i=0;", "i++){", "return", "this.", "value", "\n", "===", "null", "}", "x" * 70]) for _ in range(4000))
    texts = [encoded, han, code, "a" * 300, "ab" * 200, "-" * 900, "\n" * 400 + "é" * 100, "word " * 30 + encoded[:65]]
    encoder = Encoder(load_vocabulary())
    started = time.process_time()
    ids, begins = encoder.encode(texts)
    assert time.process_time() - started < 30
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)] == library.encode(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, load_vocabulary()).collect() == []
