"""Runnable corpus jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.

Each takes (spark, data_dir), or the documents themselves, and works on the whole of its tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import language_id, lm_scoring, toxicity
from starhouse.llm.decontamination import contamination
from starhouse.llm.embedding_dedup import near_duplicate_vectors
from starhouse.llm.line_dedup import drop_recurring_lines
from starhouse.llm.main_text import main_texts
from starhouse.llm.manifest import content_hash, folded_root, merkle_manifest, siblings
from starhouse.llm.near_dedup import near_duplicates
from starhouse.llm.periodic_runs import collapse_runs
from starhouse.llm.pieces import encode_texts, load_vocabulary
from starhouse.llm.substring_dedup import remove_repeated_passages
from starhouse.llm.surrogates import replace_personal_data
from starhouse.sources.tables import read_table


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words repeated 35-word windows cover in each document, and a digest of what is left."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles, and which one of each to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, percent=80)


def fold(folds: int) -> Column:
    """The documents' fold for training and evaluation: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier that has seen the labels of two folds in three."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.filter(fold(3) != 1))
    scored = toxicity.score(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a network trained on four folds in five."""
    docs = read_table(spark, data_dir, "documents")
    net = language_id.fit(docs.filter(fold(5) != 0))
    found = language_id.identify(docs, net)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items they come from."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.95 or more, and which one of each to keep."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with a check that decoding them gives the text back."""
    return encode_texts(read_table(spark, data_dir, "documents"), load_vocabulary())


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with keyed surrogates in place of personal data and secrets.

    The key is the session's setting ``starhouse.surrogates.key``.  Set it to a secret before
    publishing anything: with the default, anyone can check guesses.
    """
    key = spark.conf.get("starhouse.surrogates.key", "not a secret")
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    return lm_scoring.pseudo_likelihood(docs, lm_scoring.train(docs))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the one with most periods, and digests of all runs and of what is left without them."""
    found = collapse_runs(docs)
    more = lambda a, b: a.length * b.period > b.length * a.period
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    longest = F.reduce("runs", nothing, lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def manifest_check(docs: DataFrame, received: str) -> DataFrame:
    """Merkle proofs of all documents, and whether their texts as received (column ``received``) still lead to the root."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    claimed = content_hash(*(F.col(received if c == "text" else c) for c in columns))
    proven = merkle_manifest(docs, columns, claimed=claimed).withColumn("folded_root", folded_root(F.col("claimed"), F.col("path")))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, data_dir, "pages"), keep=["page_id", "url"]).select("*", F.length("text").cast("long").alias("n_chars"))
