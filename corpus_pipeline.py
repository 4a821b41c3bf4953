"""Prepare training text: filter, deduplicate, decontaminate and encode the table ``documents``.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps with the columns of
``documents``; the last returns piece ids.  ``run`` writes every stage's result as Parquet below
the session's shared folder and reads it again, so a lost executor never repeats earlier stages.
Rows with null or empty texts pass all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import toxicity
from starhouse.llm.decontamination import contamination
from starhouse.llm.line_dedup import drop_recurring_lines
from starhouse.llm.near_dedup import near_duplicates
from starhouse.llm.pieces import encode_texts, load_vocabulary
from starhouse.sources.tables import read_table
from starhouse.storage import fresh_path

TOXIC = 0.7


def keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row`` and a key that only rows with equal id and text share."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("doc_id", "text").alias("key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the table ``labels`` scores as toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score(keyed(docs).select("row", "row.text"), model, score_col="score")
    return scored.filter(F.col("text").isNull() | (F.col("score") < TOXIC)).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take recurring lines out of the documents; all documents stay."""
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars")))
    cleaned = drop_recurring_lines(docs.select(rest.alias("rest"), "text"), id_col="rest")
    cleaned = cleaned.select("rest.*", "text", F.length("text").cast("long").alias("n_chars"))
    return cleaned.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of equal rows."""
    rows = keyed(docs)
    found = near_duplicates(rows.select(F.struct("row.doc_id", "key").alias("id"), "row.text"), id_col="id")
    kept = found.filter("kept").select("id.key")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the table ``benchmark``."""
    rows = keyed(docs)
    found = contamination(rows.select("key", "row.text"), read_table(spark, data_dir, "benchmark"), id_col="key")
    return rows.join(found.filter("contaminated").select("key"), "key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents as piece ids."""
    return encode_texts(docs, load_vocabulary(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``: piece ids of the documents that are kept."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
