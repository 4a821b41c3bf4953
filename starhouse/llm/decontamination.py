"""Benchmark passages inside documents, found by winnowing.

Every text keeps the smallest hash of each ``WINNOW`` neighbouring ``GRAM``-word runs as a
fingerprint.  A shared span of ``WINDOW`` words holds ``WINNOW`` such runs, so it always
leaves a shared fingerprint.  Documents with a fingerprint of the benchmark are then searched
for the benchmark's windows themselves, word for word.  Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.storage import cut_lineage

WINDOW = 10  # words of a benchmark item that count as contamination
GRAM = 8
WINNOW = WINDOW - GRAM + 1
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 1_000_000  # fingerprints or windows of the benchmark that are sent to every executor


def text_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of letters, digits and everything beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _next(df: DataFrame, name: str, left: str, right: str, skip: int, combine) -> DataFrame:
    """Add column ``name``: each element of ``left`` combined with the one ``skip`` places on in ``right``."""
    return df.withColumn(name, F.zip_with(left, F.slice(right, skip + 1, F.greatest(F.size(right), F.lit(1))), combine))


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Add the distinct winnowed hashes of the array column ``words`` as ``prints``.

    Runs cut off by the end of a text add a few hashes of shorter runs, which do no harm.
    """
    together, lower = lambda a, b: F.xxhash64(a, b), lambda a, b: F.least(a, b)
    df = _next(df, "two", "words", "words", 1, together)
    df = _next(df, "four", "two", "two", 2, together)
    df = _next(df, "gram", "four", "four", 4, together)
    df = _next(df, "least", "gram", "gram", 1, lower)
    df = _next(df, "prints", "least", "least", 1, lower)
    return df.withColumn("prints", F.array_distinct("prints")).drop("two", "four", "gram", "least")


def _small(df: DataFrame) -> DataFrame:
    """``df`` written out, marked for broadcast if it has few enough rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _runs(length: int) -> Column:
    """Every run of ``length`` words in ``words``, joined by spaces."""
    last = F.size("words") - length + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.concat_ws(" ", F.slice("words", i, length)))
    return F.when(last > 0, runs)


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """What each document shares with the items of ``benchmark``.

    A window is ``WINDOW`` consecutive words of an item, or all words of a shorter one.  Returns
    ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (ids of
    the items found, as sorted strings) and ``contaminated``, one row per input row.  Null and
    empty texts have no words.  Items with a null id mark words but are not listed.  Other columns
    are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), text_words(F.col(item_text_col)).alias("words")).filter(F.size("words") > 0)
    items = cut_lineage(items.distinct())
    length = F.least(F.size("words"), F.lit(WINDOW))
    lengths = [r[0] for r in items.select(length.alias("length")).distinct().collect()]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    texts = source.select("id", "doc", text_words(F.col("text")).alias("words"))

    known = _small(with_fingerprints(items).select(F.explode("prints").alias("print")).dropna().distinct().withColumn("known", F.lit(True)))
    every = with_fingerprints(texts).select("id", "doc", F.size("words").alias("n_words"), F.posexplode_outer("prints").alias("at", "print"))
    marked = cut_lineage(
        every.join(known, "print", "left")
        .groupBy("doc", "id", "n_words")
        .agg(F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("copies"), F.coalesce(F.max("known"), F.lit(False)).alias("known"))
    )

    hits = None
    for n in lengths:
        windows = _small(items.filter(length == n).select("item", F.explode(_runs(n)).alias("run")).distinct())
        searched = texts
        if n == WINDOW:
            searched = source.join(marked.filter("known").select("doc").distinct(), "doc").select("doc", text_words(F.col("text")).alias("words"))
        found = searched.select("doc", F.posexplode(_runs(n)).alias("start", "run")).join(windows, "run")
        found = found.select("doc", "item", "start", (F.col("start") + n).alias("end"))
        hits = found if hits is None else hits.union(found)
    result = marked.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    none = F.array().cast("array<string>")
    if hits is None:
        result = result.withColumns({"n_hit": F.lit(0).cast("long"), "items": none})
    else:
        hits = cut_lineage(hits)
        spans = hits.groupBy("doc", "start").agg(F.max("end").alias("end"))
        before = F.max("end").over(Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
        new = F.col("end") - F.greatest("start", F.coalesce("before", "start"))
        covered = spans.withColumn("before", before).groupBy("doc").agg(F.sum(F.greatest(new, F.lit(0))).alias("n_hit"))
        named = hits.groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
        result = result.join(covered.join(named, "doc"), "doc", "left")
    return result.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
