"""Address variants of one building."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.text import address_key
from starhouse.operators.components import components
from starhouse.storage import cut_lineage

STREET_TYPES = {"AVE": "AVENUE", "BLVD": "BOULEVARD", "CT": "COURT", "LN": "LANE", "PL": "PLACE", "ST": "STREET", "TER": "TERRACE"}
# Shorter words and numbers differ by one character too easily.
LEAST_LETTERS = 6


def address_form(address: Column) -> Column:
    """An address without what follows the first comma, its street type written out; NULL if nothing is left."""
    form = F.trim(F.substring_index(address_key(address), ",", 1))
    for short, full in STREET_TYPES.items():
        form = F.regexp_replace(form, f"(^| ){short}$", f"$1{full}")
    return F.when(form != "", form)


def similar_forms(forms: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join the forms which differ in one character of one longer word.

    A form is blocked under every such word with one character left out.  Words that agree
    without their character number i differ in that character only; a longer word agrees with the
    whole shorter one.  All forms of a block link to one of them, never to each other, and a
    block holds at most one form for each letter and place.
    """
    words = forms.select("form", F.split("form", " ").alias("words"))
    each = words.select("form", "words", F.posexplode("words").alias("at", "word")).where(
        (F.col("at") > 0) & (F.char_length("word") >= LEAST_LETTERS) & ~F.col("word").rlike(r"\p{Nd}")
    )
    around = F.transform("words", lambda w, i: F.when(i == F.col("at"), F.lit("")).otherwise(w))
    each = each.select("form", F.concat_ws(" ", around).alias("around"), "at", "word")
    cut = each.select("form", "around", "at", "word", F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("i"))
    short = F.concat(F.expr("substring(word, 1, i - 1)"), F.expr("substring(word, i + 1)"))
    cut = cut.select("form", "around", "at", "i", short.alias("left"))
    whole = each.select("form", "around", "at", F.lit(0).alias("i"), F.col("word").alias("left"))
    replaced = Window.partitionBy("around", "at", "i", "left")
    swapped = cut.select("form", F.min("form").over(replaced).alias("other"))
    shorter = cut.drop("i").join(whole.select("around", "at", "left", F.col("form").alias("other")), ["around", "at", "left"]).select("form", "other")
    return swapped.unionByName(shorter).where("form <> other").select(F.col("form").alias("a"), F.col("other").alias("b")).distinct()


def building_variants(current: DataFrame) -> DataFrame:
    """Each address with its notices, the building that it is a variant of, and that building's notices."""
    addresses = current.groupBy("address").agg(F.count(F.lit(1)).alias("notices")).withColumn("form", address_form(F.col("address")))
    addresses = cut_lineage(addresses.where("form is not null"))
    forms = addresses.groupBy("form").agg(F.sum("notices").alias("n"))
    labels = components(similar_forms(forms)).withColumnRenamed("node", "form")
    members = forms.join(labels, "form", "left").withColumn("component", F.coalesce("component", "form"))
    buildings = members.groupBy("component").agg(F.min(F.struct(-F.col("n"), F.col("form").alias("name"))).alias("best"), F.sum("n").alias("building_notices"))
    named = members.select("form", "component").join(buildings, "component").select("form", F.col("best.name").alias("building"), "building_notices")
    return addresses.join(named, "form").select("address", "notices", "building", "building_notices")
