"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space that a text of ASCII characters can hold besides single spaces.
ASCII_GAPS = ("  ", "\t", "\n", "\x0b", "\f", "\r")


def address_key(address: Column) -> Column:
    """Upper-cased, trimmed address with inner white space collapsed; NULL if empty.

    White space is Unicode white space, so a no-break space counts as a blank.
    """
    upper = F.upper(address)
    # Most addresses have nothing to collapse, which is far cheaper to see than to match a pattern.
    gaps = F.octet_length(address) != F.length(address)
    for gap in ASCII_GAPS:
        gaps = gaps | address.contains(gap)
    spaced = F.when(gaps, F.regexp_replace(upper, r"(?U)\s+", " ")).otherwise(upper)
    # nullif computes the key once; a condition on the key beside the key would take it twice.
    return F.nullif(F.trim(spaced), F.lit(""))


def triple_part(col: Column) -> Column:
    """A location part with NULL read as 'Unknown'."""
    return F.coalesce(col, F.lit("Unknown"))
