"""Strict text-to-number casts for census measures.

A cell is valid when it is NULL or, after trimming surrounding blanks, an
optional sign and digits with at most one decimal point (none for integers)
whose value fits the target type.  Extra decimals round half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DEC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _trimmed(raw: Column) -> Column:
    # Blanks are spaces, tabs and line breaks around the value.
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def strict_value(raw: Column, target: T.DataType) -> Column:
    """The cast value, NULL for NULL input and for an invalid cell."""
    pattern = _INT_PATTERN if isinstance(target, T.IntegerType) else _DEC_PATTERN
    text = _trimmed(raw)
    return F.when(text.rlike(pattern), text.try_cast(target)).cast(target)


def cast_ok(raw: Column, target: T.DataType) -> Column:
    """True when the cell is NULL or casts strictly to ``target``."""
    return raw.isNull() | strict_value(raw, target).isNotNull()
