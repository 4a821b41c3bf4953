"""Column expressions that turn the 19 reason flags into reason sets.

Three encodings of one set are used:

* the list of codes in declaration order (``['Unknown']`` when none is true),
  and its ``|``-joined text, which name a set for people and order groups;
* a 19-bit mask (bit ``k-1`` for reason key ``k``; 0 for the empty set), the
  compact join key between notices and groups;
* the ascending list of reason keys (``[-1]`` for the empty set), as the
  bridge table stores it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.model import REASONS, UNKNOWN, UNKNOWN_KEY


def reason_codes(flag_prefix: str = "") -> Column:
    """Codes of the true flags in declaration order; NULL counts as false."""
    codes = F.array_compact(
        F.array(*[F.when(F.col(flag_prefix + code), F.lit(code)) for _, code, _ in REASONS])
    )
    return F.when(F.size(codes) == 0, F.array(F.lit(UNKNOWN))).otherwise(codes)


def reason_mask(flag_prefix: str = "") -> Column:
    """19-bit mask of the true flags; NULL counts as false."""
    bits = [
        F.when(F.col(flag_prefix + code), F.lit(1 << (key - 1))).otherwise(F.lit(0))
        for key, code, _ in REASONS
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).cast("int")


def reason_count(mask: Column) -> Column:
    return F.bit_count(mask).cast("int")


def mask_codes(mask: Column) -> Column:
    """Codes of a mask in declaration order (``['Unknown']`` for 0)."""
    codes = F.array_compact(
        F.array(
            *[
                F.when(F.shiftright(mask, key - 1).bitwiseAND(F.lit(1)) == 1, F.lit(code))
                for key, code, _ in REASONS
            ]
        )
    )
    return F.when(mask == 0, F.array(F.lit(UNKNOWN))).otherwise(codes)


def mask_keys(mask: Column) -> Column:
    """Ascending reason keys of a mask (``[-1]`` for 0)."""
    keys = F.array_compact(
        F.array(
            *[
                F.when(F.shiftright(mask, key - 1).bitwiseAND(F.lit(1)) == 1, F.lit(key))
                for key, _, _ in REASONS
            ]
        )
    )
    return F.when(mask == 0, F.array(F.lit(UNKNOWN_KEY))).otherwise(keys)


def keys_mask(reason_key: Column) -> Column:
    """Bit of one reason key (0 for the unknown key), to be summed per group."""
    return F.when(reason_key > 0, F.pow(F.lit(2), reason_key - 1).cast("int")).otherwise(F.lit(0))


def concat_codes(codes: Column) -> Column:
    return F.array_join(codes, "|")
