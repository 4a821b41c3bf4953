"""Multi-valued reason dimension: reason sets, groups and the bridge table.

A notice cites any subset of the 19 reasons.  Each distinct subset observed
becomes one reason group; the bridge lists a group's member reasons.  Sets
travel as 19-bit masks (see :mod:`starhouse.functions.reasons`), so the set
of possible groups is bounded by 2^19 and lookups may be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.reasons import (
    concat_codes,
    keys_mask,
    mask_codes,
    mask_keys,
    reason_codes,
    reason_count,
    reason_mask,
)
from starhouse.model import REASON_FLAGS
from starhouse.operators.dimensions import SEQ
from starhouse.operators.keys import max_key, number_members

GROUP_ORDER_TEXT = "text"
GROUP_ORDER_CODES = "codes"


def with_reason_mask(notices: DataFrame) -> DataFrame:
    return notices.withColumn("reason_mask", reason_mask())


def notice_reason_sets(notices: DataFrame) -> DataFrame:
    """Per notice: codes of its true flags in declaration order, joined text and count."""
    codes = reason_codes()
    return notices.select(
        "eviction_id",
        codes.alias("reason_codes"),
        concat_codes(codes).alias("concat_reason"),
        reason_count(reason_mask()).alias("reason_count"),
    )


def _describe(masks: DataFrame) -> DataFrame:
    m = F.col("reason_mask")
    seq = [SEQ] if SEQ in masks.columns else []
    return masks.select(
        m,
        *seq,
        mask_codes(m).alias("reason_codes"),
        concat_codes(mask_codes(m)).alias("concat_reason"),
        mask_keys(m).alias("reason_keys"),
    )


def number_sets(
    masks: DataFrame, start: int, order: str, text_seq: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Key distinct masks from ``start + 1``.

    ``text`` orders by the ``|``-joined code text and ``codes`` by the code
    lists compared element by element, both in binary order.  Masks of
    several snapshots (column ``_seq``, the first snapshot a set appears in)
    are numbered snapshot by snapshot; snapshot ``text_seq`` uses text order
    and the others code-list order.
    """
    described = _describe(masks)
    if SEQ in described.columns:
        seq = F.col(SEQ)
        by_text = seq == F.lit(text_seq if text_seq is not None else -1)
        order_cols = [seq, F.when(by_text, F.col("concat_reason")), F.when(~by_text, F.col("reason_codes"))]
    else:
        order_cols = [F.col("concat_reason" if order == GROUP_ORDER_TEXT else "reason_codes")]
    keyed = number_members(described, order_cols, "reason_group_key", start=start)
    return keyed.select("reason_group_key", "reason_mask", "concat_reason", "reason_codes", "reason_keys", *keep)


def observed_masks(notices: DataFrame) -> DataFrame:
    """Distinct reason masks of ``notices`` (which carry ``reason_mask``).

    Over several snapshots each mask carries the first snapshot it appears in.
    """
    if SEQ in notices.columns:
        return notices.groupBy("reason_mask").agg(F.min(SEQ).alias(SEQ))
    return notices.select("reason_mask").distinct()


def build_reason_groups(notices: DataFrame) -> DataFrame:
    """One group per distinct set, keyed 1..n by the joined code text."""
    return number_sets(observed_masks(notices), 0, GROUP_ORDER_TEXT)


def bridge_rows(groups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(reason_group_key, reason_key) for every member of every group.

    Numbering happens before the explode, so all members share their set's key.
    """
    return groups.select(
        "reason_group_key", F.explode("reason_keys").alias("reason_key"), *keep
    ).select(F.col("reason_group_key").cast("int"), F.col("reason_key").cast("int"), *keep)


def bridge_to_sets(bridge: DataFrame) -> DataFrame:
    """Each group's ascending member key list (repeats kept) and its mask."""
    return bridge.groupBy("reason_group_key").agg(
        F.sort_array(F.collect_list("reason_key")).alias("rk_array"),
        F.bit_or(keys_mask(F.col("reason_key"))).cast("int").alias("reason_mask"),
    )


def group_lookup(bridge: DataFrame) -> DataFrame:
    """(reason_mask, reason_group_key) of every group in the bridge."""
    return bridge_to_sets(bridge).select("reason_mask", "reason_group_key")


def new_groups(
    bridge: DataFrame,
    notices: DataFrame,
    order: str = GROUP_ORDER_CODES,
    start: int | None = None,
    text_seq: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sets of ``notices`` that match no group of ``bridge``, keyed after its maximum (or ``start``).

    With ``keep=[SEQ]`` each group carries the first snapshot that it appears in.
    """
    unseen = observed_masks(notices).join(group_lookup(bridge), "reason_mask", "left_anti")
    if start is None:
        start = max_key(bridge, "reason_group_key")
    return number_sets(unseen, start, order, text_seq, keep)


def assign_groups(notices: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach ``reason_group_key`` by exact set equality (mask equality).

    The lookup holds at most 2^19 small rows, so it is broadcast.
    """
    return notices.join(F.broadcast(lookup.select("reason_mask", "reason_group_key")), "reason_mask", "left")


# Reasons whose subsets are spread at once: at most 2^5 rows from one.
BITS_AT_ONCE = 5


def superset_counts(counts: DataFrame) -> DataFrame:
    """Notices citing at least each set of reasons, from ``notices`` per exact set (``reason_mask``).

    A few reasons at a time, each set passes its count to the sets without some of them.  No
    step holds more than one row for each of the 2^19 sets.
    """
    for low in range(0, len(REASON_FLAGS), BITS_AT_ONCE):
        here = F.shiftright("reason_mask", low).bitwiseAND((1 << BITS_AT_ONCE) - 1)
        parts = F.filter(F.sequence(F.lit(0), F.lit((1 << BITS_AT_ONCE) - 1)), lambda part: part.bitwiseAND(here) == part)
        smaller = F.explode(F.transform(parts, lambda part: F.col("reason_mask") + F.shiftleft(part - here, low)))
        counts = counts.select(smaller.alias("reason_mask"), "notices").groupBy("reason_mask").agg(F.sum("notices").alias("notices"))
    return counts
