"""Removal of lines whose template recurs across documents, such as menus, licences and log entries.

Lines are parsed like log messages with a tree of fixed depth: the first levels are a line's
number of tokens and its leading tokens, and each leaf holds templates.  A line joins the
most similar template of its leaf, and tokens in which they differ become variable fields.
Tokens with digits are variable from the start.  Each slice of texts builds its own templates
first, so that a line found everywhere reaches its leaf's task once per slice.

Copies of a whole document repeat its lines without making them boilerplate.  Equal texts
therefore count once, and recurring lines that follow each other are judged by what stands
before and after all of them: a template is dropped only if that differs in most of its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import hashing
from starhouse.llm.groups import whole_groups
from starhouse.storage import cut_lineage

LEADING = 3  # leading tokens that choose a leaf
SIMILAR = 0.7  # share of equal tokens with which a line joins a template
COPY_BITS = 24  # low bits of a document's number, which tell equal texts apart
SLICE = 4 << 20
NEWLINE, ANY = ord("\n"), np.uint8(0)
IS_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))


def generalise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join rows of equal length to templates in order: each row's template, and the templates."""
    made = rows[:1].copy()
    owner = np.zeros(len(rows), dtype=np.int64)
    for i in range(1, len(rows)):
        equal = (made == rows[i]).sum(axis=1)
        best = int(equal.argmax())
        if equal[best] >= SIMILAR * rows.shape[1]:
            made[best][made[best] != rows[i]] = ANY
        else:
            best = len(made)
            made = np.append(made, rows[i : i + 1], axis=0)
        owner[i] = best
    return owner, made


class Lines:
    """The lines of some texts that hold words: text, number in the text, leaf, and one byte per token."""

    def __init__(self, texts: pa.Array) -> None:
        words = hashing.words(texts)
        breaks = np.append(0, np.cumsum(words.data == NEWLINE))
        digits = np.append(0, np.cumsum(IS_DIGIT[words.data]))
        varies = digits[words.end] > digits[words.start]
        token = np.where(varies, np.uint64(0), words.hash)
        self.token = np.where(varies, ANY, (token >> np.uint64(56)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
        text, place = words.text_of_word(), breaks[words.start]
        new = np.ones(len(token), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1])
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.append(self.first, len(token)))
        self.text = text[self.first]
        _, offsets = hashing.text_buffer(texts)
        self.number = place[self.first] - breaks[offsets[:-1]][self.text]
        self.leaf = hashing.mix(self.size.astype(np.uint64))
        for k in range(LEADING):
            longer = self.size > k
            self.leaf[longer] = hashing.mix(self.leaf[longer] + token[self.first[longer] + k])
        up, down = hashing.WORDS[0].get(len(token) + 1)
        total = np.append(np.uint64(0), np.cumsum(token * up[: len(token)], dtype=np.uint64))
        self.whole = hashing.mix((total[self.first + self.size] - total[self.first]) * down[self.first] + self.leaf)
        side = (self.leaf >> np.uint64(32)).astype(np.uint32).view(np.int32)
        same = self.text[1:] == self.text[:-1]
        self.before, self.after = np.zeros((2, len(self.first)), dtype=np.int32)
        self.before[1:], self.after[:-1] = np.where(same, side[:-1], 0), np.where(same, side[1:], 0)


def _local_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.text_slices(batches, "text", SLICE):
        lines = Lines(batch.column("text"))
        if not len(lines.first):
            continue
        _, first, group = np.unique(lines.whole, return_index=True, return_inverse=True)
        templates = [lines.token[lines.first[i] : lines.first[i] + lines.size[i]] for i in first]
        order = np.argsort(lines.leaf[first], kind="stable")
        edges = np.flatnonzero(np.diff(lines.leaf[first][order])) + 1
        owner = np.arange(len(first))
        for part in np.split(order, edges):
            if len(part) > 1:
                joined, made = generalise(np.stack([templates[i] for i in part]))
                heads = part[np.unique(joined, return_index=True)[1]]
                owner[part] = heads[joined]
                for head, template in zip(heads, made, strict=True):
                    templates[head] = template
        group = owner[group]
        order = np.lexsort((lines.number, lines.text, group))
        starts = np.append(np.flatnonzero(np.append(True, np.diff(group[order]) > 0)), len(order))
        heads = group[order[starts[:-1]]]
        offsets = pa.array(starts, pa.int32())
        yield pa.record_batch(
            {
                "leaf": pa.array(lines.leaf[first][heads].view(np.int64)),
                "tokens": pa.array(lines.size[first][heads].astype(np.int32)),
                "template": pa.array([templates[i].tobytes() for i in heads], pa.binary()),
                "docs": pa.ListArray.from_arrays(offsets, pa.array(batch.column("doc").to_numpy()[lines.text[order]])),
                "lines": pa.ListArray.from_arrays(offsets, pa.array(lines.number[order], pa.int32())),
                "before": pa.ListArray.from_arrays(offsets, pa.array(lines.before[order])),
                "after": pa.ListArray.from_arrays(offsets, pa.array(lines.after[order])),
            }
        )


def _recurring(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Local templates that belong to one found in ``least`` texts, with its number, from rows sorted by leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begins in whole_groups(batches, ["leaf", "tokens"]):
            leaf, templates, texts = rows.column("leaf").to_numpy(), rows.column("template"), rows.column("texts").combine_chunks()
            counts, values = texts.value_lengths().to_numpy(), texts.flatten().to_numpy()
            offsets = np.append(0, np.cumsum(counts))
            found = []
            for at in np.flatnonzero(np.add.reduceat(counts, begins[:-1]) >= least):
                a, b = begins[at], begins[at + 1]
                raw = [t.as_py() for t in templates.slice(a, b - a)]
                place = {t: i for i, t in enumerate(dict.fromkeys(raw))}
                owner, _ = generalise(np.stack([np.frombuffer(t, dtype=np.uint8) for t in place]))
                each = np.repeat(owner[[place[t] for t in raw]], counts[a:b])
                seen = np.unique(np.stack([each, values[offsets[a] : offsets[b]]]), axis=1)[0]
                many = np.bincount(seen, minlength=len(place)) >= least
                number = hashing.mix(leaf[a : a + 1].view(np.uint64) + owner.astype(np.uint64)).view(np.int64)
                found += [(leaf[a], t, number[i]) for t, i in place.items() if many[owner[i]]]
            if found:
                kinds = {"leaf": pa.int64(), "template": pa.binary(), "number": pa.int64()}
                yield pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), zip(*found, strict=True), strict=True)})

    return run


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands around the recurring lines that each one follows or precedes, from rows sorted by document and line.

    Rows of a table that are equal give the same lines again, which count as one here.
    """
    for rows, _ in whole_groups(batches, ["doc"]):
        doc, line = rows.column("doc").to_numpy(), rows.column("line").to_numpy()
        other = np.append(True, (doc[1:] != doc[:-1]) | (line[1:] != line[:-1]))
        doc, own, before, after = (rows.column(c).to_numpy()[other] for c in ("doc", "own", "before", "after"))
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (after[:-1] != own[1:]) | (before[1:] != own[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc)) - 1
        around = (before[first].astype(np.int64) << 32) | after[last].view(np.uint32)
        place = np.cumsum(other) - 1
        yield pa.record_batch(
            {
                "number": rows.column("number").combine_chunks(),
                "text": pa.array(doc[place] >> COPY_BITS),
                "around": pa.array(around[np.cumsum(new) - 1][place]),
            }
        )


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_documents: int = 5) -> DataFrame:
    """Texts without lines whose template recurs in ``least_documents`` different texts or more.

    Returns ``id_col``, ``text`` (other lines unchanged, joined by line breaks), ``n_lines`` and
    ``n_dropped``, one row per input row.  Lines without words always stay.  A null text stays
    null and has no lines.  Other columns are ignored.
    """
    low = (1 << COPY_BITS) - 1
    doc = F.xxhash64(text_col).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(id_col, text_col).bitwiseAND(F.lit(low)))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), doc.alias("doc"))
    local = cut_lineage(
        source.select("text", "doc").mapInArrow(
            _local_templates, "leaf long, tokens int, template binary, docs array<long>, lines array<int>, before array<int>, after array<int>"
        )
    )
    texts = F.array_sort(F.array_distinct(F.transform("docs", lambda d: F.shiftright(d, COPY_BITS))))
    recurring = (
        local.select("leaf", "tokens", "template", F.slice(texts, 1, least_documents).alias("texts"))
        .repartition("leaf")
        .sortWithinPartitions("leaf", "tokens")
        .mapInArrow(_recurring(least_documents), "leaf long, template binary, number long")
        .distinct()
    )
    found = local.join(recurring, ["leaf", "template"]).select("number", F.shiftright("leaf", 32).cast("int").alias("own"), "docs", "lines", "before", "after")
    found = cut_lineage(found)
    places = (
        found.select("number", "own", F.explode(F.arrays_zip("docs", "lines", "before", "after")).alias("at"))
        .select("number", "own", F.col("at.docs").alias("doc"), F.col("at.lines").alias("line"), "at.before", "at.after")
        .repartition("doc")
        .sortWithinPartitions("doc", "line")
        .mapInArrow(_surroundings, "number long, text long, around long")
        .distinct()
    )
    judged = places.groupBy("number", "around").agg(F.count("*").alias("n")).groupBy("number").agg(F.count("*").alias("different"), F.sum("n").alias("n"))
    boilerplate = judged.filter((F.col("different") >= least_documents) & (F.col("different") * 2 >= F.col("n"))).select("number")
    dropped = (
        found.select("number", "docs", "lines")
        .join(boilerplate, "number")
        .select(F.explode(F.arrays_zip("docs", "lines")).alias("at"))
        .groupBy(F.col("at.docs").alias("doc"))
        .agg(F.collect_set("at.lines").alias("dropped"))
    )
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.array_contains("dropped", i))
    return source.join(dropped, "doc", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
    )
