"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide over the bytes
of a window, each keeps its largest response, and a softmax layer turns the responses into
language probabilities.  A text gets the mean over all its windows, weighted by their bytes.
Training and prediction are plain numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import hashing

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
UNDETERMINED = "und"
SLICE = 1 << 18  # bytes of text whose responses are held at a time


@dataclass
class Network:
    """Languages, one response table per width (place in the filter, byte, filter), and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    shift: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts as rows of bytes (zero after the end), their text and their length."""
    data, offsets = hashing.text_buffer(texts)
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    place = start[:, None] + np.arange(WINDOW)
    inside = place < offsets[text + 1][:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.minimum(place, len(data))], 0), text, inside.sum(axis=1)


def _respond(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The response of each filter of one width at each place of each window."""
    width = len(table)
    return sum(table[k][rows[:, k : WINDOW - width + 1 + k]] for k in range(width))


def _pairwise(table: np.ndarray) -> list[np.ndarray]:
    """The response tables of neighbouring places added up, so that one lookup serves two bytes."""
    pairs = [(table[k][:, None] + table[k + 1][None]).reshape(1 << 16, -1) for k in range(0, len(table) - 1, 2)]
    return pairs + ([table[-1]] if len(table) % 2 else [])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, label: np.ndarray, languages: list[str], epochs: int = 8, batch: int = 64, seed: int = 5) -> Network:
    """Fit the network to labelled windows by Adam steps on the cross entropy."""
    rng = np.random.default_rng(seed)
    size = len(WIDTHS) * FILTERS
    parts = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    parts += [np.zeros(size, np.float32), rng.normal(0, 0.2, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            x, y = rows[order[at : at + batch]], label[order[at : at + batch]]
            peaks, best = [], []
            for table in parts[: len(WIDTHS)]:
                found = _respond(x, table)
                peaks.append(found.argmax(axis=1))
                best.append(np.take_along_axis(found, peaks[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(best, axis=1) + parts[-3], 0)
            error = _softmax(hidden @ parts[-2] + parts[-1])
            error[np.arange(len(x)), y] -= 1
            error /= len(x)
            back = (error @ parts[-2].T) * (hidden > 0)
            slopes = [np.zeros_like(p) for p in parts[: len(WIDTHS)]]
            for i, (width, peak) in enumerate(zip(WIDTHS, peaks, strict=True)):
                for k in range(width):
                    byte = np.take_along_axis(x, peak + k, axis=1)
                    np.add.at(slopes[i][k], (byte, np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(parts, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(languages, parts[: len(WIDTHS)], *parts[-3:])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 500, windows_each: int = 6) -> Network | None:
    """Train on about ``most`` texts of each language, picked by a hash of the text, with a few windows of each.

    Null and empty texts and null languages are left out.  Without any labelled text there is no network.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna().filter("text <> ''")
    counts = dict(sorted(tuple(r) for r in rows.groupBy("lang").count().collect()))
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, most / n)))
    picked = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20) < share[F.col("lang")]).orderBy("lang", "text").toArrow()
    if not picked.num_rows:
        picked = rows.limit(most).toArrow()
    found, text, _ = windows(pa.concat_arrays(picked.column("text").chunks))
    place = np.random.default_rng(1).permutation(len(text))
    rank = np.empty(len(text), dtype=np.int64)  # place of each window in a random order of its text's windows
    by_text = place[np.argsort(text[place], kind="stable")]
    rank[by_text] = np.arange(len(text)) - np.searchsorted(text[by_text], text[by_text])
    languages = list(counts)
    label = np.array([languages.index(x) for x in picked.column("lang").to_pylist()])[text]
    return train(found[rank < windows_each], label[rank < windows_each], languages)


def _predictions(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net: Network = model.value
        tables = [_pairwise(table) for table in net.filters]
        for batch in hashing.text_slices(batches, "text", SLICE):
            rows, text, length = windows(batch.column("text"))
            total = np.zeros((batch.num_rows, len(net.languages)))
            for at in range(0, len(rows), SLICE // WINDOW):
                x = rows[at : at + SLICE // WINDOW].astype(np.uint16)
                pair = x[:, :-1] << 8 | x[:, 1:]
                best = []
                for width, parts in zip(WIDTHS, tables, strict=True):
                    n = WINDOW - width + 1
                    found = parts[0][pair[:, :n]]
                    for k, part in enumerate(parts[1:], 1):
                        found += part[(pair if len(part) > 256 else x)[:, 2 * k : 2 * k + n]]
                    best.append(found.max(axis=1))
                hidden = np.maximum(np.concatenate(best, axis=1) + net.shift, 0)
                part = slice(at, at + len(x))
                np.add.at(total, text[part], _softmax(hidden @ net.output + net.bias) * length[part, None])
            told = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            best = total.argmax(axis=1)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "lang_pred": pa.array([net.languages[b] if t else UNDETERMINED for b, t in zip(best, told, strict=True)], pa.string()),
                    "score": pa.array(np.where(told, np.minimum(total.max(axis=1), 1), 0.0)),
                }
            )

    return run


def identify(docs: DataFrame, net: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text: ``id_col``, ``lang_pred`` and ``score`` (its probability).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if there is
    no network.  One row per input row; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if net is None:
        return source.select(F.col("id").alias(id_col), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(net)
    kind = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(_predictions(model), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
