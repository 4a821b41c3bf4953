"""SentencePiece encoding and decoding of whole columns with numpy.

Texts are cut before each run of spaces, which no piece spans, and every distinct word of a
task is segmented once.  Words of equal length advance together: for each end position the
hashes of all substrings that end there probe the sorted keys of the pieces, and the piece
that can follow the best segmentation of what precedes it becomes the backpointer.

For vocabularies of merged pairs "can follow" means that merging the two pieces' characters
in order of score leaves their border alone.  Exactly one piece passes at each position, so
the segmentation equals that of the merges, without replaying them.

Long words, such as whole sentences in scripts without spaces, encoded data or program code,
are cut first: between characters that no piece holds side by side, and where the segmentation
of a short stretch suggests a border.  Such a border counts only if the pieces on its two sides
can follow each other, which makes the parts' pieces those of the whole word.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import hashing

SPACE = "▁"  # how pieces write a space
NEVER = np.int64(1 << 40)
SLICE = 4 << 20
LONG = 64  # characters from which on a word is cut
REMEMBERED = 1 << 20  # answers kept about which pieces can follow each other


def text_keys(codes: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_keys`` gets the hash of any range of characters."""
    up, _ = hashing.BYTES.get(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(hashing.mix(codes.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return total


def range_keys(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (total[end] - total[start]) * hashing.BYTES.get(len(total))[1][start]


@dataclass
class Vocabulary:
    """Pieces of a model with byte fallback: texts by id, and for merged pieces their rank and last merge."""

    pieces: list[str]
    byte_ids: np.ndarray
    keys: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)
    rank: np.ndarray = field(init=False)
    left: np.ndarray = field(init=False)
    right: np.ndarray = field(init=False)

    def __init__(self, pieces: list[str], scores: list[float], normal: list[bool], byte_ids: list[int]) -> None:
        self.pieces, self.byte_ids = pieces, np.array(byte_ids)
        usable = [i for i, ok in enumerate(normal) if ok]
        codes = np.frombuffer("".join(pieces[i] for i in usable).encode("utf-32-le"), dtype=np.uint32)
        end = np.cumsum([len(pieces[i]) for i in usable])
        keys = range_keys(text_keys(codes), np.append(0, end[:-1]), end)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable)[order]
        self.rank = np.zeros(len(pieces) + 1, dtype=np.int64)  # the last row stands for a character without a piece
        self.left, self.right = np.full((2, len(pieces) + 1), -1)
        ranks = {s: r for r, s in enumerate(sorted({scores[i] for i in usable}, reverse=True), 1)}
        by_text = {pieces[i]: i for i in usable}
        merged = [i for i in usable if len(pieces[i]) > 1]
        self.rank[merged] = [ranks[scores[i]] for i in merged]
        for i in sorted(merged, key=lambda i: (-scores[i], len(pieces[i]))):
            text = pieces[i]
            for cut in range(1, len(text)):
                a, b = by_text.get(text[:cut]), by_text.get(text[cut:])
                if a is not None and b is not None and self._apart(a, b, by_text, int(self.rank[i])):
                    self.left[i], self.right[i] = a, b
                    break

    def _apart(self, a: int, b: int, by_text: dict[str, int], limit: int) -> bool:
        """Whether the characters of two pieces reach ``a`` and ``b`` before any merge across their border below ``limit``."""
        if self.rank[a] > limit or self.rank[b] > limit or any(self.rank[x] and self.left[x] < 0 for x in (a, b)):
            return False
        while True:
            across = by_text.get(self.pieces[a] + self.pieces[b])
            if across is not None and self.rank[across] < limit:
                return False
            if not self.rank[a] and not self.rank[b]:
                return True
            if self.rank[a] > self.rank[b]:
                limit, a = int(self.rank[a]), int(self.right[a])
            else:
                limit, b = int(self.rank[b]) + 1, int(self.left[b])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Id of the piece with each key, or -1."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ids[at], -1)


class Encoder:
    """Segments words with one vocabulary and remembers all words seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = v = vocabulary
        self.unknown = len(v.pieces)
        self.longest = max(map(len, v.pieces))
        texts = [v.pieces[i] for i in range(len(v.pieces))] + [""]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        end = np.cumsum([len(t) for t in texts])
        self.size = np.diff(end, prepend=0)
        self.key = range_keys(text_keys(codes), end - self.size, end)
        inside = np.delete(np.arange(1, len(codes)), end[:-1][end[:-1] < len(codes)] - 1)
        self.neighbours = np.unique(neighbours(codes, inside))
        self.asked = np.full(REMEMBERED, -1, dtype=np.int64)
        self.answer = np.zeros(REMEMBERED, dtype=bool)
        self.taken = np.zeros(REMEMBERED, dtype=np.int32)
        self.words = np.zeros(0, dtype=np.uint64)
        self.word_start = np.zeros(1, dtype=np.int64)
        self.word_ids = np.zeros(0, dtype=np.int32)

    def _border_holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merges in order of rank leave the border between pieces ``a`` and ``b`` alone."""
        v, held = self.vocabulary, np.ones(len(a), dtype=bool)
        up, _ = hashing.BYTES.get(self.longest + 1)
        open_, limit = np.flatnonzero((a != self.unknown) & (b != self.unknown)), np.full(len(a), NEVER)
        a, b = a.copy(), b.copy()
        while len(open_):
            x, y = a[open_], b[open_]
            across = v.find(self.key[x] + self.key[y] * up[self.size[x]])
            crossed = (across >= 0) & (v.rank[across] < limit[open_])
            held[open_[crossed]] = False
            going = ~crossed & ((v.rank[x] > 0) | (v.rank[y] > 0))
            open_, x, y = open_[going], x[going], y[going]
            later = v.rank[x] > v.rank[y]
            limit[open_] = np.where(later, v.rank[x], v.rank[y] + 1)
            a[open_], b[open_] = np.where(later, v.right[x], x), np.where(later, y, v.left[y])
        return held

    def _can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a.astype(np.int64) * (self.unknown + 1) + b
        slot = (hashing.mix(pair.view(np.uint64)) % np.uint64(REMEMBERED)).astype(np.int64)
        new = np.flatnonzero(self.asked[slot] != pair)
        out = self.answer[slot]
        if len(new):
            asked, first, back = np.unique(pair[new], return_index=True, return_inverse=True)
            found = self._border_holds(a[new][first], b[new][first])
            out[new] = found[back]
            slots = slot[new][first]
            self.asked[slots], self.answer[slots] = -1, False
            self.taken[slots] = np.arange(len(slots))
            kept = self.taken[slots] == np.arange(len(slots))
            self.asked[slots[kept]], self.answer[slots[kept]] = asked[kept], found[kept]
        return out

    def _segment(self, total: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
        """Last piece of every prefix of words of one length: a row per word, a column per end position."""
        v = self.vocabulary
        last = np.full((len(start), length + 1), -1, dtype=np.int64)
        for end in range(1, length + 1):
            for size in range(1, min(self.longest, end) + 1):
                piece = v.find(range_keys(total, start + (end - size), start + end))
                if size == 1:
                    piece[piece < 0] = self.unknown
                open_ = np.flatnonzero((piece >= 0) & ((v.rank[piece] == 0) | (v.left[piece] >= 0)))
                if end > size:
                    before = last[open_, end - size]
                    open_, before = open_[before >= 0], before[before >= 0]
                    open_ = open_[self._can_follow(before, piece[open_])]
                last[open_, end] = np.maximum(last[open_, end], piece[open_])
        return last

    def _learn(self, codes: np.ndarray, total: np.ndarray, keys: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Segment new words and add them to those remembered."""
        order = np.argsort(size, kind="stable")
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for part in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
            for at in range(0, len(part), 1 << 16):
                rows = part[at : at + (1 << 16)]
                last = self._segment(total, start[rows], int(size[rows[0]]))
                place = np.full(len(rows), size[rows[0]])
                live = np.arange(len(rows))
                while len(live):
                    piece = last[live, place[live]]
                    unknown = piece == self.unknown
                    place[live] -= np.where(unknown, 1, self.size[piece])
                    found.append((rows[live[~unknown]], place[live[~unknown]] * 4, piece[~unknown]))
                    for row, at_char in zip(rows[live[unknown]], place[live[unknown]], strict=True):
                        raw = np.frombuffer(chr(codes[start[row] + at_char]).encode(), dtype=np.uint8)
                        found.append((np.full(len(raw), row), at_char * 4 + np.arange(len(raw)), self.vocabulary.byte_ids[raw]))
                    live = live[place[live] > 0]
        word, place, piece = (np.concatenate(c) for c in zip(*found, strict=True))
        piece = piece[np.lexsort((place, word))].astype(np.int32)
        counts = np.bincount(word, minlength=len(keys))
        known = np.diff(self.word_start)
        every, sizes = np.concatenate([self.words, keys]), np.concatenate([known, counts])
        begins = np.cumsum(sizes) - sizes
        order = np.argsort(every)
        self.word_ids = np.concatenate([self.word_ids, piece])[ranges(begins[order], sizes[order])]
        self.words, self.word_start = every[order], np.append(0, np.cumsum(sizes[order]))

    def _cut(self, codes: np.ndarray, total: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words and the parts of long ones begin, and which of these borders are only likely."""
        size = np.diff(np.append(start, len(codes)))
        long = np.flatnonzero(size > LONG)
        inside = ranges(start[long] + 1, size[long] - 1)
        start = np.union1d(start, inside[~np.isin(neighbours(codes, inside), self.neighbours)])
        size = np.diff(np.append(start, len(codes)))
        long, reach = np.flatnonzero(size > LONG), self.longest
        centres = np.maximum(size[long] - reach, 0) // (2 * reach)
        centre = np.repeat(start[long], centres) + 2 * reach * (1 + ranges(np.zeros(len(long), dtype=np.int64), centres))
        likely = [np.zeros(0, dtype=np.int64)]
        for at in range(0, len(centre), 1 << 16):
            begin = centre[at : at + (1 << 16)] - reach
            last, place = self._segment(total, begin, 2 * reach), np.full(len(begin), 2 * reach)
            while len(live := np.flatnonzero(place > reach)):
                piece = last[live, place[live]]
                place[live] -= np.where(piece == self.unknown, 1, self.size[piece])
            likely.append(begin + place)
        likely = np.setdiff1d(np.concatenate(likely), start)
        return np.union1d(start, likely), likely

    def _look_up(self, codes: np.ndarray, total: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Places of the words that begin at ``start`` among those remembered; new ones are learnt."""
        size = np.diff(np.append(start, len(codes)))
        keys = hashing.mix(range_keys(total, start, start + size) + size.astype(np.uint64))
        new, first = np.unique(keys, return_index=True)
        fresh = ~np.isin(new, self.words, assume_unique=True)
        if fresh.any():
            self._learn(codes, total, new[fresh], start[first[fresh]], size[first[fresh]])
        return np.searchsorted(self.words, keys)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, end to end, and where each text's begin."""
        codes = np.frombuffer("".join(f" {t}" if t else "" for t in texts).encode("utf-32-le"), dtype=np.uint32)
        codes = np.where(codes == 32, np.uint32(ord(SPACE)), codes)
        text_start = np.append(0, np.cumsum([len(t) + bool(t) for t in texts]))
        space = codes == ord(SPACE)
        begins = space & np.append(True, ~space[:-1]) if len(codes) else space
        begins[text_start[:-1][np.diff(text_start) > 0]] = True
        total = text_keys(codes)
        start, likely = self._cut(codes, total, np.flatnonzero(begins))
        at = self._look_up(codes, total, start)
        for tries in itertools.count():
            right = np.searchsorted(start, likely)
            before, after = self.word_ids[self.word_start[at[right - 1] + 1] - 1], self.word_ids[self.word_start[at[right]]]
            wrong = ~self._can_follow(before, after)
            if not wrong.any():
                break
            # Ever more borders around a wrong one go with it, so few rounds are needed.
            near, each, sums = (1 << tries) - 1, np.arange(len(wrong)), np.append(0, np.cumsum(wrong))
            wrong = sums[np.minimum(each + near + 1, len(wrong))] > sums[np.maximum(each - near, 0)]
            start, likely = np.delete(start, right[wrong]), likely[~wrong]
            at = self._look_up(codes, total, start)
        counts = np.diff(self.word_start)[at]
        ids = self.word_ids[ranges(self.word_start[at], counts)]
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(start, text_start)]


def neighbours(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The characters before and at each place, as one number."""
    return codes[at - 1].astype(np.uint64) << np.uint64(32) | codes[at]


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``start``, end to end."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


class Decoder:
    """Turns piece ids back into texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        byte = {int(i): bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        raw = [byte.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(vocabulary.pieces)]
        self.size = np.array([len(r) for r in raw])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(raw), dtype=np.uint8)

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> list[str]:
        """Texts of ids laid end to end; bytes that are no valid UTF-8 become replacement characters."""
        size = self.size[ids]
        data = self.data[ranges(self.start[ids], size)].tobytes()
        edge = np.append(0, np.cumsum(size))[begins]
        return [data[a + 1 if data[a : a + 1] == b" " else a : b].decode(errors="replace") for a, b in zip(edge[:-1], edge[1:], strict=True)]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a model file with byte fallback, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    every = range(model.get_piece_size())
    normal = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in every]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return Vocabulary([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every], normal, byte_ids)


def _encoded(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in hashing.text_slices(batches, "text", SLICE):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, begins = encoder.encode(texts)
            back = decoder.decode(ids, begins)
            null = batch.column("text").is_null().to_numpy(zero_copy_only=False)
            offsets = pa.array(begins.astype(np.int32), mask=np.append(null, False))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[1:],
                    pa.ListArray.from_arrays(offsets, pa.array(ids)),
                    pa.array(np.diff(begins)),
                    pa.array([a == b for a, b in zip(texts, back, strict=True)]),
                ],
                [*batch.schema.names[1:], "piece_ids", "n_pieces", "restored"],
            )

    return run


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Piece ids of each whole text.

    Returns the columns ``keep`` (by default ``doc_id``), ``piece_ids``, ``n_pieces`` and ``restored``
    (whether decoding the ids gives the text back; a text with U+2581 comes back with a space).
    A null text has null ids, an empty one none.  Other columns are ignored.
    """
    keep = keep or ["doc_id"]
    source = docs.select(F.col(text_col).alias("text"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(keep)))
    kinds = "".join(f"c{i} {docs.schema[c].dataType.simpleString()}, " for i, c in enumerate(keep))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    found = source.mapInArrow(_encoded(shared), f"{kinds}piece_ids array<int>, n_pieces long, restored boolean")
    return found.toDF(*keep, "piece_ids", "n_pieces", "restored")


def _decoded(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            ids = batch.column("ids")
            sizes = np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            texts = decoder.decode(ids.flatten().to_numpy(), np.append(0, np.cumsum(sizes)))
            null = ids.is_null().to_numpy(zero_copy_only=False)
            yield pa.record_batch({"id": batch.column("id"), "text": pa.array(texts, pa.string(), mask=null)})

    return run


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """The texts of columns of piece ids, as ``id_col`` and ``text``; null ids give a null text."""
    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kind = encoded.schema[id_col].dataType.simpleString()
    return source.mapInArrow(_decoded(shared), f"id {kind}, text string").withColumnRenamed("id", id_col)
