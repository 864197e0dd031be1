"""Removal of passages that an earlier document already holds.

Comparing every window of words with every other would move one row for each word
of the corpus. Recompression avoids that. It replaces runs of equal words, and some
pairs of neighbours, by new symbols, and does the same again with the symbols. What
is joined depends on the neighbours alone, and a symbol's name is a hash of what it
stands for, so every task gives equal passages equal symbols in their interior.

1. Every window picks one place between two symbols of the highest level that it
   holds whole. The words around that place are its mark. Neighbouring windows
   mostly share a mark, so there is about one for every four words. Marks that
   only one document has rule out their windows.
2. Neighbouring windows with the same mark form a stretch. A stretch that an earlier
   document holds is gone as a whole. This settles nearly all of a long repeat.
3. Where a stretch occurs first, its windows are compared one by one. They are the
   edges of repeats, and what the marks let pass by chance.

Windows are told apart by 64-bit hashes: in a corpus of a billion repeated windows,
one window in twenty billion is taken for another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.llm.texts import hashed_words, mixed, nested_rows, slices
from fairtally.session import materialize

# Rounds of naming. A third one would leave too few whole symbols in a short window.
ROUNDS = 2

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NONE = np.uint64(2**64 - 1)


class Parsed:
    """The words of some texts, as hashes, with all windows that lie within one text."""

    def __init__(self, texts: list[str | None], window: int):
        rows = [text.encode() if text else b"" for text in texts]
        starts, self.words = hashed_words(b"\n".join(rows))
        self.window = window
        # Where the words of each text start among all words.
        self.bounds = np.searchsorted(starts, np.cumsum([0, *[len(row) + 1 for row in rows]]))
        lengths = np.maximum(np.diff(self.bounds) - window + 1, 0)
        self.first = np.arange(lengths.sum()) + np.repeat(
            self.bounds[:-1] - np.cumsum(lengths) + lengths, lengths)
        powers = np.cumprod(np.append(np.uint64(1), np.full(len(self.words), _BASE)))
        self._sums = np.append(np.uint64(0), np.cumsum(self.words * powers[:-1]))
        self._scale = np.cumprod(np.append(np.uint64(1), np.full(len(self.words), _BASE_INVERSE)))

    def hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Hash of the words from ``low`` up to, not including, ``high``."""
        return mixed((self._sums[high] - self._sums[low]) * self._scale[low])

    def windows(self, first: np.ndarray) -> np.ndarray:
        return self.hashes(first, first + self.window)

    def per_text(self, values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """``values`` at the words ``first``, one array for each text."""
        return [values[low:high].view(np.int64) for low, high in pairwise(np.searchsorted(first, self.bounds))]

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marks and hashes of all stretches, and the place of each in ``first``."""
        marks = self.marks()
        new = np.append(True, (marks[1:] != marks[:-1]) | (np.diff(self.first) != 1))[:len(marks)]
        places = np.flatnonzero(new)
        lengths = np.diff(places, append=len(marks))
        low = self.first[places]
        return marks[places], self.hashes(low, low + lengths + self.window - 1), places

    def marks(self) -> np.ndarray:
        """The mark of every window: equal windows have equal marks, whatever surrounds them."""
        marks, left = np.full(len(self.first), _NONE), np.arange(len(self.first))
        for low, high in reversed(self._levels()):
            if not len(low):
                continue
            names = self.hashes(low, high + 1)
            first = self.first[left]
            place = np.searchsorted(low, first)
            best = np.full(len(left), _NONE)
            while True:
                at = np.minimum(place, len(low) - 1)
                fits = (place < len(low)) & (high[at] < first + self.window)
                if not fits.any():
                    break
                best = np.where(fits, np.minimum(best, names[at]), best)
                place += 1
            marks[left] = best
            left = left[best == _NONE]
        # Windows of a few symbols that repeat have no such place; they are their own mark.
        marks[left] = self.windows(self.first[left])
        return marks

    def _levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """After each round, the places left between symbols of one text.

        A place comes as the first and last word around it: those that had a say in
        keeping it, and a third of a window at least on either side.
        """
        names, size, around = self.words, len(self.words), self.window // 3
        begin = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        start = np.arange(size)
        low, high = start, start - 1
        edge = start == begin
        levels = []
        for level in range(ROUNDS):
            goes_left = (mixed(names + np.uint64(level)) & np.uint64(1)) == 0
            kept = edge.copy()
            kept[1:] |= (names[1:] != names[:-1]) & ~(goes_left[:-1] & ~goes_left[1:])
            # Words are whole at the ends of a text; symbols there could go on elsewhere.
            last = np.maximum(np.append(high[1:], size if level else size - 1), np.append(start[1:], size) - 1)
            low, high = np.where(edge, -1, np.roll(low, 1)), np.where(edge, size, last)
            places = np.flatnonzero(kept)
            order = (np.arange(len(names)) - np.repeat(places, np.diff(places, append=len(names)))).astype(np.uint64)
            names = mixed(np.add.reduceat(names * (order * np.uint64(2) + _BASE), places)) if size else names
            start, low, high, edge = start[places], low[places], high[places], edge[places]
            wide_low, wide_high = np.minimum(low, start - around), np.maximum(high, start + around - 1)
            inside = (wide_low >= begin[start]) & (wide_high < end[start])
            levels.append((wide_low[inside], wide_high[inside]))
        return levels


def _members(values: list[np.ndarray], sets: pa.Array) -> np.ndarray:
    """For all values, one text after the other, whether its set holds them."""
    ends, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
    found = [np.zeros(0, bool)]
    for of_text, low, high in zip(values, ends[:-1], ends[1:], strict=True):
        held = np.sort(flat[low:high])
        at = np.searchsorted(held, of_text)
        found.append(held[np.minimum(at, len(held) - 1)] == of_text if len(held) else np.zeros(len(of_text), bool))
    return np.concatenate(found)


def _held_by_several(rows: DataFrame, name: str) -> DataFrame:
    """``place`` and ``value`` of values met at several places, with the ``first`` of these."""
    shared = materialize(rows.groupBy("value").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                         .where("first < last").select("value", "first"), name)
    return rows.join(shared, "value")


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the passages that a document with a smaller id holds.

    Words are runs of anything but ASCII white space. A word goes when it lies in
    ``window`` consecutive words that also occur, in this order, in a document with
    a smaller id; what counts is the texts as given, not what is left of them.

    Returns ``id``, ``text`` (the words left, joined by one space), ``n_words`` and
    ``n_removed``, one row per row. Null and empty texts have no words and give an
    empty text; texts of fewer than ``window`` words keep them all. Rows with the
    same id count as one document. Rows without an id come after all others, in the
    order of a hash of their texts. Ids are integers under 2**62.
    """
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text_col), 2)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(id_col).cast("bigint"), unnamed).alias("place"))
    id_type = texts.schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parsed = Parsed(batch.column("text").to_pylist(), window)
            marks, _, places = parsed.stretches()
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), nested_rows(parsed.per_text(marks, parsed.first[places]), pa.int64())],
                ["place", "marks"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parsed = Parsed(batch.column("text").to_pylist(), window)
            marks, hashes, places = parsed.stretches()
            shared = _members(parsed.per_text(marks, parsed.first[places]), batch.column("found"))
            lengths = np.diff(places, append=len(parsed.first))[shared]
            hashes, places = hashes[shared], places[shared]
            inside = np.arange(lengths.sum()) + np.repeat(places - np.cumsum(lengths) + lengths, lengths)
            texts_of = np.searchsorted(parsed.bounds, parsed.first[places], side="right") - 1
            ends = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
            windows = pa.ListArray.from_arrays(ends, pa.array(parsed.windows(parsed.first[inside]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").take(pa.array(texts_of)), pa.array(hashes.view(np.int64)), windows],
                ["place", "value", "windows"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = batch.column("text").to_pylist()
            parsed, found = Parsed(rows, window), batch.column("found")
            _, hashes, places = parsed.stretches()
            gone = np.repeat(_members(parsed.per_text(hashes, parsed.first[places]), found),
                             np.diff(places, append=len(parsed.first)))
            gone |= _members(parsed.per_text(parsed.windows(parsed.first), parsed.first), found)
            repeated, size = parsed.first[gone], len(parsed.words) + 1
            covers = np.cumsum(np.bincount(repeated, minlength=size) - np.bincount(repeated + window, minlength=size))
            kept = covers[:-1] == 0
            left = [b" ".join(compress(row.encode().split(), kept[low:high].tolist())).decode() if row else ""
                    for row, (low, high) in zip(rows, pairwise(parsed.bounds), strict=True)]
            removed = np.diff(np.append(0, np.cumsum(~kept))[parsed.bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(left, pa.string()), pa.array(np.diff(parsed.bounds)), pa.array(removed)],
                ["id", "text", "n_words", "n_removed"])

    placed = texts.select("place", "text")
    marks = materialize(placed.mapInArrow(mark, "place bigint, marks array<bigint>"), "marks")
    hints = _held_by_several(marks.select("place", F.explode("marks").alias("value")), "shared-marks").groupBy(
        "place").agg(F.collect_set("value").alias("found"))
    stretches = materialize(placed.join(hints, "place").mapInArrow(
        compare, "place bigint, value bigint, windows array<bigint>"), "stretches")
    first = materialize(stretches.groupBy("value").agg(F.min("place").alias("first")), "first-stretches")
    met = materialize(stretches.join(first, "value").select(
        "place", "value", "first", F.when(F.col("place") == F.col("first"), F.col("windows")).alias("windows")), "met")
    single = met.where("place = first").select("place", F.explode("windows").alias("value"))
    repeats = (met.select("place", "value", "first")
               .unionByName(_held_by_several(single, "shared-windows").select("place", "value", "first"))
               .where("first < place").groupBy("place").agg(F.collect_set("value").alias("found")))
    return texts.join(repeats, "place", "left").select("id", "text", "found").mapInArrow(
        cut, f"id {id_type}, text string, n_words bigint, n_removed bigint")
