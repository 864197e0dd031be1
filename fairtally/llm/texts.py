"""Helpers shared by the text operations: Arrow passes and bounded memories."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from types import MappingProxyType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows handled at once inside a task; keeps a batch of long texts small.
ROWS_AT_ONCE = 256

# ASCII white space, the separators of words in most operations.
BLANKS = "[\\x20\\x09-\\x0D]+"

# Bytes of text hashed in one step; small arrays stay in the processor's cache.
BYTES_AT_ONCE = 1 << 16

_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Remembered(dict):
    """A memo of a function, for use inside one task.

    Holds at most two generations of ``limit`` entries: when the young one is
    full it becomes the old one, and entries used again move back.
    """

    def __init__(self, function: Callable, limit: int = 250_000):
        super().__init__()
        self.function, self.limit, self.old = function, limit, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class Learned(dict):
    """Values of words, found for many new words at once.

    ``learn`` takes the words of some texts and calls ``function`` on those not
    seen yet. All is forgotten when more than ``limit`` words are held.
    """

    def __init__(self, function: Callable[[list[str]], list], limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def learn(self, texts: list[list[str]], known: dict = MappingProxyType({})) -> None:
        if len(self) > self.limit:
            self.clear()
        new = list(set().union(*texts).difference(self.keys()).difference(known.keys()))
        if new:
            self.update(zip(new, self.function(new), strict=True))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    Most texts are plain ASCII, where ``lower`` does the same many times faster.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def words_of(text: Column) -> Column:
    """The words between runs of ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def settled(condition: Column) -> Column:
    """``condition``, kept where it is computed.

    A filter on a computed column is otherwise pushed down to the scan, with
    the whole computation copied into it for every use. Spark leaves a column
    that names the partition in its place.
    """
    return condition & (F.spark_partition_id() >= 0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Run ``function`` over Arrow batches of (id, text), nothing else being read."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        function, schema)


def nested_rows(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """A list column from one numpy array per row."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


_SEPARATORS_ONLY_IN_PYTHON = regex.compile("[\x1c-\x1f]")
_UNICODE_WORD = regex.compile(r"\P{White_Space}+")


def unicode_words(text: str | None) -> list[str]:
    """The runs of characters without the Unicode property White_Space."""
    if not text:
        return []
    if _SEPARATORS_ONLY_IN_PYTHON.search(text):  # str.split would also cut at these four
        return _UNICODE_WORD.findall(text)
    return text.split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts, and its 64-bit hash.

    A hash is the sum of one mixed value per byte and place in the word.
    """
    symbols = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_BLANK[symbols], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(text), BYTES_AT_ONCE)), len(starts)))
    for low, high in pairwise(cuts):
        part = symbols[starts[low]:ends[high - 1]]
        first = starts[low:high] - starts[low]
        place = np.arange(len(part)) - np.repeat(first, np.diff(first, append=len(part)))
        values = mixed(place.astype(np.uint64) * np.uint64(256) + part + np.uint64(1))
        values[_IS_BLANK[part]] = 0
        hashes[low:high] = np.add.reduceat(values, first)
    return starts, mixed(hashes)
