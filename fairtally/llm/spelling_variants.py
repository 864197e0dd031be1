"""Spelling variants: words one edit apart, each led to its most frequent form.

Comparing every two words of a vocabulary is out of the question, and most edits
of a word are no word at all. So every word tries its own edits against Bloom
filters of the vocabulary, one filter for each word length, which every task
holds. Only edits that a filter lets pass are shuffled, to a join with the
vocabulary that drops the filters' false alarms.

A filter has blocks of eight 64-bit lanes, and a word sets one bit in each lane
of one block: an edit that is no word mostly fails at the first lane or two.
The filters sent out at once hold at most ``WORDS_AT_ONCE`` words; a larger
vocabulary is tried in several passes, with the same result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.llm.texts import map_texts, slices
from fairtally.session import materialize

# A word is a run of letters of these two ranges; only A-Z have a small form here.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
ALPHABET = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]

# Words whose filters are sent out at once, about two bytes each.
WORDS_AT_ONCE = 1 << 24

_LANES = 8
_WORDS_PER_BLOCK = 32
_FEWEST_BLOCKS = 128
_LONGEST = 64  # words of this length or more share a filter

# Different words that a task counts before it hands the counts on.
_COUNTED_AT_ONCE = 200_000

# Letters of words handled at once.
_LETTERS_AT_ONCE = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_counts(docs: DataFrame, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` over whole texts, with A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                if text:
                    seen.update(w for w in WORD.findall(text.encode().lower().decode()) if len(w) >= min_length)
            if len(seen) > _COUNTED_AT_ONCE:
                yield _counts(seen)
                seen.clear()
        yield _counts(seen)

    return map_texts(docs, id_col, text_col, "word string, n bigint", count).groupBy("word").agg(
        F.sum("n").alias("n"))


def _counts(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, _BASE)]))


def _letters(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in the list, and a matrix of code points."""
    by_length = defaultdict(list)
    for place, word in enumerate(words):
        by_length[len(word)].append(place)
    for length, places in by_length.items():
        step = max(1, _LETTERS_AT_ONCE // max(length, 1))
        for start in range(0, len(places), step):
            part = places[start:start + step]
            text = "".join([words[place] for place in part]).encode("utf-32-le")
            yield np.array(part), np.frombuffer(text, "<u4").reshape(len(part), length).astype(np.uint64)


def _lanes(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """First lane of the block of every hash, and the hash spread for choosing bits."""
    spread = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(29)
    return (((spread * _BASE) >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64) * _LANES, spread


def _bit(spread: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << ((spread >> np.uint64(6 * lane)) & np.uint64(63))


def _passing(hashes: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Places of the hashes that a filter lets pass."""
    first, spread = _lanes(hashes, len(lanes) // _LANES)
    left = np.arange(len(hashes))
    for lane in range(_LANES):
        held = (lanes[first + lane] & _bit(spread, lane)) != 0
        left, first, spread = left[held], first[held], spread[held]
    return left


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter for each length of the words, built where the words are."""
    length = F.least(F.length("word"), F.lit(_LONGEST))
    blocks = {row["length"]: max(_FEWEST_BLOCKS, -(-row["n"] // _WORDS_PER_BLOCK))
              for row in words.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _letters(batch.column("word").to_pylist()):
                size = letters.shape[1]
                shelf = min(size, _LONGEST)
                first, spread = _lanes((letters * _powers(size)[:size]).sum(axis=1, dtype=np.uint64), blocks[shelf])
                lane = np.concatenate([first + i for i in range(_LANES)])
                bits = np.concatenate([_bit(spread, i) for i in range(_LANES)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lane), shelf, np.int32)), pa.array(lane), pa.array(bits)],
                    ["length", "lane", "bits"])

    filters = {length: np.zeros(n * _LANES, np.uint64) for length, n in blocks.items()}
    lanes = words.mapInArrow(build, "length int, lane bigint, bits bigint").groupBy("length", "lane").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    lengths, lane, bits = (lanes.column(name).to_numpy() for name in ("length", "lane", "bits"))
    for length, held in filters.items():
        held[lane[lengths == length]] = bits[lengths == length].view(np.uint64)
    return filters


def _edits(letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Row and text of every deletion, and every replacement by a later letter, that passes.

    The other edits are these, seen from the other word of the pair.
    """
    rows, size = letters.shape
    powers = _powers(size)[:size]
    terms = letters * powers
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
    shorter = filters.get(min(size - 1, _LONGEST))
    if size > 1 and shorter is not None:
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        hashes = before - terms + (whole - before) * _BASE_INVERSE
        for place in _passing(hashes.reshape(-1), shorter).tolist():
            row, at = divmod(place, size)
            yield row, np.delete(letters[row], at).astype("<u4").tobytes().decode("utf-32-le")
    same = filters.get(min(size, _LONGEST))
    if same is None:
        return
    for letter in ALPHABET:
        places = np.flatnonzero(letters.reshape(-1) < letter)
        row, at = np.divmod(places, size)
        hashes = whole[row, 0] + (np.uint64(letter) - letters[row, at]) * powers[at]
        for place in _passing(hashes, same).tolist():
            edited = letters[row[place]].astype("<u4")
            edited[at[place]] = letter
            yield int(row[place]), edited.tobytes().decode("utf-32-le")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced letter tells apart, each pair both ways.

    Takes distinct ``word`` with ``n``; returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    spark = words.sparkSession
    parts = -(-words.count() // WORDS_AT_ONCE)
    found = None
    for part in range(parts):
        shared = spark.sparkContext.broadcast(
            _filters(words.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 4096):
                texts, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
                for places, letters in _letters(texts):
                    passed = list(_edits(letters, shared.value))
                    held = places[[row for row, _ in passed]] if passed else np.empty(0, np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([texts[place] for place in held], pa.string()), pa.array(n[held]),
                         pa.array([text for _, text in passed], pa.string())], ["word", "n", "near"])

        passed = words.mapInArrow(probe, "word string, n bigint, near string")
        found = passed if found is None else found.unionByName(passed)
    if found is None:
        return words.selectExpr("word", "n", "word as near", "n as near_n").limit(0)
    # One edit can pass the filters of two parts.
    pairs = materialize(found.distinct().join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")),
                                              "near").select("word", "n", "near", "near_n"), "near-words")
    return pairs.unionByName(pairs.selectExpr("near as word", "near_n as n", "word as near", "n as near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from every ``word`` by following ``form``.

    Every step doubles how far each word looks ahead, and a form is always more
    frequent than its word, so the number of steps hardly grows.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not now.join(ahead, "root", "left_semi").limit(1).count():
            return now
        now = materialize(now.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Every word beside the form it is a variant of.

    Takes distinct ``word`` with a count ``n``. Words are near when one inserted,
    deleted or replaced letter tells them apart. The ``form`` of a word is its most
    frequent near word, the first in code-point order among equals, if that one
    occurs at least ``ratio`` times as often. ``root`` is where following forms ends,
    the word itself if it has none. ``n_near`` counts near words; ``form`` and its
    count ``form_n`` are null for a word without a form. An empty table gives an
    empty result.
    """
    if ratio < 2:
        raise ValueError("a form has to be more frequent than its variants")
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    near = materialize(best.select(
        "word", "n_near", F.when(-F.col("best.n") >= ratio * F.col("n"), F.struct(
            F.col("best.near").alias("form"), (-F.col("best.n")).alias("n"))).alias("form")), "forms")
    forms = near.where("form is not null").select("word", "form.form")
    return words.join(near, "word", "left").join(_roots(forms), "word", "left").select(
        "word", "form.form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("form.n").alias("form_n"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spelling variants among the words of whole texts, as ``group_variants`` gives them.

    Takes words of at least ``min_length`` letters that occur ``min_count`` times
    or more over all texts. Null and empty texts have no words; repeated rows
    count each time, and rows without an id count like others.
    """
    spark = docs.sparkSession
    counted = word_counts(docs, min_length, id_col, text_col).where(F.col("n") >= min_count)
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return group_variants(materialize(counted.repartition(width, "word"), "vocabulary"), ratio)
