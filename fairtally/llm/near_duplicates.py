"""Near-duplicate groups by HyperMinHash sketches, confirmed on full sets.

A document is its set of five-word shingles. One pass turns each set into 128
registers: a register keeps the smallest hash of its bucket as the number of
leading zeros and ten mantissa bits, so a sketch takes 256 bytes. Four packed
registers make a band, and sets that agree on a band are compared:

1. equal sets count as one set from the start, however many documents hold it;
2. every set of a band is compared with one pivot of that band, so a band of n
   sets costs n comparisons;
3. where such links leave a band in several components, its full sets meet in
   blocks of bounded size. A block counts the shingles that sets outside its
   largest component share with the others, and returns only links that join
   two components, so its result is never longer than its input.

Comparisons with a pivot first estimate the similarity from the registers, then
confirm it on the full sets. Two sets at similarity 0.75 share no band, and are
missed, about five times in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.llm.components import connected_components
from fairtally.llm.texts import hashed_words, mixed, nested_rows, slices
from fairtally.session import materialize

SHINGLE = 5
REGISTERS = 128
MANTISSA_BITS = 10
BAND = 4  # registers of 16 bits that fill one 64-bit key

# Two sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 75

# Registers of unrelated minima agree this often: leading zeros in 17 percent
# of cases, times one in 2**MANTISSA_BITS.
CHANCE = 0.17 / 2**MANTISSA_BITS

# Shingles of one band that meet in one block; larger bands are split in parts,
# and every two parts meet.
BLOCK_SHINGLES = 2_000_000

# An estimate this far from the truth is over five standard deviations off.
MARGIN = 0.22

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - 7)


# For each bucket, the order in which other buckets stand in when it is empty.
_STAND_INS = np.argsort(mixed(np.arange(1, REGISTERS * REGISTERS + 1, dtype=np.uint64))
                        .reshape(REGISTERS, REGISTERS), axis=1)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer than five words is one shingle, an empty one has none.
    """
    rows = [text.encode() if text else b"" for text in texts]
    starts, words = hashed_words(b"\n".join(rows).lower())
    row_starts = np.cumsum([0, *[len(row) + 1 for row in rows]])
    shingles = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for j in range(SHINGLE):
        shingles += words[j:len(shingles) + j] * _FACTORS[j]
    shingles = mixed(shingles)
    sets = []
    for low, high in pairwise(np.searchsorted(starts, row_starts)):
        if high - low >= SHINGLE:
            # np.unique takes several times as long as a sort.
            ordered = np.sort(shingles[low:high - SHINGLE + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            whole = words[low:high] * _FACTORS[:high - low]
            sets.append(mixed(whole.sum(keepdims=True)) if len(whole) else whole)
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 compressed registers of a non-empty sorted set of hashes."""
    first = np.minimum(np.searchsorted(shingles, _EDGES), len(shingles) - 1)
    value = shingles[first]
    full = (value >> np.uint64(57)) == np.arange(REGISTERS, dtype=np.uint64)
    fraction, exponent = np.frexp((value << np.uint64(7)).astype(np.float64))
    zeros = np.minimum(64 - exponent, 63)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64).clip(0, 2**MANTISSA_BITS - 1)
    packed = (zeros * 2**MANTISSA_BITS + mantissa).astype(np.uint16)
    if not full.all():
        order = _STAND_INS[~full]
        packed[~full] = packed[order[np.arange(len(order)), full[order].argmax(axis=1)]]
    return packed


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, keys, rows = [], [], []
        for shingles in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(shingles))
            keys.append(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))
            rows.append(registers(shingles).view(np.int16) if len(shingles) else np.empty(0, np.int16))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.int64()), nested_rows(rows, pa.int16())],
            ["id", "text_key", "n_shingles", "set_key", "registers"])


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [shingles.view(np.int64) for shingles in shingle_sets(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_key"), nested_rows(rows, pa.int64())], ["set_key", "shingles"])


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, a hash of the text, set size, set key and registers."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text")).mapInArrow(
        _sketch_batches, f"id {kind}, text_key long, n_shingles long, set_key long, "
                         "registers array<smallint>")


def joining_links(sets: list[np.ndarray], component: np.ndarray, part: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets that join all components with a link between them.

    With two parts, sets are compared with those of the other part only; rows
    are ordered by part. Results are pairs of places in ``sets``.
    """
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    values, names = np.unique(np.concatenate(sets), return_inverse=True)
    # A set can be similar to another only if others hold most of its shingles.
    shared = np.add.reduceat((np.bincount(names) > 1)[names].astype(np.int64), starts)
    _, label = np.unique(component, return_inverse=True)
    largest = np.bincount(label).argmax()
    border = np.searchsorted(part, part[-1])  # 0 with a single part
    marked, links = np.zeros(len(values), np.int32), []
    for row in np.flatnonzero(100 * shared >= PERCENT * sizes):
        if label[row] == largest:  # every set outside looks for links into it
            continue
        low, high = (border, len(sets)) if row < border or not border else (0, border)
        own = names[starts[row]:ends[row]]
        marked[own] = 1
        common = np.add.reduceat(marked[names[starts[low]:ends[high - 1]]], starts[low:high] - starts[low])
        marked[own] = 0
        similar = 100 * common >= PERCENT * (sizes[row] + sizes[low:high] - common)
        near, first = np.unique(label[low:high][similar], return_index=True)
        for other, place in zip(near, np.flatnonzero(similar)[first] + low, strict=True):
            if other != label[row]:
                links.append((row, place))
        merged = np.append(near, label[row])
        label[np.isin(label, merged)] = largest if largest in near else label[row]
    return links


def _block_links(block: pa.Table) -> pa.Table:
    block = block.sort_by("part").combine_chunks()
    column = block.column("shingles").combine_chunks()
    sets = np.split(column.flatten().to_numpy(), np.asarray(column.value_lengths()).cumsum()[:-1])
    keys = block.column("set_key").to_numpy()
    links = joining_links(sets, block.column("component").to_numpy(), block.column("part").to_numpy())
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": keys[ends[:, 0]], "b": keys[ends[:, 1]]})


class _Comparison:
    """Compares pairs of sets (a, b): estimated from sketches, then exactly."""

    def __init__(self, docs: DataFrame, table: DataFrame, id_col: str, text_col: str):
        self.docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                                F.col(text_col).alias("text"))
        self.table = table

    def _of_sets(self, pairs: DataFrame) -> DataFrame:
        """One row of the sketch table for every set named in ``pairs``."""
        named = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        return self.table.join(named, "set_key", "left_semi").dropDuplicates(["set_key"])

    def estimated(self, pairs: DataFrame) -> DataFrame:
        """Add ``similarity``, corrected for registers that agree by chance."""
        sets = self._of_sets(pairs).select("set_key", "registers")
        both = (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("registers").alias("ra")), "a")
                .join(sets.select(F.col("set_key").alias("b"), F.col("registers").alias("rb")), "b"))
        equal = F.size(F.filter(F.zip_with("ra", "rb", lambda x, y: x == y), lambda same: same))
        return (both.withColumn("similarity", (equal / REGISTERS - CHANCE) / (1 - CHANCE))
                .drop("ra", "rb"))

    def full_sets(self, named: DataFrame) -> DataFrame:
        """``set_key`` and ``shingles`` of every set in the column ``set_key`` of ``named``."""
        one_text = (self.table.join(named, "set_key", "left_semi").dropDuplicates(["set_key"])
                    .select("id", "text_key", "set_key"))
        same = (F.col("d.id").eqNullSafe(F.col("s.id"))) & (F.col("d.text_key") == F.col("s.text_key"))
        texts = (self.docs.alias("d").join(one_text.alias("s"), same)
                 .select("s.set_key", "d.text").dropDuplicates(["set_key"]))
        return texts.mapInArrow(_shingle_batches, "set_key long, shingles array<long>")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` whose full sets are similar enough."""
        sets = self.full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_key")))
        both = (pairs.select("a", "b")
                .join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("sa")), "a")
                .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("sb")), "b"))
        common = F.size(F.array_intersect("sa", "sb"))
        union = F.size("sa") + F.size("sb") - common
        return both.where(100 * common >= PERCENT * union).select("a", "b").distinct()

    def joining(self, rows: DataFrame) -> DataFrame:
        """Links (a, b) that join components of one band.

        ``rows`` has ``band``, ``set_key``, ``component`` and ``parts``, the
        number of parts that the band is split in.
        """
        part = F.pmod(F.xxhash64("set_key"), F.col("parts")).alias("part")
        other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
        blocks = (rows.join(self.full_sets(rows.select("set_key")), "set_key")
                  .select("*", part).select("*", other)
                  .select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                          "part", "set_key", "component", "shingles"))
        return blocks.groupBy("band", "low", "high").applyInArrow(_block_links, "a long, b long")


def _components(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row ``id``, ``text_key``, ``n_shingles`` and ``component``.

    The component names the row's group; it is null for a text without words.
    """
    table = materialize(sketches(docs, id_col, text_col), "sketches")
    compare = _Comparison(docs, table, id_col, text_col)

    packed = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda band: F.xxhash64(
        band, *[F.get("registers", band * BAND + j) for j in range(BAND)]))
    bands = (table.where("n_shingles > 0").select("set_key", "n_shingles", packed.alias("bands"))
             .select("set_key", "n_shingles", F.explode_outer("bands").alias("band")))
    # A band matters when it holds two different sets.
    pivots = (bands.groupBy("band").agg(F.min("set_key").alias("pivot"), F.max("set_key").alias("last"))
              .where("pivot != last").drop("last"))
    members = materialize(bands.join(pivots, "band").where("set_key != pivot").distinct(), "bands")

    stars = compare.estimated(
        members.select(F.col("set_key").alias("a"), F.col("pivot").alias("b")).distinct())
    likely = materialize(stars.where(F.col("similarity") >= PERCENT / 100 - MARGIN), "likely")
    links = materialize(compare.confirmed(likely), "confirmed")
    groups = materialize(connected_components(links, "a", "b"), "groups")

    # Bands that still hold several groups; their pivots have met every set.
    named = F.coalesce("component", "set_key").alias("component")
    open_rows = (members.join(groups, members["set_key"] == groups["node"], "left")
                 .select("band", "set_key", "n_shingles", named))
    several = (open_rows.groupBy("band")
               .agg(F.min("component").alias("x"), F.max("component").alias("y"),
                    F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
               .where("x != y").select("band", "parts"))
    rows = materialize(open_rows.join(several, "band").drop("n_shingles"), "several")
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(joined.unionByName(compare.joining(rows)), "a", "b")

    return (table.join(groups, table["set_key"] == groups["node"], "left")
            .select("id", "text_key", "n_shingles", F.when(
                F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("component")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its near-duplicate group.

    Returns ``id``, ``text_key``, ``n_shingles``, ``component_id`` (the
    smallest id of the group, the row's own included) and ``kept`` (the row has
    that id). Texts without words are linked with nothing. Rows with one id and
    equal texts are one document and share a verdict. A row without an id is
    not kept when any row of its group has an id, and kept otherwise.
    """
    rows = _components(docs, id_col, text_col)
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    component_id = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return (rows.join(smallest, "component", "left")
            .select("id", "text_key", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every near-duplicate group, with all its columns.

    The row with the smallest id stays, one without an id only if no other has
    one; among equal ids the hash of the text decides. Texts without words are
    linked with nothing, but of rows with one id (or none) and equal texts a
    single one stays there too.
    """
    documents = materialize(_components(docs, id_col, text_col).groupBy("component", "id", "text_key")
                            .agg(F.count("*").alias("copies")), "documents")
    order = F.struct(F.col("id").isNull().alias("without"), "id", "text_key")
    first = (documents.where("component is not null").groupBy("component")
             .agg(F.min(order).alias("first")))
    dropped = (documents.join(first, "component").where(order != F.col("first"))
               .select("id", "text_key"))
    row = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                      F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_key"))
    if not documents.where("copies > 1").isEmpty():  # else the texts need not be shuffled for it
        row = row.dropDuplicates(["row_id", "row_key"])
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key"))
    return row.join(dropped, same, "left_anti").select("row.*")
