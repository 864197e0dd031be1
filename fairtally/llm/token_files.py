"""Token ids in ORC files, ordered by document id.

Documents are ranged by id, encoded where they land and written with the ids as
run-length coded integers. Row indexes and Bloom filters on the document id let
a reader skip stripes, and every stripe can be read by a task of its own.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairtally.llm.bpe import byte_symbols
from fairtally.llm.texts import Remembered, nested_rows, slices
from fairtally.llm.token_counts import tokenizer

# How byte-level vocabularies cut a text into pieces before they merge bytes.
_CUT = r"'(?:[stmd]|re|ve|ll)| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
_PIECES = regex.compile(_CUT.format(L=r"\p{L}", N=r"\p{N}"))
# The same for texts in Latin-1, where plain ranges are several times as fast.
_LATIN_PIECES = re.compile(_CUT.format(L="A-Za-zªµºÀ-ÖØ-öø-ÿ", N="0-9²³¹¼½¾"))
_LATIN = re.compile("[\x00-\xff]*")
# Latin, Greek, Cyrillic and punctuation: here every Unicode version has the same
# letters. Python alone takes \x1c to \x1f for white space.
_FAMILIAR = re.compile("[\x00-\x1b\x20-\u036f\u0390-\u04ff\u2000-\u206f]*")


@lru_cache(maxsize=1)
def _text_encoder(model: str) -> Callable[[str], bytes]:
    """A function from texts to their ids as bytes, kept by a worker over all its tasks.

    Texts are cut as the vocabulary says. The library's model merges each piece
    once, and the ids are remembered. Texts that hold special tokens or rare
    characters, and those of other kinds of vocabularies, go through the library whole.
    """
    own, spec = tokenizer(model), json.loads(model)
    merge, symbols = own.model.tokenize, dict(enumerate(byte_symbols()))
    special = [token["content"] for token in spec["added_tokens"]]
    cut = spec["pre_tokenizer"] or {}
    by_piece = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                and not cut["add_prefix_space"] and spec["normalizer"] is None)

    def piece_ids(piece: str) -> bytes:
        plain = piece if piece.isascii() else piece.encode().decode("latin-1")
        return array("i", [token.id for token in merge(plain.translate(symbols))]).tobytes()

    remembered = Remembered(piece_ids).__getitem__

    def text_ids(text: str) -> bytes:
        if not by_piece or not _FAMILIAR.fullmatch(text) or any(map(text.__contains__, special)):
            return array("i", own.encode(text, add_special_tokens=False).ids).tobytes()
        pieces = _LATIN_PIECES if _LATIN.fullmatch(text) else _PIECES
        return b"".join(map(remembered, pieces.findall(text)))

    return text_ids


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write ``doc_id``, ``place`` and ``ids`` to a new folder.

    ``end_id`` follows the ids of every document, so a null or empty text is
    one id long. Files hold ascending ids; ``place`` counts the rows of a file.
    Rows that repeat an id stay side by side, and null ids come first.
    """
    text = open(vocabulary, encoding="utf-8").read()
    model = docs.sparkSession.sparkContext.broadcast(text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, place = _text_encoder(model.value), np.int32(end_id).tobytes(), 0
        for batch in slices(batches):
            rows = [np.frombuffer(ids(text or "") + end, np.int32)
                    for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.arange(place, place + len(rows))),
                 nested_rows(rows, pa.int32())], ["doc_id", "place", "ids"])
            place += len(rows)

    kind = docs.schema[id_col].dataType.simpleString()
    ranged = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .repartitionByRange("id").sortWithinPartitions("id"))
    (ranged.mapInArrow(encoded, f"doc_id {kind}, place long, ids array<int>").write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a folder written by ``write_token_files`` with ``file``, its number."""
    number = F.regexp_extract(F.col("_metadata.file_name"), "part-(\\d+)", 1).cast("int")
    return spark.read.orc(path).select("doc_id", "place", "ids", number.alias("file"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids = batch.column("ids")
        values = np.asarray(ids.values).astype("<u4")  # the buffer behind all rows
        ends = np.asarray(ids.offsets)
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("file"), batch.column("place"),
             pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "file", "place", "n_tokens", "ids_crc32"])


def token_file_index(stored: DataFrame) -> DataFrame:
    """Where each document starts in the whole run of ids, its length and checksum.

    Running sums are taken within a file; the totals of the files, one row
    each, give the offsets of the files.
    """
    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.mapInArrow(
        _checksums, f"doc_id {kind}, file int, place long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("file").agg(F.sum(F.size("ids")).alias("size"))
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return (rows.join(F.broadcast(offsets), "file")
            .select("doc_id", start.alias("start"), "n_tokens", "ids_crc32"))
