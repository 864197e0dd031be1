"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The textbook encoder merges pairs again and again. This one walks a word once:
for every prefix there is exactly one last token that the merge rules allow. An
automaton of all tokens lists those ending at a position; the right one is the
token that follows the last token of the shorter prefix without a merge across
their border. Following the stored tokens back from the end gives the ids.

Covers vocabularies with byte-level symbols and an end-of-word mark, as
``tokenizers`` stores them: texts are composed (NFC) and lower-cased, white
space only separates, and decoding joins the tokens with blanks.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.llm.texts import Remembered, map_texts, nested_rows, slices, unicode_words

_END = "\n"  # stands for the end-of-word mark; no byte symbol uses it
_NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PrefixEncoder:
    """Encodes and decodes with one vocabulary, given as its JSON text."""

    def __init__(self, model: str):
        spec = json.loads(model)
        bpe, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if bpe["type"] != "BPE" or not suffix or spec["decoder"] is not None:
            raise ValueError("needs a BPE vocabulary with an end-of-word mark and no decoder")
        vocabulary = bpe["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self._pieces = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._symbols = byte_symbols()
        self._rank: dict[tuple[int, int], int] = {}
        # What stands at either edge of a token while it is built: symbols from
        # a single byte up to the whole token, and the merge that ends each.
        self._left = {i: ([i], [_NEVER]) for i in vocabulary.values()}
        self._right = dict(self._left)
        for rank, (a, b) in enumerate(bpe["merges"]):
            a, b, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self._rank[a, b] = rank
            for edges, part in ((self._left, a), (self._right, b)):
                symbols, until = edges[part]
                edges[whole] = ([*symbols, whole], [*until[:-1], rank, _NEVER])
        self._matches = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            plain = token.removesuffix(suffix) + _END if token.endswith(suffix) else token
            self._matches.add_word(plain, (len(plain), i))
        self._matches.make_automaton()
        self._follows = Remembered(self._compatible)
        self._piece_ids = Remembered(lambda piece: np.array(self.encode_piece(piece), np.int32).tobytes())
        self.word_ids = Remembered(self._encode_word)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the border between two tokens in place.

        Replays the merges at both sides of the border in order of rank, and
        looks for one across it that would come first. Equal merges run from
        left to right.
        """
        (left, left_until), (right, right_until) = self._right[pair[0]], self._left[pair[1]]
        i = j = 0
        while True:
            across = self._rank.get((left[i], right[j]), _NEVER)
            if across < left_until[i] and across <= right_until[j]:
                return False
            if left_until[i] == right_until[j] == _NEVER:
                return True
            if left_until[i] <= right_until[j]:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one pre-token."""
        word = "".join([self._symbols[b] for b in piece.encode()]) + _END
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        follows = self._follows
        for end, (length, token) in self._matches.iter(word):
            start = end + 1 - length
            if last[end + 1] is None and (
                    not start or (last[start] is not None and follows[last[start][1], token])):
                last[end + 1] = (length, token)
        ids, at = [], len(word)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _encode_word(self, word: str) -> bytes:
        word = unicodedata.normalize("NFC", word)
        # Character by character: a final sigma is not treated apart.
        word = word.lower() if "Σ" not in word else "".join([c.lower() for c in word])
        return b"".join(map(self._piece_ids.__getitem__, self._pieces.findall(word)))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; strings of special tokens give their id."""
        if not text:
            return np.empty(0, np.int32)
        named = any(map(text.__contains__, self.special))
        parts = self._split_special.split(text) if named else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out.extend(map(self.word_ids.__getitem__, unicode_words(part)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, special ones included, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(model: str) -> PrefixEncoder:
    """The encoder of a vocabulary, built once per worker process."""
    return PrefixEncoder(model)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int) for every row of ``docs``.

    ``vocabulary`` is the path of the vocabulary file on the machine that calls
    this; its text travels to the executors. Null and blank texts have an empty
    array. Repeated rows and null ids each give a row.
    """
    model = docs.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in slices(batches):
            rows = [own.encode(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), nested_rows(rows, pa.int32())], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (map_texts(docs, id_col, text_col, f"id {kind}, ids array<int>", encoded)
            .withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (an id column and ``ids``) with ``decoded``, the text of the ids."""
    model = encoded.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in slices(batches):
            texts = [own.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{fields}, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per row.

    ``ids_sha256`` is taken over the decimal ids joined by single blanks.
    """
    both = decode_documents(encode_documents(docs, vocabulary, id_col, text_col), vocabulary)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return both.select(
        id_col, F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"))
