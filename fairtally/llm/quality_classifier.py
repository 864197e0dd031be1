"""Choosing documents that resemble a target set, by importance resampling.

Two hashed n-gram models are counted: one over documents marked as good, one
over the whole corpus. A document's weight is the ratio of its probabilities
under the two, taken per n-gram so that long texts are not favoured. Gumbel
noise on the log weights then turns "the k largest" into a random sample of k
documents without replacement, drawn in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.llm.ranking import kth_largest
from fairtally.llm.texts import Remembered, slices
from fairtally.session import materialize

BUCKETS = 1 << 14

# Marked documents that the target model is counted from, at most.
TARGET_DOCUMENTS = 20_000

# Weights are those of a text of this many n-grams.
EFFECTIVE_LENGTH = 100

# A document counts towards the sample size when its n-grams are on average at
# least this likely under the target, compared with the corpus.
LEAST_RATIO = 0.93

_PARTS = regex.compile(r"\w+|[^\w\s]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _part_hashes(word: bytes) -> bytes:
    """Hashes of the runs of letters and of signs in a word."""
    found = _PARTS.findall(word.decode("utf-8", "replace")) or [""]
    return np.array([xxhash.xxh3_64_intdigest(x) for x in found], np.uint64).tobytes()


def _features(text: str | None, parts: Remembered) -> np.ndarray:
    """Buckets of the unigrams and bigrams of a text."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.int64)
    ids = np.frombuffer(b"".join(map(parts.__getitem__, words)), np.uint64)
    pairs = (ids[:-1] * _MIX) ^ ids[1:]
    return (np.concatenate([ids, pairs]) * _MIX >> np.uint64(64 - 14)).astype(np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, total = Remembered(_part_hashes), np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        rows = [_features(text, parts) for text in batch.column("text").to_pylist()]
        total += np.bincount(np.concatenate(rows), minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])


def _model(texts: DataFrame) -> np.ndarray:
    """N-gram counts by bucket: one row per bucket reaches the driver."""
    rows = (texts.select("text").mapInArrow(_count_batches, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def log_ratios(docs: DataFrame, good: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> np.ndarray:
    """Per bucket, the log of its probability in good texts over that in all.

    ``good`` holds the ids of documents marked as good; of more than 20,000,
    those with the smallest hashes are used. Buckets with little evidence tend
    to zero. Without good documents, or n-grams, all are zero.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = (good.select(F.col(good.columns[0]).alias("id")).where("id is not null").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(TARGET_DOCUMENTS))
    corpus, target = _model(texts), _model(texts.join(F.broadcast(chosen), "id", "left_semi"))
    if not target.sum():
        return np.zeros(BUCKETS)
    base = (corpus + 1) / (corpus + 1).sum()
    return np.log((target + BUCKETS * base) / (target.sum() + BUCKETS) / base)


def importance_weights(docs: DataFrame, good: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", seed: int = 0) -> DataFrame:
    """Per row of ``docs``: ``id``, ``text_key``, ``log_ratio`` and ``draw``.

    ``log_ratio`` is the mean over the n-grams (zero for a text without words),
    ``draw`` the log weight plus Gumbel noise that depends on the seed, the id
    and the text alone, so equal rows get equal draws.
    """
    ratios = log_ratios(docs, good, id_col, text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Remembered(_part_hashes)
        for batch in slices(batches):
            rows = [_features(text, parts) for text in batch.column("text").to_pylist()]
            means = [float(ratios[x].mean()) if len(x) else 0.0 for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(means, pa.float64())],
                ["id", "text_key", "log_ratio"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text")).mapInArrow(
        scored, f"id {kind}, text_key long, log_ratio double")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text_key"), 12)
    uniform = (bits + 0.5) / F.lit(2.0**52)
    return rows.withColumn("draw", EFFECTIVE_LENGTH * F.col("log_ratio") - F.log(-F.log(uniform)))


def resample(docs: DataFrame, good: DataFrame, size: int | None = None, id_col: str = "doc_id",
             text_col: str = "text", seed: int = 0) -> DataFrame:
    """``importance_weights`` with ``kept``: the ``size`` largest draws.

    Without ``size`` the sample is as large as the number of documents whose
    mean ratio reaches ``LEAST_RATIO``. Rows that tie with the last place are
    all kept. Texts without words weigh as much as an average document.
    """
    rows = materialize(importance_weights(docs, good, id_col, text_col, seed), "weights")
    if size is None:
        size = rows.where(F.col("log_ratio") >= float(np.log(LEAST_RATIO))).count()
    last = kth_largest(rows, "draw", size)
    kept = F.lit(size > 0) if last is None else F.col("draw") >= F.lit(last)
    return rows.withColumn("kept", kept)


def keep_target_like(docs: DataFrame, good: DataFrame, size: int | None = None,
                     id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns."""
    out = resample(docs, good, size, id_col, text_col, seed).where("not kept").select("id", "text_key")
    row = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                      F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key"))
    return row.join(out, same, "left_anti").select("row.*")
