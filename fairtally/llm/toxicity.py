"""Toxic passages by maximum-scoring segments, calibrated on extreme values.

Words get the log-odds of occurring in toxic rather than clean documents, with
a Dirichlet prior that holds back rare ones; those that clearly lean towards
toxic texts form a small lexicon. A linear scan of a text then finds every
passage whose words score more together than any extension or part of it. What
clean documents reach by chance follows an extreme-value law in the length of
the text and the score, and a document's probability is read from that law.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.llm.near_duplicates import shingle_sets
from fairtally.llm.texts import Remembered, slices

# Labelled documents of either kind that the model learns from, at most.
LABELLED_DOCUMENTS = 20_000

# Weight of the prior as a share of the documents learned from, and the least
# log-odds and z-score of a lexicon entry.
PRIOR, LEAST_ODDS, LEAST_Z = 0.02, 4.0, 2.5

# What every other word takes off the score of a passage.
NEUTRAL = -0.1

# Beginnings of words count as well: they carry over to inflected forms.
PREFIXES = (3, 4, 5, 6)

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _forms(word: str) -> list[str]:
    """The words within a run of characters, and their beginnings."""
    found = _LETTERS.findall(word.lower())
    return found + [f"{w[:n]}*" for w in found for n in PREFIXES if len(w) > n]


def segments(scores: np.ndarray, gap: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: (start, end, score), end exclusive.

    Zero entries score ``gap``. Each positive entry joins the nearest earlier
    segment that starts lower than it, as long as that one ends lower too. Every
    segment keeps the place of the nearest earlier one that starts lower, so the
    search skips what lies between and the whole scan takes linear time.
    """
    out: list[list] = []  # start, end, total before, total after, place of the lower one
    lost = seen = 0
    for at in np.flatnonzero(scores):
        before = lost + gap * (at - seen)
        after = before + float(scores[at])
        lost, seen = after, at + 1
        if after <= before:
            continue
        new = [int(at), int(at) + 1, before, after]
        held = len(out) - 1
        while True:
            while held >= 0 and out[held][2] >= new[2]:
                held = out[held][4]
            if held < 0 or out[held][3] >= new[3]:
                break
            start, _, low, _, lower = out[held]
            new = [start, new[1], low, new[3]]
            del out[held:]
            held = lower
        out.append([*new, held])
    return [(a, b, high - low) for a, b, low, high, _ in out]


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon``: score by form; ``rate`` and ``decay``: the law of clean texts."""

    lexicon: dict[str, float]
    share: float = 0.1
    rate: float = 1.0
    decay: float = 1.0
    least: float = 0.0

    def probability(self, n_words: int, total: float) -> float:
        """Chance that a text is toxic whose passages score ``total`` in all."""
        if total <= 0:
            return min(self.share, 0.49)
        expected = self.rate * n_words * math.exp(-self.decay * max(0.0, total - self.least))
        chance = -math.expm1(-expected)
        return self.share / (self.share + (1 - self.share) * chance)


def _scanner(lexicon: dict[str, float]):
    memo = Remembered(lambda word: max((lexicon.get(form, 0.0) for form in _forms(word)), default=0.0))

    def scan(text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        words = text.split() if text else []
        scores = np.fromiter(map(memo.__getitem__, words), np.float64, len(words))
        return len(words), segments(scores) if scores.any() else []

    return scan


def _family_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``family``, the smallest shingle of a text, which most near copies share."""
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text").to_pylist())
        smallest = [int(x[0].astype(np.int64)) if len(x) else 0 for x in sets]
        yield batch.append_column("family", pa.array(smallest, pa.int64()))


def _form_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of a task each form occurs."""
    forms, counts = Remembered(_forms), (Counter(), Counter())
    for batch in slices(batches):
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(),
                               strict=True):
            counts[toxic].update({f for word in set((text or "").split()) for f in forms[word]})
    every = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(every, pa.string()), pa.array([counts[1][f] for f in every], pa.int64()),
         pa.array([counts[0][f] for f in every], pa.int64())], ["form", "toxic", "clean"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learn from ``labels`` (id and 0/1), three quarters of them for the lexicon.

    Of more than 20,000 documents of a kind those with the smallest hashes are
    used. The other quarter gives the law of clean texts and the share of toxic
    ones. Rows without id or label, and ids not in ``docs``, are left out; with
    no toxic document the lexicon is empty.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    order = F.xxhash64("id")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == kind).orderBy(order, "id").limit(LABELLED_DOCUMENTS)
              for kind in (0, 1)]
    marked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id"))
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    held_back = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(4)) == 0

    # Copies of one text say no more than the text itself.
    learned = (marked.where(~held_back).select("text", "toxic")
               .mapInArrow(_family_batches, "text string, toxic int, family long")
               .groupBy("family", "toxic").agg(F.min("text").alias("text")))
    counts = (learned.select("text", "toxic").mapInArrow(_form_batches, "form string, toxic long, clean long")
              .groupBy("form").agg(F.sum("toxic").alias("y"), F.sum("clean").alias("x")))
    n = {row["toxic"]: row["count"] for row in learned.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    weight = PRIOR * (n_toxic + n_clean)
    prior = PRIOR * (F.col("x") + F.col("y"))
    toxic, clean = F.col("y") + prior, F.col("x") + prior
    odds = (F.log(toxic / (F.lit(n_toxic + weight + 1) - toxic))
            - F.log(clean / (F.lit(n_clean + weight + 1) - clean)))
    lexicon = {row["form"]: row["odds"] for row in  # forms that lean to toxic texts: a short list
               counts.where("y >= 3").withColumn("odds", odds)
               .where(F.col("odds") >= F.greatest(
                   F.lit(LEAST_ODDS), LEAST_Z * F.sqrt(1 / toxic + 1 / clean)))
               .select("form", "odds").collect()}

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(lexicon)
        for batch in slices(batches):
            rows = [scan(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([sum(s[2] for s in r[1]) for r in rows], pa.float64())], ["n", "total"])

    reached = (marked.where(held_back & (F.col("toxic") == 0)).select("text")
               .mapInArrow(totals, "n long, total double"))
    hits = F.col("total") > 0
    law = reached.agg(F.sum("n").alias("words"), F.count(F.when(hits, 1)).alias("hits"),
                      F.sum(F.when(hits, F.col("total"))).alias("sum")).first()
    least = min(lexicon.values(), default=0.0)
    excess = max(0.0, (law["sum"] or 0.0) - law["hits"] * least)
    return ToxicityModel(lexicon, share, (law["hits"] + 0.5) / max(1, law["words"] or 0),
                         (law["hits"] + 1) / (excess + 1), least)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``score`` (0 to 1) and ``passages``.

    A passage gives its first word, the word after its last, and its score.
    Null, empty and inconspicuous texts have no passages and a score under one
    half. Repeated rows and null ids each get their row.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(model.lexicon)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in slices(batches):
            rows = [scan(text) for text in batch.column("text").to_pylist()]
            scores = [model.probability(n, sum(s[2] for s in found)) for n, found in rows]
            passages = [[{"start": a, "end": b, "score": s} for a, b, s in found] for _, found in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                ["id", "score", "passages"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scored, f"id {kind}, score double, "
                                "passages array<struct<start:int,end:int,score:double>>")
            .withColumnRenamed("id", id_col))
