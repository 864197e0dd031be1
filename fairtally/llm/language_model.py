"""Language-model scores from a hashed maximum-entropy model.

Words are the leaves of a binary tree, frequent ones near its root. Every node
splits a class of words in two, down to single words, and a word's probability
is the product of those of the sides taken on its way. Each of them comes from
a maximum-entropy model given the two words before: hashed features (the last
word, the last two, and the one before last, each with the node) on top of the
plain share of the side. Words too rare to have a leaf of their own share one,
where each has its smoothed share, unseen words included.

Weights are trained in a few rounds, each on its own part of the texts. Every
task takes gradient steps on its texts, and what the tasks learned is added up
by how often each met a feature, so the model hardly depends on their number.
There are more features the more words the texts have, up to a bound.

Counts of all words are gathered from the corpus. Frequent ones travel to the
tasks as a table of fixed size; the others are looked up by a join on the word's
hash, a few hundredths of all words.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.llm.texts import nested_rows, slices
from fairtally.session import materialize

FREQUENT = 1 << 18  # words whose counts every task holds, the leaves of the tree
FEATURES = 1 << 14, 1 << 20  # fewest and most weights
ROUNDS = 2
TASK_WORDS = 4_000_000  # that a task trains on in one round, on average
BATCH = 2048            # words between two steps
PRIOR, CURVE = 8.0, 0.25  # how firmly a weight stays at zero, and how much every meeting adds
BLOCK = 1 << 14         # weights in one row on their way between tasks

END = b"\n"  # ends every text; no word holds white space
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD, _SALT = np.uint32(0x9E3779B1), np.uint32(0xC2B2AE35)


@dataclass(frozen=True)
class WordTree:
    """The ways from the leaves of a binary tree to its root, one after the other.

    A node and those up to three steps below it have numbers that differ in their
    last four bits alone. Their weights lie side by side, which saves most of the
    time that is spent on reading memory.
    """

    first: np.ndarray   # where the way of every leaf starts
    length: np.ndarray
    steps: np.ndarray   # twice the node, plus one on its second side
    odds: np.ndarray    # log odds of the second side of every node, by counts


@dataclass(frozen=True)
class LanguageModel:
    """Counts by place in the order of frequency, a tree of these words, and weights."""

    places: tuple[np.ndarray, np.ndarray]  # sorted word hashes and their places; the last ones stand for no word
    counts: np.ndarray
    tokens: int                # of the training texts, with one end each
    distinct: int
    tree: WordTree | None = None  # its last leaf is for all other words
    weights: np.ndarray | None = None

    def others(self) -> float:
        """The smoothed number of all other words in training."""
        return self.tokens - self.counts.sum() + self.distinct - len(self.counts) + 1


def word_tree(counts: np.ndarray) -> WordTree:
    """The Huffman tree of leaves with these counts, in falling order but for the last one."""
    leaves = len(counts)
    order = np.argsort(counts, kind="stable")
    sizes = [*counts[order].tolist(), math.inf]
    up = np.zeros(2 * leaves - 1, np.int32)  # the step from every leaf, then every node, to the one above
    nodes, odds, leaf, node = [], [], 0, 0
    for above in range(leaves - 1):
        pair = []
        for side in (0, 1):
            if node == len(nodes) or sizes[leaf] <= nodes[node]:
                pair.append(sizes[leaf])
                up[order[leaf]] = 2 * above + side
                leaf += 1
            else:
                pair.append(nodes[node])
                up[leaves + node] = 2 * above + side
                node += 1
        nodes.append(sum(pair))
        odds.append(math.log(pair[1] / pair[0]))
    if leaves == 1:
        return WordTree(*np.zeros((2, 1), np.int64), np.empty(0, np.int32), np.empty(0, np.float32))
    numbers, depths, groups = [1] * (leaves - 1), [1] * (leaves - 1), 1
    for node, step in zip(range(leaves - 3, -1, -1), up[-2:leaves - 1:-1].tolist(), strict=True):  # from the root down
        above, side = divmod(step, 2)
        depths[node] = depths[above] + 1
        inside = 2 * (numbers[above] % 16) + side
        if inside < 16:
            numbers[node] = numbers[above] // 16 * 16 + inside
        else:
            numbers[node] = groups * 16 + 1
            groups += 1
    numbers = np.array(numbers, np.int32)
    length = np.array(depths)[up[:leaves] >> 1]
    first = np.cumsum(length) - length
    steps = np.empty(length.sum(), np.int32)
    at = words = np.arange(leaves)
    for depth in range(length.max()):
        steps[first[words] + depth] = 2 * numbers[up[at] >> 1] + up[at] % 2
        left = length[words] > depth + 1
        at, words = leaves + (up[at] >> 1)[left], words[left]
    placed = np.zeros(groups * 16, np.float32)
    placed[numbers] = odds
    return WordTree(first, length, steps, placed)


def _words(text: str | None) -> list[bytes]:
    return [*(text.encode().lower().split() if text else ()), END]


def _streams(batches: Iterator[pa.RecordBatch], model: LanguageModel):
    """Batches with the places and hashes of their words, and where texts end. Other words have place -1."""
    known, places = model.places
    for batch in slices(batches):
        texts = [_words(text) for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, texts)])
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, ends[-1])
        found = np.searchsorted(known, hashes)
        yield batch, np.where(known[found] == hashes, places[found], -1), hashes, ends


def _contexts(hashes: np.ndarray) -> np.ndarray:
    """Three hashes per word, from the two words before it."""
    end = np.uint64(xxhash.xxh3_64_intdigest(END))
    last = np.concatenate([[end], hashes[:-1]])
    before = np.concatenate([[end], last[:-1]])
    before = np.where(last == end, end, before)
    found = np.stack([last * _MIX, (last * _MIX ^ before) * _MIX, ~before * _MIX])
    return (found >> np.uint64(32)).astype(np.uint32)


def _sides(at: np.ndarray, contexts: np.ndarray, tree: WordTree, weights: np.ndarray):
    """Every step on the ways of some words.

    Returns where the steps of each word start, the side taken (0 or 1), the log
    odds of the second side, and the weights behind them, one array per feature.
    """
    length = tree.length[at]
    ends = np.cumsum(length, dtype=np.int64)
    steps = tree.steps.take(np.arange(ends[-1]) + np.repeat(tree.first[at] - ends + length, length))
    nodes = steps >> 1
    salt, inside = (nodes >> 4).view(np.uint32) * _SALT, (nodes & 15).view(np.uint32)
    shift = np.uint32(33 - len(weights).bit_length())
    odds, features = tree.odds.take(nodes), []
    for context in contexts:
        feature = np.repeat(context, length)
        feature ^= salt
        feature *= _SPREAD
        feature >>= shift
        feature ^= inside
        features.append(feature.astype(np.int64))
        odds += weights.take(features[-1])
    return ends - length, steps & 1, odds, features


def word_logs(at: np.ndarray, hashes: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log10 probability of the leaf of every word, given the words before it."""
    contexts, found = _contexts(hashes), np.zeros(len(at))
    for low in range(0, len(at) if len(model.tree.steps) else 0, BATCH):
        part = slice(low, low + BATCH)
        starts, side, odds, _ = _sides(at[part], contexts[:, part], model.tree, model.weights)
        odds *= (1 - 2 * side).astype(np.float32)
        found[part] = np.add.reduceat(np.log(1 + np.exp(odds)), starts)
    return found / -math.log(10)


def own_copy(weights: np.ndarray) -> np.ndarray:
    """A copy to learn on, for a task that was sent ``weights``.

    An array that was sent has a data type of its own, equal to the usual one but not the same
    object, and ``np.add.at`` is some 25 times slower with it. ``astype`` puts the usual one back.
    """
    return weights.astype(np.float32)


def learn(at: np.ndarray, hashes: np.ndarray, tree: WordTree, weights: np.ndarray, met: np.ndarray) -> None:
    """Gradient steps on a stream of words; they shrink with the number of times a weight was met."""
    contexts = _contexts(hashes)
    for low in range(0, len(at), BATCH):
        part = slice(low, low + BATCH)
        _, side, odds, features = _sides(at[part], contexts[:, part], tree, weights)
        error = side.astype(np.float32) - 1 / (1 + np.exp(-odds))
        for feature in features:
            np.add.at(met, feature, np.float32(1))
            np.add.at(weights, feature, error / (PRIOR + CURVE * met.take(feature)))


def count_words(texts: DataFrame) -> DataFrame:
    """``hash`` and ``n`` of every distinct word of ``text``, ends included."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def rows() -> pa.RecordBatch:
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, seen.keys()), np.uint64, len(seen))
            return pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(list(seen.values()), pa.int64())], ["hash", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                seen.update(_words(text))
            if len(seen) > 500_000:
                yield rows()
                seen.clear()
        yield rows()

    return (texts.select("text").mapInArrow(counted, "hash long, n long")
            .groupBy("hash").agg(F.sum("n").alias("n")))


def _added(blocks: pd.DataFrame) -> pd.DataFrame:
    """The sum of what the tasks learned about one block of weights."""
    total = sum(np.frombuffer(learned, np.float32).astype(np.float64) for learned in blocks["learned"])
    return pd.DataFrame({"block": blocks["block"].iloc[:1], "learned": [total.astype(np.float32).tobytes()]})


def _training_round(texts: DataFrame, shared: Broadcast, weights: np.ndarray,
                    met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient steps in every task, then their sum.

    A task's move of a weight counts by how firmly the weight stood there in the
    end. The sum of all moves is then held back by what all tasks met together.
    Returns the weights and how often each was met.
    """
    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, own, seen = shared.value, own_copy(weights), own_copy(met)
        for _, at, hashes, _ in _streams(batches, model):
            learn(at, hashes, model.tree, own, seen)
        moved = (own - weights) * (PRIOR + CURVE * seen)
        seen -= met
        for block, low in enumerate(range(0, len(seen), BLOCK)):
            if seen[low:low + BLOCK].any():
                learned = np.concatenate([moved[low:low + BLOCK], seen[low:low + BLOCK]]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([learned])], ["block", "learned"])

    schema = "block long, learned binary"
    moved, total = np.zeros_like(weights), met.copy()
    for row in texts.mapInArrow(trained, schema).groupBy("block").applyInPandas(_added, schema).collect():
        part = slice(row["block"] * BLOCK, (row["block"] + 1) * BLOCK)
        learned = np.frombuffer(row["learned"], np.float32).reshape(2, -1)
        moved[part] = learned[0]
        total[part] += learned[1]
    return weights + moved / (PRIOR + CURVE * total), total


def train(texts: DataFrame, counts: DataFrame) -> tuple[Broadcast, np.ndarray]:
    """A model of the ``text`` column of ``texts``, given its word counts: all but its weights, and these."""
    size = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    top = counts.orderBy(F.desc("n"), "hash").limit(FREQUENT).toPandas()
    hashes = np.append(top["hash"].to_numpy(np.int64).view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(hashes, kind="stable")
    places = np.append(np.arange(len(top), dtype=np.int32), np.int32(-1))
    model = LanguageModel((hashes[order], places[order]), top["n"].to_numpy(np.float64), size["n"], size["v"])
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(replace(model, tree=word_tree(np.append(model.counts, model.others()))))
    weights, met = np.zeros((2, min(max(1 << int(size["n"]).bit_length(), FEATURES[0]), FEATURES[1])), np.float32)
    tasks = max(context.defaultParallelism, math.ceil(size["n"] / ROUNDS / TASK_WORDS))
    for number in range(ROUNDS if len(top) else 0):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number)
        weights, met = _training_round(part.select("text").coalesce(tasks), shared, weights, met)
    return shared, weights


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` with a model of the rows of ``training``.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability
    under add-one word counts) and ``score`` (under the model). A null text is
    an empty one. Repeated rows and null ids each get their row.
    """
    texts = training.select(F.col(text_col).alias("text"))
    counts = materialize(count_words(texts), "word-counts")
    shared, weights = train(texts, counts)
    model = shared.value

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value, weights=weights)
        logs, others = np.log10(np.append(own.counts, 0) + 1), math.log10(own.others())
        for batch, at, hashes, ends in _streams(batches, own):
            chance = word_logs(at, hashes, own) - np.where(at < 0, others, 0)
            sums = lambda x: np.add.reduceat(x.astype(np.float64), ends[:-1])
            rare = [hashes[a:b][at[a:b] < 0].view(np.int64) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            # A random key tells the rows apart; it is drawn once and stored.
            keys = np.frombuffer(os.urandom(8 * batch.num_rows), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("id"), pa.array(np.diff(ends)),
                 pa.array(sums(at >= 0).astype(np.int64)), pa.array(sums(logs[at])), pa.array(sums(chance)),
                 nested_rows(rare, pa.int64())],
                ["row", "id", "n_tokens", "n_known", "base", "score", "rare"])

    id_type = docs.schema[id_col].dataType.simpleString()
    partial = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            scored, f"row long, id {id_type}, n_tokens long, n_known long, base double, score double, "
                    "rare array<long>"), "partial-scores")
    rare = (partial.select("row", F.explode("rare").alias("hash")).join(counts, "hash")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return partial.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1)))
        .alias("base_score"),
        (F.col("score") + logs).alias("score"))
