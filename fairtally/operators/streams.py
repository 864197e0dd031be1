"""Exact stream summaries and the stopping rule of the stream jobs.

Inputs are typed items (stream_id, seq, batch_id, item). Aggregates are keyed
so Spark's partial (map-side) aggregation absorbs hot items before any
shuffle. Running totals over batches are computed chunk by chunk
(``running_total``), so no window partition holds more than one chunk of a
stream's batches, however long the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairtally.operators.common import parameter_table, running_total


def item_histogram(items: DataFrame) -> DataFrame:
    """Exact frequency of every item of every stream, with first and last seq."""
    return items.groupBy("stream_id", "item").agg(
        F.count(F.lit(1)).alias("freq"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def batch_item_counts(items: DataFrame) -> DataFrame:
    """Frequency of each item within each micro-batch."""
    return items.groupBy("stream_id", "batch_id", "item").agg(F.count(F.lit(1)).alias("freq"))


def histogram_updates(items: DataFrame) -> DataFrame:
    """Running frequency of each item as of every batch in which it occurs."""
    per_batch = batch_item_counts(items)
    return running_total(per_batch, ["stream_id", "item"], "batch_id", "freq",
                         "freq_so_far").select("stream_id", "batch_id", "item", "freq_so_far")


def distinct_items(items: DataFrame) -> DataFrame:
    """Each stream's distinct items with the first batch where each occurs."""
    return items.groupBy("stream_id", "item").agg(F.min("batch_id").alias("first_batch"))


def distinct_growth(items: DataFrame) -> DataFrame:
    """Per batch: items so far, newly seen items and distinct items so far."""
    per_batch = items.groupBy("stream_id", "batch_id").agg(F.count(F.lit(1)).alias("items"))
    firsts = (distinct_items(items).groupBy("stream_id", F.col("first_batch").alias("batch_id"))
              .agg(F.count(F.lit(1)).alias("new_items")))
    joined = (per_batch.join(firsts, ["stream_id", "batch_id"], "left")
              .withColumn("new_items", F.coalesce("new_items", F.lit(0)).cast("bigint")))
    joined = running_total(joined, ["stream_id"], "batch_id", "items", "items_so_far")
    joined = running_total(joined, ["stream_id"], "batch_id", "new_items", "distinct_so_far")
    return joined.select("stream_id", "batch_id", "items_so_far", "new_items", "distinct_so_far")


def top_items(histogram: DataFrame, stream_items: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent items per stream (ties: smaller item), with shares.

    ``stream_items`` holds (stream_id, n_items). Spark pushes the rank limit
    below the shuffle, so each task forwards at most k rows per stream.
    """
    w = Window.partitionBy("stream_id").orderBy(F.desc("freq"), F.asc("item"))
    ranked = (histogram.select("stream_id", "item", "freq")
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    return (ranked.join(stream_items, "stream_id")
            .select("stream_id", F.col("rank").cast("int"), "item", "freq",
                    (F.col("freq") / F.col("n_items")).alias("share")))


def stream_sizes(items: DataFrame) -> DataFrame:
    """Number of items of each stream: (stream_id, n_items)."""
    return items.groupBy("stream_id").agg(F.count(F.lit(1)).alias("n_items"))


# The stopping rule: whole batches while fewer than n items came before.


def batch_sizes(items: DataFrame) -> DataFrame:
    """Items per non-empty batch with the items of earlier batches of the stream."""
    per_batch = items.groupBy("stream_id", "batch_id").agg(F.count(F.lit(1)).alias("items"))
    last = per_batch.groupBy("stream_id").agg(F.max("batch_id").alias("last_batch"))
    return (
        running_total(per_batch, ["stream_id"], "batch_id", "items", "items_through")
        .withColumn("items_before", (F.col("items_through") - F.col("items")).cast("bigint"))
        .join(last, "stream_id")
        .withColumn("stream_last", F.col("batch_id") == F.col("last_batch"))
        .drop("items_through", "last_batch")
    )


def admitted_batches(items: DataFrame, runs: DataFrame) -> DataFrame:
    """The batches each run processes before it stops.

    A batch is admitted while the items of earlier batches number fewer than
    the run's n; the batch that reaches n is processed whole. Columns: run_id,
    stream_id, batch_id, items, items_before, last.
    """
    sizes = batch_sizes(items)
    joined = sizes.join(runs.select("run_id", "stream_id", "n"), "stream_id")
    return (
        joined.where(F.col("items_before") < F.col("n"))
        .withColumn("last", (F.col("items_before") + F.col("items") >= F.col("n"))
                    | F.col("stream_last"))
        .select("run_id", "stream_id", "batch_id", "items", "items_before", "last")
    )


def last_batches(items: DataFrame, runs: DataFrame) -> DataFrame:
    """The batch after which each run stops: run_id, stream_id, last_batch.

    Batches are admitted in order, so this one number stands for all of a run's
    batches. The table has a row per run and is broadcast when it is small.
    """
    last = admitted_batches(items, runs).groupBy("run_id", "stream_id").agg(F.max("batch_id").alias("last_batch"))
    return parameter_table(last, "last batches")


def batch_prefix(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Items of each run's admitted batches: run_id, stream_id, batch_id, seq, item."""
    return items.join(last_batches(items, runs), "stream_id").where("batch_id <= last_batch").select(
        "run_id", "stream_id", "batch_id", "seq", "item")


def item_prefix(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Exactly the first n items of each run's stream, by seq.

    Only the batch that reaches n is ranked by seq, to find the last position that a
    run takes; all other items are compared with that position.
    """
    last = (admitted_batches(items, runs).where("last").join(runs.select("run_id", "n"), "run_id")
            .select("run_id", "stream_id", "batch_id", (F.col("n") - F.col("items_before")).alias("keep")))
    in_order = Window.partitionBy("run_id").orderBy("seq")
    ends = (items.join(parameter_table(last, "last batches"), ["stream_id", "batch_id"])
            .withColumn("position", F.row_number().over(in_order)).where("position <= keep")
            .groupBy("run_id", "stream_id").agg(F.max("seq").alias("last_seq")))
    return items.join(parameter_table(ends, "last positions"), "stream_id").where("seq <= last_seq").select(
        "run_id", "seq", "batch_id", "item")


def prefix_histogram(prefix: DataFrame) -> DataFrame:
    """Item frequencies over each run's prefix: run_id, item, freq."""
    return prefix.groupBy("run_id", "item").agg(F.count(F.lit(1)).alias("freq"))
