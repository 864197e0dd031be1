"""Stream jobs over stored ``item_lines`` and ``stream_runs``.

Each public function takes a session and the folder holding the tables and
returns a DataFrame. Lines are de-duplicated on (stream_id, seq) and parsed
strictly (see ``fairtally.sources.items``); runs are validated before their
data is touched (``fairtally.sources.runs``).

Per-run jobs follow the stopping rule of the stream jobs: whole micro-batches
in batch order, each admitted while fewer than n items came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairtally.operators import countmin, sticky
from fairtally.operators import streams as ops
from fairtally.operators.common import parameter_table
from fairtally.session import materialize, scratch_path
from fairtally.sources.items import classified_lines, item_rejects, parse_items, write_items
from fairtally.sources.runs import valid_stream_runs
from fairtally.sources.runs import validate_stream_runs as _validate_stream_runs
from fairtally.sources.tables import load

# Frequency share that makes an item frequent in a whole stream.
STREAM_PHI = 0.05
# Frequency share that makes an item frequent across all streams.
GLOBAL_PHI = 0.01
# Length of the per-stream top list.
TOP_K = 10


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "item_lines")


def _items(spark: SparkSession, base: str) -> DataFrame:
    return parse_items(_lines(spark, base))


def _runs(spark: SparkSession, base: str) -> DataFrame:
    """Valid runs, broadcast to every join when the table is small (see parameter_table)."""
    runs = valid_stream_runs(load(spark, base, "stream_runs"), _lines(spark, base))
    return parameter_table(runs, "stream runs")


def _prefix(spark: SparkSession, base: str):
    """Items, valid runs and the runs' batch prefixes.

    Items are read several times, so they are written once. A prefix is its stream up to
    the last batch of the run: it is cut from the items wherever it is read, since
    written out it would hold every item once for each run of its stream.
    """
    items = materialize(_items(spark, base), "items")
    runs = _runs(spark, base)
    return items, runs, ops.batch_prefix(items, runs)


# Lines, items and their quality.


def read_item_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed items, one per (stream_id, seq), written partitioned by stream."""
    path = scratch_path(spark, "items")
    write_items(_lines(spark, base), path)
    schema = "seq bigint, batch_id bigint, batch_time timestamp, item bigint, stream_id bigint"
    return (spark.read.schema(schema).parquet(path)
            .select("stream_id", "seq", "batch_id", "batch_time", "item"))


def item_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not a signed 64-bit integer, with the reason."""
    return item_rejects(_lines(spark, base))


def redelivered_lines(spark: SparkSession, base: str) -> DataFrame:
    """Micro-batches stored more than once: distinct lines and extra copies."""
    copies = _lines(spark, base).groupBy("stream_id", "batch_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("stream_id", "batch_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("stored"))
        .withColumn("extra_copies", (F.col("stored") - F.col("lines")).cast("bigint"))
        .where(F.col("extra_copies") > 0)
        .select("stream_id", "batch_id", "lines", "extra_copies")
    )


def late_lines(spark: SparkSession, base: str, max_lag_seconds: float = 60.0) -> DataFrame:
    """Per stream: lines sent more than ``max_lag_seconds`` before their batch time."""
    uniq = _lines(spark, base).select("stream_id", "seq", "batch_time", "sent_at") \
        .dropDuplicates(["stream_id", "seq"])
    lag = (F.unix_micros("batch_time") - F.unix_micros("sent_at")) / F.lit(1e6)
    return (
        uniq.withColumn("lag", lag)
        .groupBy("stream_id")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_if(F.col("lag") > max_lag_seconds).alias("late_lines"),
             F.count_if(F.col("sent_at").isNull()).alias("unknown_sent"),
             F.max("lag").alias("max_lag_seconds"))
    )


def stream_profile(spark: SparkSession, base: str) -> DataFrame:
    """Inventory of each stream: lines, items, copies, batches, time span."""
    lines = _lines(spark, base)
    stored = lines.groupBy("stream_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    per_batch = (
        classified_lines(lines)
        .groupBy("stream_id", "batch_id")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_if(F.col("reason").isNull()).alias("items"),
             F.min("batch_time").alias("t0"), F.max("batch_time").alias("t1"))
    )
    per_stream = per_batch.groupBy("stream_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("items").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("batches"),
        F.min("t0").alias("first_batch_time"),
        F.max("t1").alias("last_batch_time"),
        F.max("lines").alias("max_batch_lines"),
    )
    return per_stream.join(stored, "stream_id").select(
        "stream_id", "lines", "items", "stored_rows", "batches", "first_batch_time",
        "last_batch_time", "max_batch_lines")


def batch_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty micro-batch: lines received and valid items."""
    return (
        classified_lines(_lines(spark, base))
        .groupBy("stream_id", "batch_id")
        .agg(F.max("batch_time").alias("batch_time"),
             F.count(F.lit(1)).alias("lines"),
             F.count_if(F.col("reason").isNull()).alias("items"))
    )


def validate_stream_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every stream run checked, with sampling rate and thresholds when valid."""
    return _validate_stream_runs(load(spark, base, "stream_runs"), _lines(spark, base))


# Whole-stream summaries.


def batch_item_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each item within each micro-batch."""
    return ops.batch_item_counts(_items(spark, base))


def item_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Exact frequency of every item of every stream."""
    return ops.item_histogram(_items(spark, base))


def histogram_updates(spark: SparkSession, base: str) -> DataFrame:
    """Running frequency of each item after every batch it occurs in."""
    return ops.histogram_updates(_items(spark, base))


def distinct_items(spark: SparkSession, base: str) -> DataFrame:
    """Distinct items per stream with the batch that first shows each."""
    return ops.distinct_items(_items(spark, base))


def distinct_growth(spark: SparkSession, base: str) -> DataFrame:
    """Growth of each stream's distinct set, batch by batch."""
    return ops.distinct_growth(_items(spark, base))


def distinct_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per stream: items, distinct items, largest and smallest item, bad lines."""
    classified = classified_lines(_lines(spark, base))
    per_item = (classified.where(F.col("reason").isNull())
                .groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("freq")))
    per_stream_items = per_item.groupBy("stream_id").agg(
        F.sum("freq").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("distinct_items"),
        F.max("item").alias("largest_item"),
        F.min("item").alias("smallest_item"))
    bad = classified.groupBy("stream_id").agg(
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
    return (
        bad.join(per_stream_items, "stream_id", "left")
        .select("stream_id",
                F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias("distinct_items"),
                "largest_item", "smallest_item", "bad_lines")
    )


def global_distinct_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row over all streams: items, distinct values, extremes, streams."""
    items = _items(spark, base)
    return items.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("item").alias("distinct_items"),
        F.max("item").alias("largest_item"),
        F.min("item").alias("smallest_item"),
        F.count_distinct("stream_id").alias("streams"),
    )


def top_frequent_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent items of each stream and their shares."""
    items = _items(spark, base)
    return ops.top_items(ops.item_histogram(items), ops.stream_sizes(items), TOP_K)


def stream_frequent_items(spark: SparkSession, base: str, phi: float = STREAM_PHI) -> DataFrame:
    """Items holding at least ``phi`` of their whole stream's items."""
    items = _items(spark, base)
    hist = ops.item_histogram(items).select("stream_id", "item", "freq")
    return (
        hist.join(ops.stream_sizes(items), "stream_id")
        .where(F.col("freq") >= F.lit(phi) * F.col("n_items"))
        .select("stream_id", "item", "freq", (F.col("freq") / F.col("n_items")).alias("share"))
    )


def global_frequent_items(spark: SparkSession, base: str, phi: float = GLOBAL_PHI) -> DataFrame:
    """Items holding at least ``phi`` of all items, and in how many streams each is frequent."""
    items = _items(spark, base)
    hist = materialize(ops.item_histogram(items).select("stream_id", "item", "freq"), "histogram")
    sizes = hist.groupBy("stream_id").agg(F.sum("freq").alias("n_items"))
    per_stream = hist.join(sizes, "stream_id").withColumn(
        "frequent_here", F.col("freq") >= F.lit(phi) * F.col("n_items"))
    total = hist.agg(F.sum("freq").alias("total"))
    return (
        per_stream.groupBy("item")
        .agg(F.sum("freq").cast("bigint").alias("freq"),
             F.count(F.lit(1)).alias("streams"),
             F.count_if("frequent_here").alias("frequent_in"))
        .crossJoin(F.broadcast(total))  # one row
        .where(F.col("freq") >= F.lit(phi) * F.col("total").cast("double"))
        .drop("total")
    )


# Per-run prefixes and exact answers.


def stream_prefix_batches(spark: SparkSession, base: str) -> DataFrame:
    """The batches each run admits before it stops."""
    items = _items(spark, base)
    return ops.admitted_batches(items, _runs(spark, base)).select(
        "run_id", "batch_id", "items", "items_before", "last")


def stream_prefix_items(spark: SparkSession, base: str) -> DataFrame:
    """Exactly the first n items of each run's stream."""
    items = materialize(_items(spark, base), "items")
    return ops.item_prefix(items, _runs(spark, base))


def prefix_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Item frequencies over each run's batch prefix."""
    _, _, prefix = _prefix(spark, base)
    return ops.prefix_histogram(prefix)


def exact_frequent_items(spark: SparkSession, base: str) -> DataFrame:
    """Items whose prefix frequency reaches floor(phi*n)."""
    _, runs, prefix = _prefix(spark, base)
    return _exact(ops.prefix_histogram(prefix), runs)


def _exact(hist: DataFrame, runs: DataFrame) -> DataFrame:
    return (hist.join(runs.select("run_id", "exact_threshold"), "run_id")
            .where(F.col("freq") >= F.col("exact_threshold"))
            .select("run_id", "item", "freq"))


# Count-Min.


def count_min_build(spark: SparkSession, base: str) -> DataFrame:
    """Each run's Count-Min sketch of its batch prefix."""
    _, runs, prefix = _prefix(spark, base)
    return countmin.build(ops.prefix_histogram(prefix), runs)


def count_min_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Estimate and true frequency of every distinct item of each run's prefix."""
    _, runs, prefix = _prefix(spark, base)
    hist = ops.prefix_histogram(prefix)
    sketch = countmin.build(hist, runs)
    return _estimates(hist, sketch, runs)


def _estimates(hist: DataFrame, sketch: DataFrame, runs: DataFrame) -> DataFrame:
    est = countmin.estimate(hist, sketch, runs)
    return (est.join(hist, ["run_id", "item"])
            .select("run_id", "item", "estimate", F.col("freq").alias("true_freq"),
                    (F.col("estimate") - F.col("freq")).alias("excess")))


def count_min_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Sketch answers for every distinct item of each run's whole stream."""
    items, runs, prefix = _prefix(spark, base)
    hist = ops.prefix_histogram(prefix)
    sketch = countmin.build(hist, runs)
    keys = (ops.distinct_items(items).select("stream_id", "item")
            .join(runs.select("run_id", "stream_id"), "stream_id").select("run_id", "item"))
    est = countmin.estimate(keys, sketch, runs)
    seen = hist.select("run_id", "item", F.lit(True).alias("in_prefix"))
    return (est.join(seen, ["run_id", "item"], "left")
            .select("run_id", "item", "estimate",
                    F.coalesce("in_prefix", F.lit(False)).alias("in_prefix")))


def count_min_frequent_items(spark: SparkSession, base: str) -> DataFrame:
    """F_CM with the batch where each item joined and its true frequency."""
    _, runs, prefix = _prefix(spark, base)
    return _cm_frequent(prefix, runs)


def _cm_frequent(prefix: DataFrame, runs: DataFrame) -> DataFrame:
    return countmin.frequent_items(prefix, runs).select("run_id", "item", "joined_batch", "true_freq")


def count_min_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Count-Min frequent set scored against the exact one, with overestimates."""
    _, runs, prefix = _prefix(spark, base)
    hist = materialize(ops.prefix_histogram(prefix), "prefix-histogram")
    truth = (hist.join(runs.select("run_id", "cm_threshold"), "run_id")
             .where(F.col("freq") >= F.col("cm_threshold"))
             .select("run_id", "item", F.lit(True).alias("in_t")))
    reported = countmin.frequent_items(prefix, runs).select(
        "run_id", "item", F.lit(True).alias("in_c"))
    both = truth.join(reported, ["run_id", "item"], "full_outer").groupBy("run_id").agg(
        F.count_if(F.col("in_t").isNotNull()).alias("true_items"),
        F.count_if(F.col("in_c").isNotNull()).alias("reported"),
        F.count_if(F.col("in_c").isNotNull() & F.col("in_t").isNull()).alias("false_positives"),
        F.count_if(F.col("in_t").isNotNull() & F.col("in_c").isNull()).alias("false_negatives"))
    return (
        runs.select("run_id").join(both, "run_id", "left").join(countmin.excess(hist, runs), "run_id", "left")
        .select("run_id",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ["true_items", "reported", "false_positives", "false_negatives"]],
                "max_excess", "mean_excess")
    )


def count_min_merge(spark: SparkSession, base: str) -> DataFrame:
    """Each run's hash family applied to all streams' items together."""
    items = _items(spark, base)
    runs = _runs(spark, base)
    weighted = items.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    return countmin.merged_over(weighted, runs)


def count_min_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Frequent prefix items sharing every bucket with another prefix item."""
    _, runs, prefix = _prefix(spark, base)
    hist = ops.prefix_histogram(prefix)
    hist = materialize(hist.withColumn("residue", countmin.residue(F.col("item"))), "prefix-histogram")
    coefficients = runs.select("run_id", "w", "cm_a", "cm_b")
    # Buckets belong to residues; only these few are compared with each other.
    buckets = hist.select("run_id", "residue").distinct().join(coefficients, "run_id").select(
        "run_id", "residue",
        countmin.signature(F.col("residue"), F.col("cm_a"), F.col("cm_b"), F.col("w")).alias("buckets"))
    frequent = hist.join(runs.select("run_id", "cm_threshold"), "run_id").where("freq >= cm_threshold").select(
        "run_id", "residue", "item")
    shared = (frequent.join(buckets, ["run_id", "residue"])
              .withColumnRenamed("residue", "own").join(buckets, ["run_id", "buckets"]))
    others = hist.select("run_id", "residue", F.col("item").alias("other"), F.col("freq").alias("other_freq"))
    return shared.join(others, ["run_id", "residue"]).where("item != other").select(
        "run_id", "item", "other", "other_freq", (F.col("own") == F.col("residue")).alias("congruent"))


# Sticky Sampling.


def sticky_sample(spark: SparkSession, base: str) -> DataFrame:
    """Each run's Sticky Sampling dictionary under the batch rule."""
    _, runs, prefix = _prefix(spark, base)
    return sticky.dictionary_batch(sticky.trials(prefix, runs))


def sticky_sample_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Each run's Sticky Sampling dictionary counting from the first success on."""
    _, runs, prefix = _prefix(spark, base)
    return sticky.dictionary_arrival(sticky.trials(prefix, runs))


def sticky_frequent_items(spark: SparkSession, base: str) -> DataFrame:
    """F_SS with sampled counts and true frequencies."""
    _, runs, prefix = _prefix(spark, base)
    dictionary = sticky.dictionary_batch(sticky.trials(prefix, runs))
    return sticky.frequent_items(dictionary, ops.prefix_histogram(prefix), runs)


def sticky_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Sticky Sampling answer scored against the exact frequent items."""
    _, runs, prefix = _prefix(spark, base)
    hist = ops.prefix_histogram(prefix)
    dictionary = sticky.dictionary_batch(sticky.trials(prefix, runs))
    answer = sticky.frequent_items(dictionary, hist, runs).select(
        "run_id", "item", F.lit(True).alias("in_s"))
    truth = (hist.join(runs.select("run_id", "cm_threshold"), "run_id")
             .where(F.col("freq") >= F.col("cm_threshold"))
             .select("run_id", "item", F.lit(True).alias("in_t")))
    both = truth.join(answer, ["run_id", "item"], "full_outer").groupBy("run_id").agg(
        F.count_if(F.col("in_t").isNotNull()).alias("true_items"),
        F.count_if(F.col("in_s").isNotNull()).alias("reported"),
        F.count_if(F.col("in_t").isNotNull() & F.col("in_s").isNull()).alias("missed"),
        F.count_if(F.col("in_s").isNotNull() & F.col("in_t").isNull()).alias("below_phi"))
    sizes = dictionary.groupBy("run_id").agg(F.count(F.lit(1)).alias("dict_size"))
    return (
        runs.select("run_id").join(both, "run_id", "left").join(sizes, "run_id", "left")
        .select("run_id",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ["true_items", "dict_size", "reported", "missed", "below_phi"]])
    )


def sticky_rate_sweep(spark: SparkSession, base: str, steps: int = 10) -> DataFrame:
    """Dictionary size and recall of each run for epsilon = phi*step/steps, to choose epsilon.

    All steps share the draws of a run, so a larger epsilon only ever loses items.
    ``recall`` is null for a run without a frequent item.
    """
    _, runs, prefix = _prefix(spark, base)
    phi, delta, n = F.col("phi"), F.col("delta"), F.col("n")
    swept = (
        runs.select("run_id", "n", "phi", "delta", "seed", "cm_threshold",
                    F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("step"))
        .withColumn("epsilon", phi * F.col("step") / steps)
        .withColumn("r", F.ceil(F.log(1 / (delta * phi)) / F.col("epsilon")).cast("bigint"))
        .withColumn("p", F.least(F.lit(1.0), F.col("r") / n)))
    dictionary = materialize(sticky.dictionaries_by_rate(prefix, swept, steps - 1), "dictionaries")
    sizes = dictionary.groupBy("run_id", "step").agg(F.count("*").alias("dict_size"))
    recalled = F.count_if(F.col("sampled_count") >= (phi - F.col("epsilon")) * n)
    true_items = (
        ops.prefix_histogram(prefix).join(swept, "run_id").where("freq >= cm_threshold")
        .join(dictionary, ["run_id", "step", "item"], "left")
        .groupBy("run_id", "step").agg(F.count("*").alias("true_items"), (recalled / F.count("*")).alias("recall")))
    return (swept.join(sizes, ["run_id", "step"], "left").join(true_items, ["run_id", "step"], "left")
            .select("run_id", "step", "epsilon", "r", F.coalesce("true_items", F.lit(0)).alias("true_items"),
                    F.coalesce("dict_size", F.lit(0)).alias("dict_size"), "recall"))


# Reports.


def frequent_items_report(spark: SparkSession, base: str) -> DataFrame:
    """Exact, Sticky Sampling and Count-Min frequent items of every valid run."""
    _, runs, prefix = _prefix(spark, base)
    return frequent_report(prefix, runs)


def frequent_report(prefix: DataFrame, runs: DataFrame) -> DataFrame:
    """The three answers of each run over its prefix, one row per (method, item).

    A method with no item still gives one row with a null item, so every run
    shows all three methods.
    """
    hist = ops.prefix_histogram(prefix)
    exact = _exact(hist, runs).select("run_id", F.lit("exact").alias("method"), "item",
                                      F.col("freq").alias("true_freq"))
    cm = _cm_frequent(prefix, runs).select("run_id", F.lit("count_min").alias("method"),
                                           "item", "true_freq")
    dictionary = sticky.dictionary_batch(sticky.trials(prefix, runs))
    ss = sticky.frequent_items(dictionary, hist, runs).select(
        "run_id", F.lit("sticky").alias("method"), "item", "true_freq")
    found = exact.unionByName(cm).unionByName(ss)
    methods = F.array(*[F.lit(m) for m in ("exact", "count_min", "sticky")])
    every = runs.select("run_id", F.explode(methods).alias("method"))
    empty = (every.join(found.select("run_id", "method").distinct(), ["run_id", "method"],
                        "left_anti")
             .select("run_id", "method", F.lit(None).cast("bigint").alias("item"),
                     F.lit(None).cast("bigint").alias("true_freq")))
    dict_size = dictionary.groupBy("run_id").agg(F.count(F.lit(1)).alias("dict_size"))
    cm_size = cm.groupBy("run_id").agg(F.count(F.lit(1)).alias("cm_size"))
    return (
        found.unionByName(empty)
        .join(dict_size, "run_id", "left")
        .join(cm_size, "run_id", "left")
        .select("run_id", "method", "item", "true_freq",
                F.coalesce("dict_size", F.lit(0)).cast("bigint").alias("dict_size"),
                F.coalesce("cm_size", F.lit(0)).cast("bigint").alias("cm_size"))
    )


def distinct_items_report(spark: SparkSession, base: str) -> DataFrame:
    """Items processed, distinct items and largest item of every valid run."""
    _, runs, prefix = _prefix(spark, base)
    return distinct_report(prefix, runs)


def distinct_report(prefix: DataFrame, runs: DataFrame) -> DataFrame:
    per_item = ops.prefix_histogram(prefix)
    per_run = per_item.groupBy("run_id").agg(
        F.sum("freq").cast("bigint").alias("items_processed"),
        F.count(F.lit(1)).alias("distinct_items"),
        F.max("item").alias("largest_item"))
    return (
        runs.select("run_id").join(per_run, "run_id", "left")
        .select("run_id",
                F.coalesce("items_processed", F.lit(0)).cast("bigint").alias("items_processed"),
                F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias("distinct_items"),
                "largest_item")
    )
