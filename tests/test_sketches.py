"""Count-Min and Sticky Sampling: hand-derived cases, laws and a brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fairtally.functions.hashing import h32_py
from fairtally.plans import stream_jobs


# Made-up runs and prefixes: one run on one stream, items given batch by batch.


def _runs(spark, n, phi=0.5, epsilon=0.1, delta=0.1, w=16, cm_a=(3, 7), cm_b=(1, 2), seed=11):
    r = math.ceil(math.log(1 / (delta * phi)) / epsilon)
    row = (1, 1, n, phi, epsilon, delta, len(cm_a), w, list(cm_a), list(cm_b), seed, r,
           math.floor(phi * n), (phi - epsilon) * n, phi * n, min(1.0, r / n))
    schema = ("run_id bigint, stream_id bigint, n bigint, phi double, epsilon double, "
              "delta double, d int, w int, cm_a array<bigint>, cm_b array<bigint>, seed bigint, "
              "r bigint, exact_threshold bigint, sticky_threshold double, cm_threshold double, "
              "p double")
    return spark.createDataFrame([row], schema)


def _prefix(spark, batches):
    rows, seq = [], 0
    for b, items in enumerate(batches):
        for x in items:
            rows.append((1, 1, b, seq, x))
            seq += 1
    return spark.createDataFrame(rows, "run_id bigint, stream_id bigint, batch_id bigint, "
                                       "seq bigint, item bigint")


def test_sketch_rows_sum_to_prefix_and_merge_adds(spark, small):
    prefix_rows = stream_jobs.count_min_build(spark, small)
    sizes = {r["run_id"]: r["m"] for r in stream_jobs.distinct_items_report(spark, small)
             .select("run_id", F.col("items_processed").alias("m")).collect()}
    for r in prefix_rows.groupBy("run_id", "hash_row").agg(F.sum("cnt").alias("s")).collect():
        assert r["s"] == sizes[r["run_id"]]
    merged = stream_jobs.count_min_merge(spark, small)
    total = stream_jobs.global_distinct_summary(spark, small).first()["items"]
    for r in merged.groupBy("run_id", "hash_row").agg(F.sum("cnt").alias("s")).collect():
        assert r["s"] == total


def _brute_sticky(batches, seed, p, stream_id=1):
    """Both counting rules by direct simulation, one occurrence at a time."""
    batch_rule, arrival = {}, {}
    seq = 0
    for items in batches:
        successes = {}
        for x in items:
            hit = h32_py(seed, f"{stream_id}:{seq}") / 2 ** 32 < p
            if x in arrival:
                arrival[x] += 1
            elif hit:
                arrival[x] = 1
            if x not in batch_rule and hit:
                successes[x] = successes.get(x, 0) + 1
            seq += 1
        for x in items:
            if x in batch_rule:
                batch_rule[x] += 1
        for x, s in successes.items():
            batch_rule[x] = s
    return batch_rule, arrival


def test_sticky_allowed_error(spark, small):
    dictionary = stream_jobs.sticky_sample(spark, small)
    hist = stream_jobs.prefix_histogram(spark, small)
    bad = (dictionary.join(hist, ["run_id", "item"], "left")
           .where((F.col("sampled_count") < 1) | (F.col("sampled_count") > F.col("freq"))
                  | F.col("freq").isNull()))
    assert bad.count() == 0
    frequent = stream_jobs.sticky_frequent_items(spark, small)
    thresholds = {r["run_id"]: r["sticky_threshold"]
                  for r in stream_jobs.validate_stream_runs(spark, small).where("valid").collect()}
    for r in frequent.collect():
        assert r["true_freq"] >= r["sampled_count"] >= thresholds[r["run_id"]]


def test_sweep_of_sampling_rates(spark, small):
    rows = stream_jobs.sticky_rate_sweep(spark, small).collect()
    hist = stream_jobs.prefix_histogram(spark, small)
    distinct = {r["run_id"]: r["count"] for r in hist.groupBy("run_id").count().collect()}
    runs = {r["run_id"]: r for r in stream_jobs._runs(spark, small).collect()}
    assert len(rows) == 9 * len(runs)
    before = {}
    for r in sorted(rows, key=lambda r: (r["run_id"], r["step"])):
        run, size = runs[r["run_id"]], distinct.get(r["run_id"], 0)
        assert r["r"] == math.ceil(math.log(1 / (run["delta"] * run["phi"])) / r["epsilon"])
        assert r["dict_size"] <= before.get(r["run_id"], size)
        before[r["run_id"]] = r["dict_size"]
        assert (r["recall"] is None) == (r["true_items"] == 0)
        if r["r"] >= run["n"]:
            assert r["dict_size"] == size and r["recall"] in (None, 1.0)


def test_count_min_never_underestimates(spark, small):
    est = stream_jobs.count_min_estimate(spark, small)
    assert est.where(F.col("excess") < 0).count() == 0
    truth = stream_jobs.count_min_accuracy(spark, small)
    assert truth.where(F.col("false_negatives") != 0).count() == 0


@pytest.mark.parametrize("peers", [False, True])
def test_chunked_running_total_equals_one_window(spark, peers):
    from pyspark.sql import Window

    from fairtally.operators.common import running_total

    # Made-up keyed rows with repeated order values, spread over many chunks.
    rows = [(k, b, v) for k in (1, 2) for b in range(40) for v in (1, 2, 5) if (b + v + k) % 3]
    df = spark.createDataFrame(rows, "k bigint, b bigint, v bigint")
    got = sorted(tuple(r) for r in running_total(df, ["k"], "b", "v", "s", peers=peers, chunk=7)
                 .select("k", "b", "v", "s").collect())
    w = Window.partitionBy("k").orderBy("b")
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
         else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = sorted(tuple(r) for r in df.withColumn("s", F.sum("v").over(w)).collect())
    if peers:
        assert got == want
    else:
        assert [g[:3] for g in got] == [x[:3] for x in want]
        totals = {}
        for k, b, v, s in got:
            totals.setdefault(k, []).append(s)
        assert all(max(ss) == sum(v for kk, _, v in rows if kk == k) for k, ss in totals.items())


def test_prefixes_are_cut_from_items_written_once(spark, small, monkeypatch):
    """Several runs share a stream; only its items are written, not those of every run."""
    written, write = [], stream_jobs.materialize
    monkeypatch.setattr(stream_jobs, "materialize", lambda df, name: written.append(name) or write(df, name))
    items, _, prefix = stream_jobs._prefix(spark, small)
    assert written == ["items"] and prefix.count() > items.count()
