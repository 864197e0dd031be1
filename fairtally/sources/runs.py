"""Validation of job submissions (stream runs and clustering runs).

Runs are checked before any data is read for them: an invalid run gets a
reason naming the first failed check and takes no further part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stream runs: parameter rules and derived thresholds.


def validate_stream_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every stream run with ``valid``, ``reason`` and the derived thresholds.

    r = ceil(ln(1/(delta*phi))/epsilon) is the Sticky Sampling rate numerator;
    exact_threshold = floor(phi*n); sticky_threshold = (phi-epsilon)*n;
    cm_threshold = phi*n, all in double precision.
    """
    streams = lines.select("stream_id").distinct().withColumn("stream_known", F.lit(True))
    phi, eps, delta, n = F.col("phi"), F.col("epsilon"), F.col("delta"), F.col("n")
    d, w = F.col("d"), F.col("w")
    coef_ok = (F.col("cm_a").isNotNull() & F.col("cm_b").isNotNull()
               & (F.size("cm_a") == d) & (F.size("cm_b") == d))
    reason = (
        F.when(~((phi > 0) & (phi < 1)), F.lit("phi"))
        .when(~((eps > 0) & (eps < phi)), F.lit("epsilon"))
        .when(~((delta > 0) & (delta < 1)), F.lit("delta"))
        .when(n.isNull() | (n < 1), F.lit("n"))
        .when(~(d >= 1), F.lit("d"))
        .when(~(w >= 1), F.lit("w"))
        .when(~coef_ok, F.lit("coefficients"))
        .when(F.col("stream_known").isNull(), F.lit("stream"))
    )
    checked = (
        runs.join(streams, "stream_id", "left")
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )
    ok = F.col("valid")
    nd = n.cast("double")
    return checked.select(
        "run_id", "valid", "reason",
        F.when(ok, F.ceil(F.log(F.lit(1.0) / (delta * phi)) / eps).cast("bigint")).alias("r"),
        F.when(ok, F.floor(phi * nd).cast("bigint")).alias("exact_threshold"),
        F.when(ok, (phi - eps) * nd).alias("sticky_threshold"),
        F.when(ok, phi * nd).alias("cm_threshold"),
    )


def valid_stream_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """The valid runs with their parameters and derived values.

    Columns: run_id, stream_id, n, phi, epsilon, delta, d, w, cm_a, cm_b, seed,
    r, exact_threshold, sticky_threshold, cm_threshold, p (trial probability).
    """
    checked = validate_stream_runs(runs, lines).where("valid").drop("valid", "reason")
    return (
        runs.join(checked, "run_id")
        .select("run_id", "stream_id", "n", "phi", "epsilon", "delta", "d", "w",
                "cm_a", "cm_b", "seed", "r", "exact_threshold", "sticky_threshold",
                "cm_threshold")
        .withColumn("p", F.least(F.lit(1.0), F.col("r") / F.col("n")))
    )


# Clustering runs.


def validate_clustering_runs(runs: DataFrame, point_sets: DataFrame, file_sets: DataFrame,
                             valid_points: DataFrame, valid_file_points: DataFrame) -> DataFrame:
    """Every clustering run with ``valid``, ``reason`` and ``source``.

    ``point_sets`` and ``file_sets`` list the set names found in ``points`` and
    ``point_lines``; ``valid_points`` and ``valid_file_points`` hold
    (dataset, point_id) of usable points of each kind.
    """
    in_points = point_sets.select("dataset").distinct().withColumn("in_points", F.lit(True))
    in_files = file_sets.select("dataset").distinct().withColumn("in_files", F.lit(True))
    wanted = (runs.where(F.col("first_point_id").isNotNull())
              .select("dataset", F.col("first_point_id").alias("point_id")).distinct())
    found_points = (valid_points.select("dataset", "point_id")
                    .join(wanted, ["dataset", "point_id"], "left_semi")
                    .withColumn("found_points", F.lit(True)))
    found_files = (valid_file_points.select("dataset", "point_id")
                   .join(wanted, ["dataset", "point_id"], "left_semi")
                   .withColumn("found_files", F.lit(True)))
    df = (
        runs.join(in_points, "dataset", "left")
        .join(in_files, "dataset", "left")
        .withColumn("source", F.when(F.col("in_points"), F.lit("points"))
                    .when(F.col("in_files"), F.lit("point_lines")))
        .join(found_points.withColumnRenamed("point_id", "first_point_id"),
              ["dataset", "first_point_id"], "left")
        .join(found_files.withColumnRenamed("point_id", "first_point_id"),
              ["dataset", "first_point_id"], "left")
    )
    first_ok = (F.col("first_point_id").isNull()
                | ((F.col("source") == "points") & F.col("found_points").isNotNull())
                | ((F.col("source") == "point_lines") & F.col("found_files").isNotNull()))
    reason = (
        F.when((F.col("k_a") < 0) | (F.col("k_b") < 0) | (F.col("k_a") + F.col("k_b") < 1),
               F.lit("quota"))
        .when(~(F.col("blocks") >= 1), F.lit("blocks"))
        .when(F.col("source").isNull(), F.lit("dataset"))
        .when(~first_ok, F.lit("first_point"))
    )
    return df.select("run_id", reason.isNull().alias("valid"), reason.alias("reason"), "source",
                     "dataset", "k_a", "k_b", "blocks", "seed", "first_point_id")
