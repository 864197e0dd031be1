"""Clustering jobs over ``points``, ``point_lines`` and ``clustering_runs``.

Each public function takes a session and the folder holding the tables and
returns a DataFrame. Points are the usable points of their set
(``fairtally.sources.points``) or parsed CSV lines
(``fairtally.sources.point_files``); runs are validated first
(``fairtally.sources.runs``) and only valid runs are clustered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairtally.functions.distance import nearest_of
from fairtally.operators import kcenter as kc
from fairtally.operators.common import collect_bounded, parameter_table
from fairtally.session import materialize, scratch_path
from fairtally.sources.point_files import (
    classify_lines,
    file_dimensions,
    point_line_rejects as _line_rejects,
    read_point_lines as _read_lines,
    write_points,
)
from fairtally.sources.points import (
    classify_points,
    clean_points as _clean,
    has_bad_value,
    point_rejects as _rejects,
    set_dimensions,
)
from fairtally.sources.runs import validate_clustering_runs as _validate
from fairtally.sources.tables import load

# Number of centers per label used by the fixed-center reports.
FIXED_CENTERS_PER_LABEL = 5
# Length of the per-run list of worst-served points.
WORST_POINTS = 10


class _Inputs:
    """The tables of one job call, with each set's dimension computed once."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self.points = load(spark, base, "points")
        self.lines = load(spark, base, "point_lines")
        self._dims = None
        self._fdims = None

    @property
    def dims(self) -> dict:
        if self._dims is None:
            self._dims = set_dimensions(self.points)
        return self._dims

    @property
    def fdims(self) -> dict:
        if self._fdims is None:
            self._fdims = file_dimensions(self.lines)
        return self._fdims

    def clean(self) -> DataFrame:
        return _clean(self.points, self.dims)

    def file_points(self) -> DataFrame:
        return _read_lines(self.lines, self.fdims)

    def checked_runs(self) -> DataFrame:
        return _validate(load(self.spark, self.base, "clustering_runs"), self.points, self.lines,
                         self.clean(), self.file_points())

    def valid_runs(self, source: str, forced: bool | None = None) -> DataFrame:
        """Valid runs of one source; ``forced`` keeps runs with a first point."""
        df = self.checked_runs().where(F.col("valid") & (F.col("source") == source))
        if forced is True:
            df = df.where(F.col("first_point_id").isNotNull())
        return parameter_table(df, "clustering runs")


def _valid_runs(spark: SparkSession, base: str, source: str, forced: bool | None = None) -> DataFrame:
    return _Inputs(spark, base).valid_runs(source, forced)


# Point quality.


def clean_points(spark: SparkSession, base: str) -> DataFrame:
    """Points clustering can use: complete, finite, of their set's dimension."""
    inp = _Inputs(spark, base)
    return inp.clean()


def point_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Unusable points with the first failed check."""
    inp = _Inputs(spark, base)
    return _rejects(inp.points, inp.dims)


def group_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per set: usable points and how many carry each quota label."""
    inp = _Inputs(spark, base)
    return kc.set_counts(inp.clean())


def point_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Per (set, coords length): rows, rows with bad values, and the set's dimension."""
    inp = _Inputs(spark, base)
    classified = classify_points(inp.points, inp.dims)
    length = F.size("coords")
    return (
        classified.withColumn("length", F.when(F.col("coords").isNotNull(), length).cast("int"))
        .groupBy("dataset", "length")
        .agg(F.count(F.lit(1)).alias("points"),
             F.count_if(F.col("coords").isNotNull() & has_bad_value(F.col("coords")))
             .alias("with_bad_values"),
             F.max("dimension").alias("dimension"))
        .select("dataset", "length", "points", "with_bad_values",
                F.coalesce(F.col("length") == F.col("dimension"), F.lit(False)).alias("is_dimension"))
    )


def label_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per (set, raw label): rows, usable rows, and whether the label has a quota."""
    inp = _Inputs(spark, base)
    classified = classify_points(inp.points, inp.dims)
    return (
        classified.groupBy("dataset", "grp")
        .agg(F.count(F.lit(1)).alias("points"),
             F.count_if(F.col("reason").isNull()).alias("valid_points"))
        .withColumn("quota_label", F.coalesce(F.col("grp").isin("A", "B"), F.lit(False)))
    )


def duplicate_points(spark: SparkSession, base: str) -> DataFrame:
    """Locations shared by several usable points of a set (0.0 equals -0.0)."""
    inp = _Inputs(spark, base)
    pts = inp.clean().withColumn(
        "coords", F.transform("coords", lambda x: x + F.lit(0.0)))
    return (
        pts.groupBy("dataset", "coords")
        .agg(F.count(F.lit(1)).alias("points"),
             F.count_distinct("grp").alias("labels"),
             F.min("point_id").alias("first_point_id"))
        .where(F.col("points") >= 2)
    )


# Point files.


def read_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Points parsed from CSV lines, written partitioned by set."""
    inp = _Inputs(spark, base)
    path = scratch_path(spark, "file-points")
    write_points(inp.file_points(), path)
    schema = "point_id bigint, coords array<double>, grp string, dataset string"
    return spark.read.schema(schema).parquet(path).select("point_id", "dataset", "coords", "grp")


def point_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """CSV lines that are not points, with position and reason."""
    inp = _Inputs(spark, base)
    return _line_rejects(inp.lines, inp.fdims)


def point_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per uploaded file: lines, points, rejects by reason, header, label mix."""
    inp = _Inputs(spark, base)
    lines = classify_lines(inp.lines, inp.fdims)
    reason = F.col("reason")
    return lines.groupBy("file").agg(
        F.min("dataset").alias("dataset"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("valid"),
        F.count_if(reason == "blank").alias("blank"),
        F.count_if(reason == "field_count").alias("field_count"),
        F.count_if(reason == "not_a_number").alias("not_a_number"),
        F.count_if(reason == "not_finite").alias("not_finite"),
        F.coalesce(F.max((F.col("line_no") == 1) & (reason == "not_a_number")), F.lit(False))
        .alias("header"),
        F.count_if(reason.isNull() & (F.col("grp") == "A")).alias("valid_a"),
        F.count_if(reason.isNull() & (F.col("grp") == "B")).alias("valid_b"),
    )


def file_group_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per file-based set: dimension and the counts N, N_A, N_B, others."""
    inp = _Inputs(spark, base)
    counts = kc.set_counts(inp.file_points())
    dim_rows = [(k, v) for k, v in inp.fdims.items()]
    dim_df = spark.createDataFrame(dim_rows, "dataset string, dimension int")
    return counts.join(dim_df, "dataset").select(
        "dataset", "dimension", "n_points", "n_a", "n_b", "n_other")


# Runs.


def validate_clustering_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every clustering run checked: valid, reason, source."""
    inp = _Inputs(spark, base)
    return inp.checked_runs().select("run_id", "valid", "reason", "source")


def assign_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Block of every usable point for every valid run on the points table."""
    inp = _Inputs(spark, base)
    runs = inp.valid_runs("points")
    pts = kc.with_blocks(kc.run_points(inp.clean(), runs))
    return pts.select("run_id", "point_id", "block")


# Fixed centers: the five smallest ids of each quota label per set.


def _fixed_centers(points: DataFrame) -> DataFrame:
    w = Window.partitionBy("dataset", "grp").orderBy("point_id")
    chosen = (points.where(F.col("grp").isin("A", "B"))
              .withColumn("pos", F.row_number().over(w))
              .where(F.col("pos") <= FIXED_CENTERS_PER_LABEL))
    rows = collect_bounded(chosen.select("dataset", "point_id", "coords"), "fixed centers")
    spark = points.sparkSession
    by_set: dict[str, list] = {}
    for r in rows:
        by_set.setdefault(r["dataset"], []).append((r["point_id"], list(r["coords"])))
    schema = T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("centers", T.ArrayType(T.StructType([
            T.StructField("center_id", T.LongType()),
            T.StructField("coords", T.ArrayType(T.DoubleType()))]))),
    ])
    return spark.createDataFrame([(k, sorted(v)) for k, v in by_set.items()], schema)


def _nearest_fixed(spark: SparkSession, base: str) -> DataFrame:
    pts = _Inputs(spark, base).clean()
    centers = _fixed_centers(pts)
    near = nearest_of(F.col("coords"), F.col("centers"), "center_id")
    return (
        pts.join(F.broadcast(centers), "dataset")
        .withColumn("near", near)
        .select("point_id", "dataset", "grp",
                F.col("near.center_id").alias("center_id"),
                F.col("near.distance").alias("distance"),
                F.exists("centers", lambda c: c["center_id"] == F.col("point_id"))
                .alias("is_center"))
    )


def nearest_center(spark: SparkSession, base: str) -> DataFrame:
    """Nearest fixed center of every usable point and its distance."""
    return _nearest_fixed(spark, base).select("point_id", "dataset", "center_id", "distance")


def farthest_eligible(spark: SparkSession, base: str) -> DataFrame:
    """Per set, the unchosen quota-labelled point farthest from the fixed centers."""
    near = _nearest_fixed(spark, base)
    best = (near.where(F.col("grp").isin("A", "B") & ~F.col("is_center"))
            .groupBy("dataset")
            .agg(F.min(F.struct(F.negative("distance").alias("neg"), "point_id", "grp"))
                 .alias("b")))
    return best.select("dataset", "b.point_id", "b.grp", (-F.col("b.neg")).alias("distance"))


def k_center_radius(spark: SparkSession, base: str) -> DataFrame:
    """Per set, the radius of the fixed centers and the point attaining it."""
    near = _nearest_fixed(spark, base)
    return (
        near.groupBy("dataset")
        .agg(F.min(F.struct(F.negative("distance").alias("neg"), "point_id")).alias("b"),
             F.count_if("is_center").cast("int").alias("centers"))
        .select("dataset", (-F.col("b.neg")).alias("radius"),
                F.col("b.point_id").alias("farthest_point_id"), "centers")
    )


# Forced-start traversals.


def _forced(inp: "_Inputs", mode: str = kc.FAIR, source: str = "points"):
    runs = inp.valid_runs(source, forced=True)
    points = inp.clean() if source == "points" else inp.file_points()
    return points, runs, kc.forced_traversal(points, runs, mode)


def fair_fft(spark: SparkSession, base: str) -> DataFrame:
    """Fair farthest-first traversal of each run's whole set from its forced start."""
    inp = _Inputs(spark, base)
    _, _, centers = _forced(inp)
    return centers.select("run_id", "rank", "point_id", "grp", "gap")


def fair_fft_files(spark: SparkSession, base: str) -> DataFrame:
    """The same traversal for runs that name a file-based point set."""
    inp = _Inputs(spark, base)
    _, _, centers = _forced(inp, source="point_lines")
    return centers.select("run_id", "rank", "point_id", "grp", "gap")


def k_center_unconstrained(spark: SparkSession, base: str) -> DataFrame:
    """Plain farthest-first traversal with k = k_a + k_b, and its radius."""
    inp = _Inputs(spark, base)
    points, runs, centers = _forced(inp, kc.FREE)
    rad = kc.radius(kc.assign(points, runs, centers))
    return (centers.join(rad, "run_id", "left")
            .select("run_id", "rank", "point_id", "gap", "radius"))


def assign_points_to_centers(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every usable point under each run's forced-start fair centers."""
    inp = _Inputs(spark, base)
    points, runs, centers = _forced(inp)
    assigned = kc.assign(points, runs, centers).select(
        "run_id", "point_id", "center_rank", "center_id", "distance")
    path = scratch_path(spark, "assignments")
    assigned.write.mode("errorifexists").partitionBy("run_id").parquet(path)
    schema = "point_id bigint, center_rank int, center_id bigint, distance double, run_id bigint"
    return spark.read.schema(schema).parquet(path).select(
        "run_id", "point_id", "center_rank", "center_id", "distance")


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Size, label mix and reach of every cluster of the forced-start fair centers."""
    inp = _Inputs(spark, base)
    points, runs, centers = _forced(inp)
    assigned = kc.assign(points, runs, centers)
    stats = (assigned.groupBy("run_id", F.col("center_rank").alias("rank"))
             .agg(F.count(F.lit(1)).alias("members"),
                  F.count_if(F.col("grp") == "A").alias("members_a"),
                  F.count_if(F.col("grp") == "B").alias("members_b"),
                  F.max("distance").alias("reach")))
    return (
        centers.select("run_id", "rank", "point_id")
        .join(stats, ["run_id", "rank"], "left")
        .select("run_id", "rank", "point_id",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ["members", "members_a", "members_b"]], "reach")
    )


def group_radius(spark: SparkSession, base: str) -> DataFrame:
    """How far the worst-served A, B and other points are from their centers."""
    inp = _Inputs(spark, base)
    points, runs, centers = _forced(inp)
    assigned = kc.assign(points, runs, centers)
    return (assigned.groupBy("run_id", kc.label_group(F.col("grp")).alias("grp"))
            .agg(F.count(F.lit(1)).alias("points"), F.max("distance").alias("radius"),
                 F.avg("distance").alias("mean_distance")))


def radius_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """Covering radius after each added center of the forced-start fair traversal."""
    inp = _Inputs(spark, base)
    points, runs, centers = _forced(inp)
    profile = kc.radius_profile(points, runs, centers)
    so_far = Window.partitionBy("run_id").orderBy("rank")
    mix = centers.select("run_id", F.col("rank").alias("centers"), *[
        F.count_if(F.col("grp") == label).over(so_far).cast("int").alias(name)
        for label, name in (("A", "centers_a"), ("B", "centers_b"))])
    return mix.join(profile, ["run_id", "centers"]).select(
        "run_id", "centers", "centers_a", "centers_b", "radius")


def outlier_points(spark: SparkSession, base: str) -> DataFrame:
    """The ten usable points worst served by each run's forced-start fair centers."""
    inp = _Inputs(spark, base)
    points, runs, centers = _forced(inp)
    worst = kc.top_worst(kc.assign(points, runs, centers), WORST_POINTS)
    return worst.select("run_id", "rank", "point_id", "grp", "distance", "center_id")


def _center_counts(centers: DataFrame, name: str) -> DataFrame:
    return centers.groupBy("run_id").agg(F.count("*").cast("int").alias(name))


def _both(first, second):
    """Run two independent traversals as concurrent Spark jobs; returns both results."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=2) as pool:
        a, b = pool.submit(first), pool.submit(second)
        return a.result(), b.result()


def fairness_cost(spark: SparkSession, base: str) -> DataFrame:
    """Radius of the fair traversal against the unconstrained one of the same size."""
    inp = _Inputs(spark, base)
    runs = inp.valid_runs("points", forced=True)
    points = inp.clean()
    fair, free = _both(lambda: kc.forced_traversal(points, runs, kc.FAIR),
                       lambda: kc.forced_traversal(points, runs, kc.FREE))
    fair_rad = kc.radius(kc.assign(points, runs, fair)).withColumnRenamed("radius", "fair_radius")
    free_rad = kc.radius(kc.assign(points, runs, free)).withColumnRenamed("radius", "free_radius")
    return (
        runs.select("run_id").join(_center_counts(fair, "fair_centers"), "run_id")
        .join(_center_counts(free, "free_centers"), "run_id")
        .join(fair_rad, "run_id", "left").join(free_rad, "run_id", "left")
        .select("run_id", "fair_centers", "fair_radius", "free_centers", "free_radius",
                F.when(F.col("free_radius") != 0, F.col("fair_radius") / F.col("free_radius"))
                .alias("ratio"))
    )


# Two-round fair k-center.


def fair_coreset(spark: SparkSession, base: str) -> DataFrame:
    """Round one: per-block fair traversal with the full quotas."""
    inp = _Inputs(spark, base)
    runs = inp.valid_runs("points")
    return kc.coreset(inp.clean(), runs).select("run_id", "block", "rank", "point_id", "grp")


def fair_k_center(spark: SparkSession, base: str) -> DataFrame:
    """Final centers of the two-round fair k-center method."""
    inp = _Inputs(spark, base)
    runs = inp.valid_runs("points")
    _, final = kc.two_round(inp.clean(), runs)
    return final.select("run_id", "rank", "point_id", "grp")


def _report(points: DataFrame, runs: DataFrame) -> DataFrame:
    """The report table of the two-round method, written and read back."""
    _, centers = kc.two_round(points, runs)
    rad = kc.radius(kc.assign(points, runs, centers))
    report = (
        runs.select("run_id", "dataset").join(kc.set_counts(points), "dataset", "left")
        .join(centers.select("run_id", "rank", "point_id", "coords", "grp"), "run_id", "left")
        .join(rad, "run_id", "left")
        .select("run_id",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_points", "n_a", "n_b"]],
                "rank", "point_id", "coords", "grp",
                F.when(F.col("rank").isNotNull(), F.col("radius")).alias("radius"))
    )
    return materialize(report, "k-center-report")


def fair_k_center_report(spark: SparkSession, base: str) -> DataFrame:
    """Two-round fair k-center for every valid run on the points table."""
    inp = _Inputs(spark, base)
    runs = inp.valid_runs("points")
    return _report(inp.clean(), runs)


def fair_k_center_files(spark: SparkSession, base: str) -> DataFrame:
    """Two-round fair k-center for every valid run on a file-based point set."""
    inp = _Inputs(spark, base)
    runs = inp.valid_runs("point_lines")
    return _report(inp.file_points(), runs)


def fair_k_center_quality(spark: SparkSession, base: str) -> DataFrame:
    """Two-round radius against the forced-start single-round radius, per run.

    One row per valid run on the points table; the single-round columns are
    null for runs without a forced first point.
    """
    inp = _Inputs(spark, base)
    points = inp.clean()
    runs = inp.valid_runs("points")
    forced_runs = runs.where("first_point_id is not null")
    (_, final), single = _both(lambda: kc.two_round(points, runs),
                               lambda: kc.forced_traversal(points, forced_runs, kc.FAIR))
    two = kc.radius(kc.assign(points, runs, final)).withColumnRenamed("radius", "two_round_radius")
    one = kc.radius(kc.assign(points, forced_runs, single)).withColumnRenamed(
        "radius", "single_round_radius")
    return (
        runs.select("run_id").join(_center_counts(final, "two_round_centers"), "run_id", "left")
        .join(two, "run_id", "left")
        .join(_center_counts(single, "single_round_centers"), "run_id", "left")
        .join(one, "run_id", "left")
        .select("run_id", "two_round_centers", "two_round_radius", "single_round_centers",
                "single_round_radius",
                F.when(F.col("single_round_radius") > 0,
                       F.col("two_round_radius") / F.col("single_round_radius"))
                .alias("radius_ratio"))
    )


def coreset_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per valid run and block: points, quota-label mix and round-one centers.

    Round two works on the union of the blocks' centers, at most
    blocks x (k_a + k_b) points, while a block holds about N / blocks points;
    this table shows both sides of that trade-off for choosing ``blocks``.
    """
    inp = _Inputs(spark, base)
    runs = inp.valid_runs("points")
    blocked = kc.with_blocks(kc.run_points(inp.clean(), runs))
    points_a, points_b = (F.count_if(F.col("grp") == label) for label in ("A", "B"))
    return blocked.groupBy("run_id", "block").agg(
        F.count("*").alias("points"), points_a.alias("points_a"), points_b.alias("points_b"),
        (F.least(F.first("k_a"), points_a) + F.least(F.first("k_b"), points_b)).alias("centers"))
