"""Fair k-center building blocks: candidates, blocks, rounds, assignment, radius.

Points of a run are the usable points of its set. Runs, centers and everything
else about them stay DataFrames: tables of parameter size are broadcast after a
check of their size, so the large point table is not shuffled on the set name,
which has few distinct values; larger ones are joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairtally.functions.distance import euclidean, nearest_of, prefix_minimum
from fairtally.functions.hashing import h32
from fairtally.operators.common import parameter_table
from fairtally.operators.traversal import FAIR, FREE, farthest_first, reduced_traversal
from fairtally.session import materialize

RUN_KEY = ["run_id"]
BLOCK_KEY = ["run_id", "block"]


def block_of(seed: Column, point_id: Column, blocks: Column) -> Column:
    """Block of a point in a run: a hash of the run's seed and the point id."""
    key = F.concat(F.lit("block/"), point_id.cast("string"))
    return F.pmod(h32(seed, key), blocks.cast("bigint")).cast("int")


def run_points(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's points beside the parameters of the run."""
    parameters = runs.select("run_id", "dataset", "blocks", "k_a", "k_b", "seed",
                             F.col("first_point_id").alias("start_id"))
    return points.join(parameters, "dataset").select(
        "run_id", "blocks", "k_a", "k_b", "seed", "start_id", "point_id", "coords", "grp")


def with_blocks(pts: DataFrame) -> DataFrame:
    """Add each point's block for its run."""
    return pts.withColumn("block", block_of(F.col("seed"), F.col("point_id"), F.col("blocks")))


def forced_traversal(points: DataFrame, runs: DataFrame, mode: str = FAIR) -> DataFrame:
    """Centers of each run: a traversal of its whole point set from its forced first point."""
    return farthest_first(run_points(points, runs), RUN_KEY, mode)


def coreset(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Round one: the centers of a fair traversal inside every block with the full quotas."""
    blocked = with_blocks(run_points(points, runs)).withColumn("start_id", F.lit(None).cast("bigint"))
    return materialize(reduced_traversal(blocked, BLOCK_KEY), "block-centers")


def two_round(points: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two-round method: (round-one centers of all blocks, final centers of all runs)."""
    blocks = coreset(points, runs)
    parameters = runs.select("run_id", "k_a", "k_b", "seed", F.lit(None).cast("bigint").alias("start_id"))
    union = blocks.select("run_id", "point_id", "coords", "grp").join(parameters, "run_id")
    return blocks, materialize(reduced_traversal(union, RUN_KEY), "final-centers")


def center_arrays(centers: DataFrame) -> DataFrame:
    """One row per run with its centers as an array ordered by rank."""
    return parameter_table(centers.groupBy("run_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", "point_id", "grp", "coords"))).alias("centers")), "centers of runs")


def assign(points: DataFrame, runs: DataFrame, centers: DataFrame) -> DataFrame:
    """Nearest center of every point of every run (ties to the smaller rank).

    Returns run_id, point_id, grp, center_rank, center_id, distance.
    """
    near = nearest_of(F.col("coords"), F.col("centers"), "rank")
    return (
        run_points(points, runs).join(center_arrays(centers), "run_id")
        .withColumn("near", near)
        .select("run_id", "point_id", "grp",
                F.col("near.rank").alias("center_rank"),
                F.col("near.center.point_id").alias("center_id"),
                F.col("near.distance").alias("distance"))
    )


def radius(assigned: DataFrame) -> DataFrame:
    """Covering radius per run: run_id, radius."""
    return assigned.groupBy("run_id").agg(F.max("distance").alias("radius"))


def radius_profile(points: DataFrame, runs: DataFrame, centers: DataFrame) -> DataFrame:
    """Radius with the first c centers, for c = 1..k: run_id, centers, radius."""
    most = centers.agg(F.max("rank")).first()[0] or 0
    dists = F.transform(F.col("centers"), lambda c: euclidean(F.col("coords"), c["coords"]))
    reach = (run_points(points, runs).join(center_arrays(centers), "run_id")
             .select("run_id", prefix_minimum(dists).alias("reach")))
    # One column per center count, so that points are not multiplied before they are aggregated.
    radii = F.array(*[F.max(F.get("reach", F.lit(place))) for place in range(most)])
    return (reach.groupBy("run_id").agg(radii.cast("array<double>").alias("radii"))
            .select("run_id", F.posexplode("radii").alias("place", "radius")).where("radius is not null")
            .select("run_id", (F.col("place") + 1).alias("centers"), "radius"))


def label_group(grp: Column) -> Column:
    """'A', 'B' or 'other' for an exact label."""
    return F.when(grp == "A", F.lit("A")).when(grp == "B", F.lit("B")).otherwise(F.lit("other"))


def set_counts(points: DataFrame) -> DataFrame:
    """Per set: n_points, n_a, n_b, n_other (exact labels)."""
    return points.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("grp") == "A").alias("n_a"),
        F.count_if(F.col("grp") == "B").alias("n_b"),
        F.count_if(F.col("grp").isNull() | ~F.col("grp").isin("A", "B")).alias("n_other"),
    )


def top_worst(assigned: DataFrame, k: int = 10) -> DataFrame:
    """The k points farthest from their centers per run (ties: smaller point_id)."""
    w = Window.partitionBy("run_id").orderBy(F.desc("distance"), F.asc("point_id"))
    return (assigned.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


__all__ = [
    "FAIR",
    "FREE",
    "assign",
    "block_of",
    "coreset",
    "forced_traversal",
    "label_group",
    "radius",
    "radius_profile",
    "run_points",
    "set_counts",
    "top_worst",
    "two_round",
    "with_blocks",
]
