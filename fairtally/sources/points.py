"""Usable points from the typed ``points`` table.

A set's dimension is the most common length of its non-null coordinate
arrays (ties go to the smaller length). A point is usable when its array has
that length and every element is a finite, non-null double. Labels are kept
verbatim; only the exact labels 'A' and 'B' carry quotas downstream.

The per-set dimension is a one-row-per-set table, small by nature, so it is
brought to the driver (with a size check) and applied as a literal map. The
large table is never shuffled on the set name, which has few distinct values
and would put a whole set into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairtally.operators.common import collect_bounded, map_lookup


def set_dimensions(points: DataFrame) -> dict[str, int]:
    """Dimension of every point set: its most common coords length."""
    counts = (
        points.where(F.col("coords").isNotNull())
        .groupBy("dataset", F.size("coords").alias("length"))
        .count()
    )
    best = counts.groupBy("dataset").agg(
        F.min(F.struct(F.negative("count").alias("neg"), F.col("length"))).alias("best"))
    rows = collect_bounded(best.select("dataset", F.col("best.length").alias("length")),
                           "point sets")
    return {r["dataset"]: int(r["length"]) for r in rows}


def has_bad_value(coords: Column) -> Column:
    """Some element is null, NaN or infinite."""
    return F.exists(coords, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def point_reason(coords: Column, dimension: Column) -> Column:
    """First reason a point is unusable, or null for a usable point."""
    return (
        F.when(coords.isNull(), F.lit("null_coords"))
        .when(dimension.isNull() | (F.size(coords) != dimension), F.lit("wrong_dimension"))
        .when(F.exists(coords, lambda x: x.isNull()), F.lit("null_element"))
        .when(has_bad_value(coords), F.lit("not_finite"))
    )


def classify_points(points: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """All points with ``dimension`` of their set and ``reason`` (null when usable)."""
    if dims is None:
        dims = set_dimensions(points)
    dimension = map_lookup(dims, F.col("dataset"), "int")
    return (
        points.withColumn("dimension", dimension)
        .withColumn("reason", point_reason(F.col("coords"), F.col("dimension")))
    )


def clean_points(points: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Usable points with their columns unchanged."""
    return (
        classify_points(points, dims)
        .where(F.col("reason").isNull())
        .select("point_id", "dataset", "coords", "grp")
    )


def point_rejects(points: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Quarantine: one row per unusable point with the first failed check."""
    return (
        classify_points(points, dims)
        .where(F.col("reason").isNotNull())
        .select("point_id", "dataset", "reason",
                F.size("coords").alias("length").cast("int"))
        .withColumn("length", F.when(F.col("reason") == "null_coords", F.lit(None).cast("int"))
                    .otherwise(F.col("length")))
    )
