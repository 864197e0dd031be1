"""Labelled points parsed from headerless CSV lines (``point_lines``).

Each line is ``x1,...,xD,label``. A set's dimension D is its most common
field count among non-blank lines, minus one (ties go to the smaller count).
A line is a point when it has exactly D+1 fields, every coordinate field
(spaces and tabs trimmed) is a decimal number, and every value is finite. The
label is the last field, verbatim. Lines that fail are quarantined with the
first failed check: 'blank', 'field_count', 'not_a_number', 'not_finite'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.functions.numbers import DECIMAL_NUMBER, trim_blanks
from fairtally.operators.common import collect_bounded, map_lookup

BLANK = r"\A\s*\z"


def _fields(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("blank", F.col("text").rlike(BLANK))
        .withColumn("fields", F.split(F.col("text"), ",", -1))
        .withColumn("n_fields", F.size("fields"))
    )


def file_dimensions(point_lines: DataFrame) -> dict[str, int]:
    """Dimension D of every file-based point set."""
    counts = (
        _fields(point_lines.select("dataset", "text"))
        .where(~F.col("blank"))
        .groupBy("dataset", "n_fields")
        .count()
    )
    best = counts.groupBy("dataset").agg(
        F.min(F.struct(F.negative("count").alias("neg"), F.col("n_fields"))).alias("best"))
    rows = collect_bounded(best.select("dataset", F.col("best.n_fields").alias("n")), "point sets")
    return {r["dataset"]: int(r["n"]) - 1 for r in rows}


def classify_lines(point_lines: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """All lines with ``reason`` (null for a point), ``coords`` and ``grp``."""
    if dims is None:
        dims = file_dimensions(point_lines)
    df = _fields(point_lines).withColumn("dimension", map_lookup(dims, F.col("dataset"), "int"))
    coord_text = F.transform(F.slice("fields", 1, F.greatest(F.col("dimension"), F.lit(1))),
                             lambda s: trim_blanks(s))
    df = df.withColumn("coord_text", coord_text)
    numbers = F.transform("coord_text", lambda s: s.try_cast("double"))
    all_numeric = F.forall("coord_text", lambda s: s.rlike(DECIMAL_NUMBER))
    all_finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x)
                          & (F.abs(x) != F.lit(float("inf"))))
    reason = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("dimension").isNull() | (F.col("n_fields") != F.col("dimension") + 1),
              F.lit("field_count"))
        .when(~all_numeric, F.lit("not_a_number"))
        .when(~all_finite, F.lit("not_finite"))
    )
    df = df.withColumn("reason", reason)
    return (
        df.withColumn("coords", F.when(F.col("reason").isNull(), numbers))
        .withColumn("grp", F.when(F.col("reason").isNull(), F.element_at("fields", -1)))
        .drop("fields", "coord_text")
    )


def read_point_lines(point_lines: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Points parsed from the lines: point_id (= line_id), dataset, coords, grp."""
    return (
        classify_lines(point_lines, dims)
        .where(F.col("reason").isNull())
        .select(F.col("line_id").alias("point_id"), "dataset", "coords", "grp")
    )


def point_line_rejects(point_lines: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Quarantine of lines that are not points, with position and reason."""
    return (
        classify_lines(point_lines, dims)
        .where(F.col("reason").isNotNull())
        .select("line_id", "dataset", "file", "line_no", "reason", "text")
    )


def write_points(points: DataFrame, path: str) -> None:
    """Store parsed points partitioned by set."""
    points.write.mode("errorifexists").partitionBy("dataset").parquet(path)


def read_points_text(spark, path: str, dataset: str, work_path: str) -> DataFrame:
    """Points from headerless ``x1,...,xD,label`` text files of any width.

    Lines get an id from ``monotonically_increasing_id``, which is stable
    only for a fixed file split, so the numbered lines are written to
    ``work_path`` at once and everything downstream reads that table. Returns
    the parsed points (point_id = line id) with the same rules as
    ``read_point_lines``; rejected lines can be had from ``classify_lines``.
    """
    raw = (spark.read.text(path)
           .select(F.monotonically_increasing_id().alias("line_id"),
                   F.lit(dataset).alias("dataset"),
                   F.input_file_name().alias("file"),
                   F.lit(None).cast("bigint").alias("line_no"),
                   F.col("value").alias("text")))
    raw.write.mode("errorifexists").parquet(work_path)
    numbered = spark.read.parquet(work_path)
    return read_point_lines(numbered)
