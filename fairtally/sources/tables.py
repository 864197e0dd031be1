"""Explicit schemas and loaders for the input tables.

Every job reads its inputs with a fixed schema instead of inferring one, so a
malformed file fails loudly and streaming reads get the schema they require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM_LINES = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

STREAM_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("stream_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("epsilon", T.DoubleType()),
    T.StructField("delta", T.DoubleType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
    T.StructField("cm_a", T.ArrayType(T.LongType())),
    T.StructField("cm_b", T.ArrayType(T.LongType())),
    T.StructField("seed", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("coords", T.ArrayType(T.DoubleType())),
    T.StructField("grp", T.StringType()),
])

POINT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

CLUSTERING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("k_a", T.IntegerType()),
    T.StructField("k_b", T.IntegerType()),
    T.StructField("blocks", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("first_point_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
])

SCHEMAS = {
    "item_lines": ITEM_LINES,
    "stream_runs": STREAM_RUNS,
    "points": POINTS,
    "point_lines": POINT_LINES,
    "clustering_runs": CLUSTERING_RUNS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_path(base: str, name: str) -> str:
    """A path a file stream source accepts, whether the table is a file or a folder.

    A file stream source needs a folder or a glob, so a single-file table is
    addressed through a one-character class that matches only its own name.
    """
    path = table_path(base, name)
    return path[:-1] + "[" + path[-1] + "]"
