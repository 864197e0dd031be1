"""Item streams from any Structured Streaming line source.

``item_lines`` carries stream, position and micro-batch columns; a plain
line source (text files, or a TCP socket for live tests) carries only the
text. Such a stream is read here into typed items with the same strict
parsing, and each Spark micro-batch is its batch: the stopping rule then
works on whole micro-batches, and the order inside one is not defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairtally.functions.numbers import integer_reason, integer_value


def read_item_stream(spark: SparkSession, source_format: str = "text", **options) -> DataFrame:
    """Streaming typed items from one-integer-per-line text.

    ``source_format`` is any line source Spark knows (``text`` with a
    ``path`` option, ``socket`` with ``host`` and ``port``). Returns columns
    ``text``, ``reason`` (null for a valid line) and ``item``.
    """
    reader = spark.readStream.format(source_format)
    for key, value in options.items():
        reader = reader.option(key, value)
    lines = reader.load()
    text = F.col("value").cast("string")
    return lines.select(text.alias("text"),
                        integer_reason(text).alias("reason"),
                        F.when(integer_reason(text).isNull(), integer_value(text)).alias("item"))


def distinct_summary_stream(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Running item count, and distinct count with largest item, of a typed item stream.

    Distinct items are kept with streaming de-duplication, then a
    complete-mode aggregate reports the running totals.
    """
    valid = items.where(F.col("reason").isNull()).select("item")
    counts = valid.groupBy().agg(F.count(F.lit(1)).alias("items"))
    distinct = valid.dropDuplicates(["item"]).groupBy().agg(
        F.count(F.lit(1)).alias("distinct_items"), F.max("item").alias("largest_item"))
    return counts, distinct
