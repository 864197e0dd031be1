"""Typed stream items from raw ``item_lines``.

Delivery is at least once: a whole micro-batch may be stored twice, and the
copies are identical in every column. Each (stream_id, seq) therefore counts
once; de-duplication is a keyed aggregate on (stream_id, seq), which spreads
evenly because a key has at most a handful of copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.functions.numbers import integer_reason, integer_value

LINE_KEY = ["stream_id", "seq"]


def unique_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (stream_id, seq), keeping only ``columns`` (plus the key)."""
    cols = list(LINE_KEY) + [c for c in (columns or []) if c not in LINE_KEY]
    return lines.select(*cols).dropDuplicates(LINE_KEY)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Unique lines with ``reason`` (null when valid) and the parsed ``item``."""
    uniq = unique_lines(lines, ["batch_id", "batch_time", "text"])
    return (
        uniq.withColumn("reason", integer_reason(F.col("text")))
        .withColumn("item", F.when(F.col("reason").isNull(), integer_value(F.col("text"))))
    )


def parse_items(lines: DataFrame) -> DataFrame:
    """Valid items: stream_id, seq, batch_id, batch_time, item (one per seq).

    Copies of a line are equal, so lines are parsed where they are read, and the
    shuffle that drops copies moves 64-bit items instead of texts.
    """
    return _parsed(lines).dropDuplicates(LINE_KEY)


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.where(integer_reason(F.col("text")).isNull()).select(
        "stream_id", "seq", "batch_id", "batch_time", integer_value(F.col("text")).alias("item"))


def item_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: one row per (stream_id, seq) whose text is not a valid item."""
    return (
        classified_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("stream_id", "seq", "batch_id", "reason", "text")
    )


# Stored lines that one task sorts out and writes, on average.
LINES_PER_FILE = 1_000_000


def write_items(lines: DataFrame, path: str) -> None:
    """Parse raw lines and store the valid items partitioned by stream.

    Lines are dealt out once, by ranges of (stream, seq) that hold about
    ``LINES_PER_FILE`` of them. Copies of a line meet in one range, so the same
    shuffle removes redelivered copies and lays out the files. There are as many
    ranges as the lines need: what a task holds does not grow with the table, nor
    with the number of streams.
    """
    ranges = max(1, math.ceil(lines.count() / LINES_PER_FILE))
    laid = _parsed(lines).repartitionByRange(ranges, *LINE_KEY).dropDuplicates(LINE_KEY)
    laid.write.mode("errorifexists").partitionBy("stream_id").parquet(path)
