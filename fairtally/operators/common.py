"""Small helpers shared by operators: bounded collection and lookups.

Only results whose size is bounded by job parameters (runs, centers, point-set
names) are ever brought to the driver, and each such collection is checked
against a limit before use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a driver-side parameter table may hold.
DRIVER_ROWS_LIMIT = 200_000


class TooLargeError(ValueError):
    """A table expected to be parameter-sized is larger than allowed."""


def collect_bounded(df: DataFrame, what: str, limit: int = DRIVER_ROWS_LIMIT) -> list:
    """Collect a parameter-sized table, refusing if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"{what} has more than {limit} rows; it is meant to be small")
    return rows


def map_lookup(pairs: dict, key: Column, value_type: str) -> Column:
    """Look ``key`` up in a small driver-side mapping, null when absent.

    Used for per-set constants (one entry per point set) so that the large
    table is never shuffled or joined on a key with few distinct values.
    """
    if not pairs:
        return F.lit(None).cast(value_type)
    args = []
    for k, v in pairs.items():
        args.extend([F.lit(k), F.lit(v).cast(value_type)])
    return F.try_element_at(F.create_map(*args), key)


def parameter_table(df: DataFrame, what: str, limit: int = DRIVER_ROWS_LIMIT) -> DataFrame:
    """A parameter table (runs, coefficients) prepared for the joins that use it.

    When it holds at most ``limit`` rows it is rebuilt from its collected rows
    and marked for broadcast, a mark that stays on every projection and filter
    of it, so each join ships this small side and never the large one. A
    larger table is written once to the work folder and joined by shuffle,
    where adaptive execution splits skewed keys.
    """
    from fairtally.session import materialize

    rows = df.limit(limit + 1).collect()
    if len(rows) <= limit:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return materialize(df, what.replace(" ", "-"))


# Most rows of a written intermediate table that a join sends to every task.
BROADCAST_ROWS = 1_000_000


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder, and marked for broadcast if it has few rows.

    For the selective side of a join with all items: these then stay where they are read.
    """
    from fairtally.session import materialize

    stored = materialize(df, name)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


# Batches per chunk of a running total (see running_total).
CHUNK_BATCHES = 65536


def running_total(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                  peers: bool = False, chunk: int = CHUNK_BATCHES) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within ``keys`` in ``order`` order.

    ``order`` is a non-negative integer column such as a batch id. Rows are
    cut into chunks of ``chunk`` consecutive order values; chunk totals give
    each chunk its starting offset through a window over the totals only, and
    the running sum inside a chunk is a window partitioned by (keys, chunk).
    No window partition ever holds more than one chunk, however many rows one
    key has. With ``peers`` the sum includes every row of equal order value
    (a RANGE frame), else rows count one by one in order (a ROWS frame, ties
    in any order).
    """
    from pyspark.sql import Window

    part = "_chunk"
    with_chunk = df.withColumn(part, F.floor(F.col(order) / F.lit(chunk)))
    totals = with_chunk.groupBy(*keys, part).agg(F.sum(value).alias("_chunk_total"))
    before = (Window.partitionBy(*keys).orderBy(part)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, part, F.coalesce(F.sum("_chunk_total").over(before),
                                                    F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, part).orderBy(order)
    inner = (inner.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
             else inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (with_chunk.join(offsets, keys + [part])
            .withColumn(out, (F.col("_offset") + F.sum(value).over(inner)).cast("bigint"))
            .drop(part, "_offset"))
