"""Result tables kept current while ``item_lines`` arrives as a stream.

A table holds one row per key. Every micro-batch adds up its own lines and adds the
result to the table as a layer (see ``layers``), so it writes what it met, not the table.

Redelivered lines are told by their position. Positions seen are kept as ranges, so
this state grows with the gaps between them, and by one row for every ``SEQ_CHUNK``
positions, not with the lines.

Both are part of one version of the state (see ``store``): a replayed micro-batch
starts from the version before it, and a restarted job from the last committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairtally.session import scratch_path
from fairtally.streaming.engine import SEQ_CHUNK, line_positions
from fairtally.streaming.layers import LAYERS, KeyedTable, add_layer, folders
from fairtally.streaming.store import VersionedTables

SEEN = T.StructType([T.StructField("stream_id", T.LongType()), T.StructField("chunk", T.LongType()),
                     T.StructField("low", T.LongType()), T.StructField("high", T.LongType())])


def unseen(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """Lines at new positions, each once."""
    chunk = F.floor(F.col("seq") / F.lit(SEQ_CHUNK))
    inside = (F.col("seq") >= F.col("low")) & (F.col("seq") <= F.col("high"))
    placed = lines.dropDuplicates(["stream_id", "seq"]).withColumn("chunk", chunk).alias("line")
    held = seen.alias("seen")
    same = (F.col("line.stream_id") == F.col("seen.stream_id")) & (F.col("line.chunk") == F.col("seen.chunk"))
    return placed.join(held, same & inside, "left_anti")


def with_positions(seen: DataFrame, lines: DataFrame) -> DataFrame:
    """The ranges of ``seen`` together with the positions of ``lines``, as few ranges as possible."""
    ranges = seen.unionByName(lines.select("stream_id", "chunk", F.col("seq").alias("low"), F.col("seq").alias("high")))
    in_order = Window.partitionBy("stream_id", "chunk").orderBy("low")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("starts", F.coalesce(F.col("low") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("stream_id", "chunk", "number").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .select("stream_id", "chunk", "low", "high"))


def _layers(store: VersionedTables, last: tuple[int, str] | None) -> list[tuple]:
    return [tuple(row) for row in store.read(last and last[1], "layers", LAYERS).collect()]


def read_current(spark: SparkSession, root: str, table: KeyedTable) -> DataFrame:
    """The table as of the last committed micro-batch of the job under ``root``."""
    store = VersionedTables(spark, f"{root}/state")
    return table.read(spark, folders(_layers(store, store.latest()), "table"))


def keep_current(spark: SparkSession, source: str, table: KeyedTable, root: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Run (or resume) the job that keeps ``table`` current, until its input is used up."""
    root = root or scratch_path(spark, "keyed-stream")
    store = VersionedTables(spark, f"{root}/state")

    def on_batch(lines: DataFrame, epoch: int) -> None:
        last = store.latest(below=epoch)
        seen = store.read(last and last[1], "seen", SEEN)
        new = unseen(lines, seen).persist()
        layers = add_layer(_layers(store, last), "table", table, table.of_lines(new.where("item is not null")))
        store.write(epoch, {"seen": with_positions(seen, new), "layers": spark.createDataFrame(layers, LAYERS)})
        new.unpersist()

    query = (line_positions(spark, source, max_files).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, root, table)
