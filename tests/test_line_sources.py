"""Plain text line sources: point files and item streams."""

from pyspark.sql import functions as F

from fairtally.sources import items
from fairtally.sources.point_files import read_points_text
from fairtally.streaming.sources import distinct_summary_stream, read_item_stream


def test_point_text_files(spark, tmp_path):
    # Made-up point file with a header, a blank line and a bad number.
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("x,y,label\n1,2,A\n\n3.5,4,B\nn/a,1,A\n5,6,A\n")
    pts = read_points_text(spark, str(folder), "toy", str(tmp_path / "numbered"))
    got = sorted((r["coords"], r["grp"]) for r in pts.collect())
    assert got == [([1.0, 2.0], "A"), ([3.5, 4.0], "B"), ([5.0, 6.0], "A")]


def test_text_item_stream(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "b0.txt").write_text("1\n1\n2\n")
    (folder / "b1.txt").write_text("2\n3\n9\nx\n")
    items = read_item_stream(spark, "text", path=str(folder), maxFilesPerTrigger=1)
    counts, distinct = distinct_summary_stream(items)
    q1 = counts.writeStream.outputMode("complete").format("memory").queryName("tcounts") \
        .option("checkpointLocation", str(tmp_path / "c1")).trigger(availableNow=True).start()
    q2 = distinct.writeStream.outputMode("complete").format("memory").queryName("tdistinct") \
        .option("checkpointLocation", str(tmp_path / "c2")).trigger(availableNow=True).start()
    q1.awaitTermination()
    q2.awaitTermination()
    assert spark.sql("select items from tcounts").first()["items"] == 6
    row = spark.sql("select * from tdistinct").first()
    assert (row["distinct_items"], row["largest_item"]) == (4, 9)


def test_no_task_writes_much_more_than_a_file_of_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(items, "LINES_PER_FILE", 50)
    lines = spark.range(2000).selectExpr(
        "id % 2 as stream_id", "id div 2 as seq", "id div 10 as batch_id", "timestamp_seconds(id) as batch_time",
        "timestamp_seconds(id) as sent_at", "cast(id as string) as text")
    path = str(tmp_path / "items")
    items.write_items(lines.unionByName(lines), path)  # every line comes twice
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    written = [r["count"] for r in spark.read.parquet(path).groupBy(task).count().collect()]
    assert sum(written) == 2000 and max(written) <= 100
