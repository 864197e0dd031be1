"""Strict parsing of stream lines, point rows and CSV point lines."""

from pyspark.sql import functions as F

from fairtally.functions import numbers
from fairtally.sources.items import item_rejects, parse_items
from fairtally.sources.point_files import classify_lines
from fairtally.sources.points import classify_points, set_dimensions
from fairtally.sources.tables import ITEM_LINES, POINT_LINES, POINTS


def _lines(spark, texts):
    # Made-up stream lines: one stream, two lines per micro-batch.
    rows = [(1, i, i // 2, None, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ITEM_LINES)


def test_integer_lines(spark):
    texts = ["+12", "0007", "-0", "9223372036854775807", "-9223372036854775808",
             "9223372036854775808", "-9223372036854775809", "１２３", "٣٤",
             "12\r", " 12", "", "12.0", "0x1f", "−1", "word", "1" + "0" * 40, "+", "-"]
    df = _lines(spark, texts)
    items = {r["seq"]: r["item"] for r in parse_items(df).collect()}
    reasons = {r["seq"]: r["reason"] for r in item_rejects(df).collect()}
    assert items == {0: 12, 1: 7, 2: 0, 3: 9223372036854775807, 4: -9223372036854775808,
                     7: 123, 8: 34}
    assert reasons[5] == reasons[6] == reasons[16] == "out_of_range"
    assert reasons[11] == "empty"
    for seq in (9, 10, 12, 13, 14, 15, 17, 18):
        assert reasons[seq] == "not_integer"


def test_redelivered_lines_count_once(spark):
    rows = [(1, 0, 0, None, None, "5"), (1, 0, 0, None, None, "5"), (1, 1, 0, None, None, "x"),
            (1, 1, 0, None, None, "x")]
    df = spark.createDataFrame(rows, ITEM_LINES)
    assert parse_items(df).count() == 1
    assert item_rejects(df).count() == 1


def test_point_dimension_and_reasons(spark):
    # Made-up points of two small sets, with deliberately broken rows.
    nan, inf = float("nan"), float("inf")
    rows = [(1, "s", [0.0, 1.0], "A"), (2, "s", [2.0, 3.0], "B"), (3, "s", [1.0], "A"),
            (4, "s", None, "A"), (5, "s", [1.0, None], "A"), (6, "s", [nan, 1.0], "B"),
            (7, "s", [inf, 1.0], "B"), (8, "t", [1.0], "A"), (9, "t", [1.0, 2.0], "A")]
    df = spark.createDataFrame(rows, POINTS)
    dims = set_dimensions(df)
    assert dims == {"s": 2, "t": 1}
    reasons = {r["point_id"]: r["reason"] for r in classify_points(df, dims).collect()}
    assert reasons == {1: None, 2: None, 3: "wrong_dimension", 4: "null_coords",
                       5: "null_element", 6: "not_finite", 7: "not_finite", 8: None,
                       9: "wrong_dimension"}


def test_csv_point_lines(spark):
    # Made-up CSV lines, including a header and deliberately malformed ones.
    texts = ["lat,lon,label", "1.5,2,A", " 3 ,\t4e1,B\r", "", "  ", "1,2", "1;2;A",
             "NaN,1,A", "1e400,1,A", "1,2,3,A", "-.5,+6.,a", "5,6,A extra tag"]
    rows = [(i + 1, "set", "f.csv", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, POINT_LINES)
    got = {r["line_no"]: (r["reason"], r["coords"], r["grp"]) for r in classify_lines(df).collect()}
    assert got[1][0] == "not_a_number"
    assert got[2] == (None, [1.5, 2.0], "A")
    assert got[3] == (None, [3.0, 40.0], "B\r")
    assert got[4][0] == got[5][0] == "blank"
    assert got[6][0] == got[7][0] == got[10][0] == "field_count"
    assert got[8][0] == "not_a_number"
    assert got[9][0] == "not_finite"
    assert got[11] == (None, [-0.5, 6.0], "a")
    assert got[12] == (None, [5.0, 6.0], "A extra tag")


def test_field_count_tie_goes_to_smaller(spark):
    rows = [(1, "u", "f", 1, "1,A"), (2, "u", "f", 2, "1,2,A")]
    df = spark.createDataFrame(rows, POINT_LINES)
    got = {r["line_id"]: r["reason"] for r in classify_lines(df).select("line_id", "reason").collect()}
    assert got == {1: None, 2: "field_count"}
    assert classify_lines(df).where(F.col("reason").isNull()).count() == 1


def test_ascii_lines_need_no_digit_table(spark, monkeypatch):
    """Only lines with other characters are translated; this made-up table turns 1 and a wide 1 into 9."""
    monkeypatch.setattr(numbers, "UNICODE_DIGITS", "1１")
    monkeypatch.setattr(numbers, "ASCII_VALUES", "99")
    lines = spark.createDataFrame([("1",), ("１",)], "text string")
    assert [r[0] for r in lines.select(numbers.integer_value(F.col("text"))).collect()] == [1, 9]
