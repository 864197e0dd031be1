"""Euclidean distances between coordinate arrays, as Spark expressions.

Squares are summed left to right, one dimension at a time, then the square
root is taken; that keeps the value bit-for-bit equal to a plain loop in
Python or SQL, which matters because one flipped arg-max changes every later
traversal step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_euclidean(a: Column, b: Column) -> Column:
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def euclidean(a: Column, b: Column) -> Column:
    """Distance between two arrays of doubles of equal length."""
    return F.sqrt(squared_euclidean(a, b))


def nearest_of(coords: Column, centers: Column, order_field: str) -> Column:
    """The nearest element of an array of center structs.

    ``centers`` is an array of structs with a ``coords`` field and the field
    named ``order_field`` that breaks ties (smaller wins). The result is a
    struct ``(distance, <order_field>, center)`` taken as the minimum, so the
    smallest distance wins and equal distances go to the smaller tie field.
    """
    scored = F.transform(
        centers,
        lambda c: F.struct(
            euclidean(coords, c["coords"]).alias("distance"),
            c[order_field].alias(order_field),
            c.alias("center"),
        ),
    )
    return F.array_min(scored)


def prefix_minimum(values: Column) -> Column:
    """Running minimum of an array of doubles: element i is min(values[0..i])."""
    return F.transform(
        values,
        lambda v, i: F.array_min(F.slice(values, 1, i + 1)),
    )
