"""Connected components of a link table, as rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.session import materialize


def _with_smallest(links: DataFrame) -> DataFrame:
    """Every (u, v) beside the smallest of u and its neighbours."""
    smallest = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return links.join(smallest, "u")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_smallest(both).where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _with_smallest(links)
    return (near.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(near.select("u", F.col("m").alias("v")))
            .where("u != v").distinct())


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none of its own."""
    ends = (links.select("u", F.lit(1).alias("own"))
            .unionByName(links.select(F.col("v").alias("u"), F.lit(0).alias("own")).distinct()))
    return not ends.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").limit(1).count()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach.

    Alternates two star contractions until every node links straight to the
    smallest node of its component, which takes a number of rounds that grows
    with the logarithm of the longest path. Every round is written to the
    checkpoint folder. Links may repeat, run either way, or join a node with
    itself; nodes without a link to another node have no row.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    now = materialize(links.where(F.col(left) != F.col(right))
                      .select(high.alias("u"), low.alias("v")).distinct(), "links")
    while not _is_settled(now):
        now = materialize(_small_star(_large_star(now)), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
