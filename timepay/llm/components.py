"""Connected components of a large graph, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.session import saved


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours on its smallest neighbour; links may come out repeated.

    ``larger`` moves only neighbours above the node itself, otherwise those below
    it and the node. Alternating the two keeps components and flattens them to stars.
    """
    sides = links if not larger else links.union(links.select("b", "a").toDF("a", "b"))
    lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    near = sides.join(lowest, "a")
    moved = near.where(F.col("b") > F.col("a")) if larger else near
    moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(lowest.select("a", "low"))
    return moved.where("a > b")


def _flat(links: DataFrame) -> bool:
    """Whether distinct links form stars: each node hangs on one other, on which only others hang."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    uneven = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
    return uneven.agg(F.count("*")).first()[0] == 0


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` are undirected and may repeat; links to itself and nulls link nothing.
    Each round is saved to the session's checkpoint folder, so plans stay short
    and a lost executor recomputes one round at most. No node's neighbours are
    ever gathered: a node is met only by its minimum.
    """
    stars = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where("a > b").distinct(), "links")
    while not _flat(stars):
        stars = saved(_stars(_stars(stars, larger=True), larger=False).distinct(), "links")
    roots = stars.select("b").distinct().select("b", F.col("b").alias("component"))
    return stars.toDF("node", "component").union(roots.toDF("node", "component"))
