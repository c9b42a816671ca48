"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornice.llm.common import staged


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included; written, so that the join with a hub's links can be split."""
    return staged(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_lowest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = _lowest_neighbour(links)
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` (longs); root is the smallest node reachable.

    Alternates large-star and small-star steps until the links are stars
    around their roots, which takes a logarithmic number of rounds.  Each round
    is written to the shared folder; only its two checksums reach the driver.
    """
    size = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    current = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = current.agg(*size).first()
    while before[0]:
        current = staged(_small_star(_large_star(current)), "links")
        after = current.agg(*size).first()
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
