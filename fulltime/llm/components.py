"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.session import stored


def _join_least(links: DataFrame) -> DataFrame:
    """Every node linked to its smaller neighbours: link those and the node to the least."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return joined.where("a != b").distinct()


def _join_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the least node of its neighbourhood."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), the root being the component's least node.

    Two steps alternate until every node has one link, to its root: link larger neighbours to
    the least neighbour, then smaller ones. The number of turns grows with the logarithm of a
    component's size, and each turn is stored, so no plan grows and a lost executor costs one
    turn at most. Driver memory holds two numbers a turn.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        turned = stored(_join_least(_join_larger(links)), "links")
        inner = turned.join(turned.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        repeated = turned.groupBy("a").count().where("count > 1")
        if inner.isEmpty() and repeated.isEmpty():
            break
        links = turned
    roots = turned.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return turned.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
