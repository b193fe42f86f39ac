"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.session import stored


def _to_least(links: DataFrame, nodes_above: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    With `nodes_above` only higher neighbours move, else only lower ones and the node itself. The
    least node is one row per node, so a node with very many links only widens one side of a join.
    """
    if nodes_above:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = both.join(least, "a")
    if nodes_above:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionAll(
            least.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link at most, and those with a link are no other's root."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): root is the least node it is linked to.

    Neighbours are moved to their least node until every link points from a node to its root; the
    number of steps grows with the logarithm of the graph's width. Each step is stored, so a lost
    executor does not start the search again. Links to itself and repeated links change nothing.
    """
    links = links.select("a", "b").where("a != b")
    while True:
        links = stored(_to_least(_to_least(links, True), False), "links")
        if _is_settled(links):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
