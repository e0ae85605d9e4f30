"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderlake.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``u``, ``v``): each node ``u`` of ``links`` (``u``, ``v``) and the smallest node ``v`` it reaches.

    The smallest nodes themselves and isolated nodes have no row.  Alternating
    star contractions move every link to a smaller neighbour until each
    component is a star around its smallest node; the number of steps grows
    with the logarithm of a component's size.  Links never leave the executors.
    """
    links = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    while not is_stars(links):
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("l"))
        links = stored(smaller.select("l.u", F.col("l.m").alias("v")).where("u <> v").distinct(), "links")
    return links


def is_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, which has none itself."""
    ends = links.select("u", F.lit(1).alias("down"), F.lit(0).alias("up")).union(links.select("v", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("u").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down > 1 or down = 1 and up = 1").isEmpty()
