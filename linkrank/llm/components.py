"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node that is not itself the smallest of its component.

    ``links`` has two long columns, a and b, without nulls. Direction, repeats and self-links
    don't matter; component is the smallest id reachable. An empty graph gives no row.

    Each round makes every node point its neighbours at the smallest id around it, first the
    larger neighbours, then the smaller ones, until all links form stars; the number of rounds
    grows with the logarithm of the graph's size. Whether they do shows in the smallest
    neighbours: no node may have a smaller one and others besides.
    A node with very many links is summed up before the shuffle and then joined back, which
    Spark can split; its links are never gathered.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        if not around.agg(F.max(F.expr("low < a and n > 1"))).first()[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        low = around.select("a", F.least("a", "low").alias("low"))
        down = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        rest = down.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(rest.unionByName(least.withColumnRenamed("low", "b")).distinct())
