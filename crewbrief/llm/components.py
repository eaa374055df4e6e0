"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crewbrief.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node that has an edge: node, root (the smallest node reachable).

    ``edges`` has long columns a and b. Each pass hangs every node's neighbours
    below its smallest neighbour, first the larger ones and then the smaller ones,
    until only stars are left; passes grow with the logarithm of the longest path.
    A node with many edges is only ever reduced to a minimum, never collected.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = cut_lineage(links)
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("to"))
        hung = (both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("to").alias("low"))
                .unionByName(least.where("to < high").select("high", F.col("to").alias("low"))).distinct())
        least = hung.groupBy("high").agg(F.min("low").alias("to"))
        links = cut_lineage(hung.join(least, "high").select(F.greatest("low", "to").alias("high"), F.col("to").alias("low"))
                            .where("high > low").unionByName(least.select("high", F.col("to").alias("low"))).distinct())
        before, mark = mark, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
