"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.texts import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node but the smallest ones themselves.

    ``links`` has two columns of node numbers, in any order and with repeats. In
    each round every node links its larger neighbours, and then its smaller
    ones, to the smallest node that it knows, until nothing changes; rounds grow
    with the logarithm of a component's size. A node of very many links is
    reduced by partial minima, which are stored before they are joined: Spark then
    broadcasts them if they are small, and otherwise can split that node's links.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = written(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = written(both.groupBy("node").agg(F.min("other").alias("known")), "smallest")
        large = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.least("node", "known").alias("low")).distinct()
        large = written(large, "larger-links")
        lowest = written(large.groupBy("high").agg(F.min("low").alias("known")), "lowest")
        small = large.join(lowest, "high").select(F.explode(F.array(F.struct("high", F.col("known").alias("low")), F.struct(F.col("low").alias("high"), F.col("known").alias("low")))).alias("e"))
        edges = written(small.select("e.*").where("high != low").distinct(), "links")
