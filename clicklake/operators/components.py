"""Connected components of a graph given as pairs, in few rounds whatever its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``pairs`` (a, b) that isn't a root itself.

    Every round links each node's larger neighbours to its smallest one, then
    each node's smaller neighbours likewise. Components keep their nodes and
    shrink to stars around their smallest; paths shorten by a factor each
    round, so a chain of n nodes takes about log n rounds, and the loop ends
    when a round changes nothing. Rounds are checkpointed. Smallest neighbours
    come from partial aggregates, so a hub is no larger task than others.
    """
    links = pairs.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        nearest = nearest.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        large = both.where(F.col("b") > F.col("a")).join(nearest, F.col("a") == F.col("node"))
        large = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
        small = large.join(smallest, F.col("a") == F.col("node"))
        small = small.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        links = kept.unionByName(small).distinct().checkpoint()
