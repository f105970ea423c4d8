"""Connected components of a graph given as edges, without any hot task.

Alternates two star operations: every node hands its larger neighbours, then
its smaller ones, to the smallest node it knows.  The edges shrink to one
star per component in a logarithmic number of steps.  Minima are combined
before the shuffle, and a join on a busy node has one row per node on its
other side, so adaptive execution can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with an edge.

    Edges may repeat, run either way or join a node to itself; those with a
    null end are ignored.  An empty input gives an empty result.
    """
    small = F.least(a, b).alias("low")
    stars = edges.filter(F.col(a) != F.col(b)).select(small, F.greatest(a, b).alias("high"))
    stars = cut_lineage(stars.distinct())
    before = None
    while True:
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
        both = stars.union(stars.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        large = both.join(least, "node").filter("other > node").select(
            F.col("m").alias("low"), F.col("other").alias("high")).filter("low < high").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        joined = large.join(least, "high")
        stars = cut_lineage(
            joined.select(F.col("m").alias("low"), F.col("low").alias("high"))
            .union(joined.select(F.col("m").alias("low"), "high"))
            .filter("low < high").distinct())
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct())
