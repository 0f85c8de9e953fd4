"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.plans.warehouse import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of ``links`` (``src``, ``dst``).

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its least neighbour, then its smaller ones. Each step is a
    minimum per node (combined before the shuffle) and a join, the number of
    links never grows, and the rounds grow with the logarithm of the longest
    path. Links are stored after each round, so a lost executor costs one round.
    """
    edges = stored(links.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("_m", "src").alias("_m"))
        larger = both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        large = larger.distinct()
        floor = large.groupBy("src").agg(F.min("dst").alias("_m"))
        hung = large.join(floor, "src")
        small = hung.where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        edges = stored(small.unionByName(floor.select("src", F.col("_m").alias("dst"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return roots.unionByName(edges.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct())
