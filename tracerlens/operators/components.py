"""Connected components of a table of links, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``links`` (columns ``a`` and ``b``); roots are each component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Chains halve each time,
    so the number of steps grows with the logarithm of the longest chain. Each step is
    stored, which cuts lineage; the smallest neighbours are stored too, so
    that adaptive execution can split the join of a node with very many links.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        seen = mark
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy("a").agg(F.min("b").alias("low"))
                     .select(F.col("a").alias("of"), F.least("a", "low").alias("low")), "lowest-neighbours")
        larger = stored(both.join(low, F.col("a") == F.col("of")).where("b > a")
                        .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = stored(larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low")), "lowest-neighbours")
        handed = larger.join(low, F.col("a") == F.col("of"))
        edges = stored(handed.where("b <> low").select("b", "low").union(low).toDF("a", "b").distinct(), "links")
