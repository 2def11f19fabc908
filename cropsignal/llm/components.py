"""Connected components of a link table, by alternating neighbour stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import land


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: node, root.

    ``links`` has columns a and b of one orderable type, in any direction, repeats
    allowed. Each round hangs every node's larger neighbours on the smallest node
    of its neighbourhood, then does the same for its smaller ones. This keeps the components,
    adds no links and ends in one star per component after about log(size)
    rounds, however long its chains are. Links stay distributed; a round's result is
    landed, so lineage does not grow.
    """
    a, b = F.col("a"), F.col("b")
    edges = land(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct(b.alias("a"), F.col("low").alias("b")),
                                           F.struct(a.alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where(a != b).distinct())
        edges = land(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(a.alias("node"), b.alias("root"))
        before = state
