"""Connected components of a large graph as alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    ``links`` has two columns of one ordered type; nulls and self-links are ignored. Returns
    ``node, root`` with a row for each node that has a link. Every pass hangs the neighbours of
    a node on the smallest of them, first those above the node, then those below, which ends
    with one star per component after about log(n) passes. No pass adds links, and each is
    checkpointed, so a lost executor repeats one pass at most.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        upper = (both.join(lowest, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        lowest = upper.groupBy("node").agg(F.min("root").alias("low"))
        lower = upper.join(lowest, "node").where(F.col("root") != F.col("low")) \
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = lower.unionByName(lowest.withColumnRenamed("low", "root")).distinct().checkpoint()
        # The links as a set: equal sums over equal counts mean that a pass changed nothing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
