"""Connected components by a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.shared import written


def star(edges: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and its partners."""
    return edges.groupBy("node").agg(F.min("parent").alias("low")) \
        .withColumn("low", F.least("node", "low"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns node and component (its smallest node) for every node of ``links``.

    Every node keeps edges to smaller nodes, its parents. A round hangs the
    larger partners of each node under its smallest one, then all parents of a
    node under the smallest of them. Rounds go on until every node hangs under
    its root; their number grows with the logarithm of the longest path. A node
    with very many links is aggregated, never gathered. Each round is written to
    the shared folder, so a lost executor repeats one round at most.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    edges = written(edges.where("node <> parent").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent") % (1 << 31))).first()
        if state == before:
            return edges.select("node", F.col("parent").alias("component")).union(
                edges.select("parent", "parent").distinct())
        before = state
        both = edges.union(edges.select("parent", "node"))
        large = (both.join(star(both), "node").where("parent > node")
                 .select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct())
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = (large.join(lowest, "node").where("parent <> low")
                 .select(F.col("parent").alias("node"), F.col("low").alias("parent")))
        edges = written(small.union(lowest).distinct(), "links")
