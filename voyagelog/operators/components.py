"""Connected components of a link table, by repeated contraction.

Each round every node adopts the neighbour (or itself) whose hash is smallest,
and links between nodes that adopted the same one disappear. A node survives a
round only if somebody adopted it, which on average removes a fixed share of
the nodes whatever the shape of the graph: the number of rounds grows with the
logarithm of the longest chain, and later rounds work on ever smaller tables.
There is no limit on rounds; the loop ends when no link is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelog.session import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component``: the smallest node reachable from each node over the links.

    Links have no direction; a link with a null end is ignored, a link from a
    node to itself makes the node appear. Repeated links count once.
    """
    a, b = F.col(left), F.col(right)
    nodes = (links.where(a.isNotNull() & b.isNotNull())
             .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    edges = materialize(nodes, "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = F.xxhash64(F.lit(len(steps)), "other")
        near = (edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
                .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
                .groupBy("node").agg(F.min_by("other", rank).alias("other"), F.min(rank).alias("other_rank")))
        own_rank = F.xxhash64(F.lit(len(steps)), "node")
        step = materialize(
            near.select("node", F.when(own_rank <= F.col("other_rank"), F.col("node"))
                        .otherwise(F.col("other")).alias("adopted")), "adopted")
        steps.append(step)
        to_a = step.select(F.col("node").alias("a"), F.col("adopted").alias("x"))
        to_b = step.select(F.col("node").alias("b"), F.col("adopted").alias("y"))
        edges = materialize(
            edges.join(to_a, "a").join(to_b, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("adopted"), F.col("adopted").alias("final"))
        found = (step.join(later, "adopted", "left")
                 .select("node", F.coalesce("final", "adopted").alias("adopted")))
    found = materialize(found, "components")
    smallest = found.groupBy("adopted").agg(F.min("node").alias("component"))
    return found.join(smallest, "adopted").select("node", "component")
