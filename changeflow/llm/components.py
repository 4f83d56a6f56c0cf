"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import staged


def _linked_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the least node around it.

    ``larger_only`` moves the neighbours above the node (a large star);
    otherwise the node and the neighbours below it move (a small star).
    """
    if larger_only:
        sides = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = sides.groupBy("high").agg(F.min("low").alias("least"))
        moved = (sides.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")))
    else:
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        moved = links.join(least, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def least_members(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node that has an edge, the component named by its least node.

    ``edges`` has two columns of ids; their direction and repeats do not matter.
    Large and small stars alternate until nothing moves, which takes about as
    many turns as the logarithm of the longest path.  A hub's edges are summed
    before they are shuffled, and adaptive execution splits its join.
    """
    a, b = edges.columns
    links = staged(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "links")
    before = None
    while True:
        total = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if total == before:
            break
        before = total
        links = staged(_linked_to_least(_linked_to_least(links, True), False), "links")
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
