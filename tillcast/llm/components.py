"""Connected components of a link table, by DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """(node, other) with the smallest ``other`` of each node beside it."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame, spark: SparkSession) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps that hang nodes on smaller neighbours until every
    node hangs on its component's smallest one. Each step aggregates before it
    shuffles and keeps the number of links, so a large component needs no
    large task. Links of a node with itself count as a component of one; rows
    with a null end are ignored; an empty table gives an empty result.
    """
    # Links can be costly to find, and they are read twice.
    given = cut_lineage(links.select(F.col("a").alias("node"), F.col("b").alias("other")).dropna(), spark)
    forest = cut_lineage(given.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                         .distinct(), spark)
    before = None
    while True:
        both = forest.where("node <> other").unionByName(
            forest.where("node <> other").select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = (_to_smallest(both).where("other > node")
                .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        near = _to_smallest(hung)
        forest = cut_lineage(near.select("node", F.col("least").alias("other"))
                             .unionByName(near.where("other <> least")
                                          .select(F.col("other").alias("node"), F.col("least").alias("other")))
                             .distinct(), spark)
        now = forest.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    alone = given.where("node = other").select("node", F.col("node").alias("component"))
    tree = forest.select("node", F.col("other").alias("component"))
    roots = tree.select(F.col("component").alias("node"), "component")
    return tree.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
