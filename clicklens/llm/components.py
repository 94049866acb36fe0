"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clicklens.llm.frames import stored


def _with_nearest_minimum(links: DataFrame, only_larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest id around it.

    `only_larger` moves only the neighbours above the node (all of its
    neighbours are known); otherwise `links` run from larger to smaller ids
    and the node itself moves too.
    """
    smallest = (links.groupBy("node").agg(F.min("other").alias("low"))
                .withColumn("low", F.least("node", "low")))
    moved = links.join(smallest, "node")
    if only_larger:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return (moved.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(smallest.select("node", F.col("low").alias("other"))))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest id it can reach.

    `links` has columns `node` and `other` (bigint) in any order; loops, nulls
    and repeats are ignored. Returns `node`, `component_id`; an empty table for
    no links. Each pass halves long chains or better, so the number of passes
    grows with the logarithm of a component's diameter. No pass holds a node's
    neighbours in memory.
    """
    links = stored(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        spread = _with_nearest_minimum(both, only_larger=True).distinct()
        links = stored(_with_nearest_minimum(spread, only_larger=False).where("node <> other").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select("node", F.col("other").alias("component_id"))
            .unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component_id")))
            .distinct())
