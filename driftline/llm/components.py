"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """node and component (the smallest node reachable) for every node of links.

    links has columns a and b. Each pass takes the least component among a node's
    neighbours and then that component's own component, so the number of passes
    grows with the logarithm of the graph's diameter. Only the count of changes
    reaches the driver.
    """
    edges = scratch.save(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = scratch.save(edges.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("component")))
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .join(labels, F.col("a") == F.col("node"))
            .select("node", "component", F.least("component", "near").alias("next"))
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        step = scratch.save(
            near.join(jump, "next").select("node", F.least("next", "far").alias("component"), (F.least("next", "far") < F.col("component")).alias("moved"))
        )
        moved = step.where("moved").limit(1).count()
        scratch.drop(labels)
        labels = step
        if not moved:
            scratch.drop(edges)
            return labels.select("node", "component")
