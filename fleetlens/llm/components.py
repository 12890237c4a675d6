"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, component) for every node with an edge.

    ``edges`` has long columns a and b.  In each round every node takes the
    smallest label around it and then that label's own label, so the rounds
    grow with the logarithm of the longest chain.  Labels stay in Spark tables.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct().filter("a != b"), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("head_component"))
        jumped = stored(lower.join(heads, F.col("component") == F.col("head"), "left").select(
            "node", "was", F.least("component", "head_component").alias("component")), "labels")
        labels = jumped.select("node", "component")
        if jumped.filter("component != was").isEmpty():
            return labels
