"""Connected components of a large graph as joins over edge and label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import shared_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edge table (a, b); a component is named by its smallest node.

    Each step takes the smallest label among a node's neighbours and then that
    label's own label, so long chains halve per step. Labels are written to
    shared storage after each step. Hubs are safe: minima are pre-aggregated
    before the shuffle.
    """
    both = shared_table(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges"
    )
    labels = shared_table(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")),
        "components",
    )
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        step = shared_table(
            lower.join(jump, "via", "left").select(
                "node", "old", F.least("via", F.coalesce("further", "via")).alias("component")
            ),
            "components",
        )
        labels = step.select("node", "component")
        if step.where(F.col("old") != F.col("component")).isEmpty():
            return labels
