"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.storage import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of `edges` (a, b); nodes share a label exactly if a path joins them.

    Each pass gives a node the smallest label among its own and its neighbours', then
    the label of that label, which halves long chains. The passes end when no label
    changes. Minima are combined before the shuffle, so a node with very many edges costs
    its task one row per partition. Edges with a null end are left out.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null and a != b")
    both = checkpointed(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        moved = checkpointed(stepped.join(above, "label", "left").select("node", "old", F.least("label", "above").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels
