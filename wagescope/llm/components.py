"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (a, b): node and component.

    Each pass gives a node the smallest label among its neighbours and then that
    label's own label, so paths shrink by more than half and few passes are needed.
    Nodes without an edge to another node are not returned.
    """
    both = checkpointed(edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
                   .union(labels).groupBy("node").agg(F.min("component").alias("component")))
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        passed = checkpointed(offered.join(parents, "component", "left")
                              .select("node", F.least("component", "parent").alias("component")))
        if passed.join(labels, ["node", "component"], "left_anti").isEmpty():
            return passed
        labels = passed
