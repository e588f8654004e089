"""Connected components of an undirected graph, worked out by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nametrail.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links`` (a, b).

    Each round a node takes the smallest label among its neighbours and its
    own, then the label of that label, so labels travel in growing steps.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = materialize(labels, "components")
    while True:
        nearby = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearby"))
        )
        lower = labels.join(nearby, "node").select("node", "component", F.least("component", "nearby").alias("lower"))
        onward = labels.select(F.col("node").alias("lower"), F.col("component").alias("onward"))
        moved = materialize(
            lower.join(onward, "lower").select("node", F.least("lower", "onward").alias("component"), (F.least("lower", "onward") < F.col("component")).alias("moved")),
            "components",
        )
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
