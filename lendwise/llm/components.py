"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``root``. Every round takes the smallest label among a node and its
    neighbours and then follows that label one step further, so labels travel a distance that
    doubles each round. Each round's labels are written out, which keeps lineage short and lets a
    lost executor cost one round at most. Nodes of high degree meet only partial minima, and
    isolated nodes don't occur. An empty edge table gives an empty result.
    """
    links = materialize(
        edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = (
            links.join(labels, links["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        hooked = labels.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("up"))
        further = labels.select(F.col("node").alias("up"), F.col("root").alias("upper"))
        moved = materialize(
            hooked.join(further, "up").select("node", F.least("up", "upper").alias("root"), "before")
        )
        changed = moved.filter(F.col("root") != F.col("before")).limit(1).count()
        labels = moved.select("node", "root")
        if not changed:
            return labels
