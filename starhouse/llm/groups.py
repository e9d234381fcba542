"""Connected groups of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import checkpointed


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every
    node of ``links`` (columns ``a`` and ``b``).

    Each round turns every node's neighbours, alternately the larger and the
    smaller ones, towards the smallest of them, which keeps the groups whole
    and never adds links. The rounds end when each node hangs on its root.
    Each node's smallest neighbour is stored before the links are joined to
    it, so that Spark can split the links of a very common node over tasks.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    while True:
        turned = checkpointed(_large_star(edges))
        flat = checkpointed(_small_star(turned))
        # Flat: no node is both above one node and below another, none has two parents.
        parents = flat.groupBy("high").agg(F.count(F.lit(1)).alias("n"))
        open_links = (
            flat.join(parents.select(F.col("high").alias("low")), "low", "left_semi").limit(1).count()
            or parents.where("n > 1").limit(1).count()
        )
        edges = flat
        if not open_links:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = checkpointed(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")))
    return (
        both.where("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = checkpointed(edges.groupBy("high").agg(F.min("low").alias("least")))
    joined = edges.join(least, "high")
    return (
        joined.select("high", F.col("least").alias("low"))
        .unionByName(joined.select(F.col("low").alias("high"), F.col("least").alias("low")))
        .where("high <> low")
        .distinct()
    )
