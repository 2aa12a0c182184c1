"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``); equal roots are connected.

    In each step every node follows its least neighbour and the graph is rebuilt from what
    remains, so stars of any size close at once. Every second step orders the nodes by a
    fresh hash, which also shortens long chains by a constant factor. Each step is written,
    so the plan stays short and a lost executor costs one step.
    """
    edges = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    step = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if step % 2:
            order = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("order"), F.col(c).alias("id"))
            nearest = both.groupBy("a").agg(F.min(order("b")).alias("b"))
            nearest = nearest.select(F.col("a").alias("node"), F.least(order("a"), F.col("b"))["id"].alias("next"))
        else:
            nearest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("next"))
        nearest = staged(nearest, "next-nodes")
        if labels is None:
            labels = nearest.select("node", F.col("next").alias("root"))
        else:
            moved = nearest.toDF("root", "next")
            labels = labels.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        labels = staged(labels, "labels")
        edges = edges.join(nearest.toDF("a", "x"), "a").join(nearest.toDF("b", "y"), "b")
        edges = staged(edges.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        step += 1
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
