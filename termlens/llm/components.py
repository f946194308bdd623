"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.staging import staged


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link neighbours to the smallest node next to the node they share.

    ``edges`` holds ``a, b``. For each ``a``, the target is the smallest of it
    and its neighbours; with ``keep_larger`` only neighbours above ``a`` move.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.join(smallest, "a")
    if keep_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``): the smallest node it is connected to.

    Each round links nodes to ever smaller neighbours, first those above a
    node, then those below it, until every edge leads straight to a root. A
    round is a few shuffles of the edges; their number grows with the logarithm
    of the longest chain. Each round is written to the shared folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = staged(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = _to_smallest(both, True)
        edges = _to_smallest(larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False)
