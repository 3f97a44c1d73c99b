"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    ``links`` holds (``a``, ``b``). Either the larger neighbours of a node move there, or its
    smaller neighbours and the node itself.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    other = F.struct(low.alias("a"), high.alias("b")) if larger else F.struct(high.alias("a"), high.alias("b"))
    near = links.select(F.inline(F.array(F.struct(high.alias("a"), low.alias("b")), other)))
    lowest = near.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    moved = near.where("b > a") if larger else near
    return moved.join(lowest, "a").select(F.col("low").alias("a"), "b").where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link.

    ``links`` has two columns of comparable, non-null nodes. Rounds alternate between pulling
    larger and smaller neighbours to the smallest node around, until each component is a star;
    the number of rounds grows with the logarithm of the longest path. Every round is a
    checkpoint, so a lost executor repeats one round at most.
    """
    links = links.toDF("a", "b").where("a <> b").checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state
        links = _to_lowest(_to_lowest(links, larger=True), larger=False).checkpoint()
