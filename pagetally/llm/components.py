"""Connected components of links between 64-bit ids.

Links are rewired into stars, alternating between a node's larger and smaller
neighbours, until nothing changes. Every step is a join and an aggregate over
the link table, so no component ever has to fit in one task. The joins sort and
merge, so no table of links has to fit in Spark's driver either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.sources.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots themselves.

    The root is the smallest node of the component. Null ends, self-links and
    repeated links are ignored; no links give no rows.
    """
    edges = stored(_downward(links.select("a", "b")), "links")
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    lowest = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
    # Nodes without smaller neighbours are their own lowest node.
    return edges.join(lowest.hint("merge"), edges["b"] == lowest["n"], "left").select("a", F.coalesce("low", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node, and the node, to the smallest of them."""
    edges = edges.distinct()
    lowest = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"), F.count("*").alias("links"))
    own = lowest.select(F.col("n").alias("a"), F.col("low").alias("b"))
    others = (
        edges.join(lowest.where("links > 1").hint("merge"), edges["a"] == F.col("n"))
        .where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    )
    return own.union(others).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
