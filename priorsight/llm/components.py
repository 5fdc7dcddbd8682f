"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.session import materialize


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them; every edge has u > v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)`` that has a link to another node.

    ``component`` is the smallest node reachable.  Both steps of a pass keep
    the components and shorten the paths, until each component is a star
    around its smallest node; the number of passes grows with the logarithm of
    the longest path.  Nodes with many links only meet combinable minima and
    joins that adaptive execution can split.  Repeated links and links of a
    node to itself change nothing; without links the result is empty.
    """
    edges = links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, seen = materialize(edges), None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if mark == seen or mark[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = mark
        edges = materialize(_to_smallest_below(_to_smallest_neighbour(edges)))
