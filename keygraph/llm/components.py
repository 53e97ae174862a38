"""Connected components of a graph given as links, by alternating stars.

Each round replaces links by links to smaller neighbours, first for every
node's larger neighbours and then for its smaller ones, until every node
links to the smallest node of its component.  The number of links never
grows, and rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that some link ``(a, b)`` ties to a smaller one.

    ``component`` is the smallest node that can be reached.  Nodes that are
    the smallest of their component, or have no links, are left out.
    """
    pairs = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
    )
    before = None
    while (state := _fingerprint(pairs)) != before:
        before = state
        pairs = materialize(_small_star(_large_star(pairs)))
    return pairs


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Ties every node's larger neighbours to its smallest neighbour, or to itself if it is smaller."""
    turned = pairs.select(F.col("component").alias("node"), F.col("node").alias("component"))
    both = pairs.unionByName(turned)
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Ties every node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("component").alias("least"))
    others = (
        pairs.join(least, "node")
        .where(F.col("component") != F.col("least"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    return others.unionByName(least.withColumnRenamed("least", "component")).distinct()
