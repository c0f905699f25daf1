"""Connected components of a graph too large for one machine.

Alternating stars: every node is linked to the smallest node among its
neighbours, first for its larger neighbours, then for its smaller ones.  Both
steps keep the components and shorten every path, so the number of rounds grows
with the logarithm of the longest chain, and no node's neighbours are ever
gathered in one place: a round is two grouped minima, each joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import reliable_checkpoint


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour."""
    if larger:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        linked = both.where("v > u").join(lowest, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        lowest = edges.groupBy("b").agg(F.min("a").alias("m"))
        joined = edges.join(lowest, "b")
        linked = joined.select(F.col("m").alias("a"), F.col("a").alias("b")).unionByName(
            lowest.select(F.col("m").alias("a"), "b")
        )
    return linked.where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``; any orderable type).

    A component is named after its smallest node.  Direction, repeats and loops
    of edges don't matter; edges with a null end are left out, and a node whose
    only edge is a loop is not listed.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    edges = reliable_checkpoint(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    seen = None
    while True:
        edges = reliable_checkpoint(_star(_star(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
