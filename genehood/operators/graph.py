"""Connected components of large graphs by star contraction.

Edges are rewired in turn: each node's larger neighbours are linked to its smallest
neighbour, then its smaller neighbours and itself to the smallest of them. Distances
shrink fast, so a long chain needs few rounds, and the edge list never grows. It ends
when every edge leads straight to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.session import cut_lineage


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (``u``, ``v``) with ``m``, the smallest of ``u`` and its neighbours ``v``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(smallest, "u")


def _small_stars(down: DataFrame) -> DataFrame:
    """Edges from larger to smaller nodes, rewired to each node's smallest neighbour."""
    to_smallest = _linked_to_smallest(down).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return cut_lineage(to_smallest.filter("u <> v").distinct())


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``u``, ``v``).

    Nodes may have any ordered type. Loops and repeated edges do no harm; nodes
    without an edge to another node are left out.
    """
    down = edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    stars = _small_stars(cut_lineage(down))
    before = _state(stars)
    while True:
        both = stars.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        large = _linked_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = cut_lineage(large)
        stars = _small_stars(large)
        now = _state(stars)
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
