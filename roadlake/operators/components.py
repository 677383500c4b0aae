"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.sources.tables import stored


def _minimum_of_neighbours(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every vertex has one edge to a smaller vertex, or only edges to larger ones."""
    ends = edges.selectExpr("a as vertex", "1 as up", "0 as down").union(edges.selectExpr("b", "0", "1"))
    vertices = ends.groupBy("vertex").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not vertices.agg(F.count_if(F.expr("up + down > 1"))).first()[0]


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Label every vertex of ``edges`` (columns a, b: both long or both text) with the smallest vertex it reaches.

    Returns (vertex, component).  Each round hooks every vertex to the smallest
    neighbour of its neighbours (alternating large-star and small-star steps),
    so the number of rounds grows with the logarithm of the longest path.  A
    vertex with very many neighbours is one side of a skewed join that adaptive
    execution splits.  Rounds are cut off by writing the edges to shared storage.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while not _are_stars(edges := stored(edges, job)):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _minimum_of_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _minimum_of_neighbours(large)
        edges = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        edges = edges.where("a <> b").distinct()
    centres = edges.selectExpr("b as vertex", "b as component").distinct()
    return edges.selectExpr("a as vertex", "b as component").union(centres)
