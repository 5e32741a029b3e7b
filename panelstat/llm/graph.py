"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each vertex's neighbours to the smallest vertex around it.

    With ``larger_only`` a vertex ties its larger neighbours, otherwise its
    smaller ones and itself.  Either way the components stay as they are and
    the number of edges doesn't grow.
    """
    if larger_only:
        near = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = near.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        tied = near.join(root, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        root = edges.groupBy("a").agg(F.min("b").alias("root"))
        tied = edges.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(root.toDF("a", "b"))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex of each vertex's component: columns ``vertex`` and ``component``.

    ``edges`` has two long columns, one row per edge in either direction;
    edges with a null end and from a vertex to itself are ignored, and a vertex
    without another edge isn't in the result.  Vertices are tied to smaller and
    smaller neighbours until every component is a star around its smallest
    vertex, which takes about as many passes as the logarithm of the longest
    path.  Each pass is checkpointed in the cluster's shared folder, so a lost
    executor costs one pass at most, and no vertex set reaches the driver.
    """
    ends = edges.toDF("u", "v").where("u != v")
    edges = ends.select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b"))
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = edges.select("b", F.col("b").alias("component")).distinct()
            return edges.union(roots).toDF("vertex", "component")
        seen = state
        edges = _towards_smallest(_towards_smallest(edges, larger_only=True), larger_only=False).checkpoint()
