"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
roughly logarithmic in the length of the longest path, and adjacency lists are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from runledger.operators.relational import join_group_summary
from runledger.scratch import checkpoint


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an undirected edge list (columns ``a`` and ``b``) to the minimum node of its ``component``.

    The minimum node itself has no output row.
    """
    edges = checkpoint(_orient_edges(undirected_edges, "a", "b"))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Direct each edge from its ``high`` node to its ``low`` node, dropping self-loops and duplicates."""
    non_loop_edges = edges.where(col(src) != col(dst))
    return non_loop_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_group_summary(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    members = join_group_summary(edges, _find_min_neighbours(edges), ["high"]).select(
        explode(array("high", "low")).alias("member"), "least"
    )
    return _orient_edges(members, "member", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).isEmpty()
