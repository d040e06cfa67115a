"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in the longest path. Each step is a per-node min aggregation
and a join, so no task ever holds an entire component or all neighbours of a node.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import lookup
from closebook.sources.scratch import materialize, staged


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given edge columns ``one`` and ``other``.

    The smallest node of each component is omitted from the output. Each iteration is staged in the
    shared scratch space and deleted once the next one has been written.
    """
    oriented_edges = input_edges.filter("one <> other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    with ExitStack() as stack:
        edges = stack.enter_context(staged(oriented_edges))
        while not _is_star_forest(edges):
            with stack.pop_all():
                edges = stack.enter_context(staged(_small_star(_large_star(edges))))
        return materialize(edges.selectExpr("high AS node", "low AS component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lower")
    )
    return lookup(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lower, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        lookup(edges, min_neighbours, "high")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )
