"""Connected components of a graph represented as a DataFrame of edges.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves a chain's length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillwatch import tuning
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import checkpoint


def find_connected_components(
    graph_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the minimum node), as ``other``.

    ``graph_df`` holds undirected edges in ``node`` and ``other``, plus the ``within`` columns,
    which partition the edges into independent graphs.
    """
    within = list(within)
    skew_threshold = tuning.HOT_GROUP_ROWS.of(graph_df)
    edges_df = graph_df.filter("node <> other").selectExpr(
        *within, "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        edges_df = checkpoint(edges_df.distinct())
        degrees_df = (
            _explode_endpoints(edges_df)
            .groupBy(*within, "point")
            .agg(expr("count(*) AS degree"), expr("count(lesser) AS lesser_neighbours"))
        )
        # Converged once every component is a star: any node with a smaller neighbour has degree 1.
        unconverged_count, edge_count, max_degree = degrees_df.selectExpr(
            "count_if(lesser_neighbours > 0 AND degree > 1)",
            "sum(lesser_neighbours)",
            "max(degree)",
        ).first()
        if not unconverged_count:
            return edges_df
        edges_df = edges_df.coalesce(math.ceil(edge_count / skew_threshold))
        edges_df = _large_star(edges_df, within, has_hubs=max_degree > skew_threshold)
        # A large-star step can connect a node to all of its two-hop neighbours.
        edges_df = _small_star(
            edges_df,
            within,
            has_hubs=min(2 * max_degree**2, edge_count) > skew_threshold,
        )


def _large_star(edges_df: DataFrame, within: list[str], has_hubs: bool) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    joined_df = _with_min_neighbour(edges_df, within, "other", has_hubs)
    return joined_df.selectExpr(*within, "node", "coalesce(least, other) AS other")


def _small_star(edges_df: DataFrame, within: list[str], has_hubs: bool) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    joined_df = _with_min_neighbour(edges_df, within, "node", has_hubs)
    return joined_df.selectExpr(
        *within, "if(other = least, node, other) AS node", "least AS other"
    )


def _with_min_neighbour(
    edges_df: DataFrame, within: list[str], endpoint_col: str, has_hubs: bool
) -> DataFrame:
    """Add ``least``: the minimum neighbour of the given endpoint, or null if none is smaller.

    A window needs only one shuffle but puts all of a node's edges in one partition, so graphs with
    hubs use an aggregation and a join instead.
    """
    if has_hubs:
        grouped_edges = _explode_endpoints(edges_df).groupBy(
            *within, col("point").alias(endpoint_col)
        )
        min_neighbour = grouped_edges.agg(
            F.min("lesser").alias("least"), count("*").alias("degree")
        )
        return lookup_join(
            edges_df, min_neighbour, [*within, endpoint_col], size="degree"
        )
    min_neighbour = F.min("lesser").over(Window.partitionBy(*within, "point"))
    return (
        _explode_endpoints(edges_df)
        .withColumn("least", min_neighbour)
        .filter(f"point = {endpoint_col}")
    )


def _explode_endpoints(edges_df: DataFrame) -> DataFrame:
    """Emit one row per edge endpoint ``point``, with the opposite one as ``lesser`` if smaller."""
    endpoints_df = edges_df.selectExpr("*", "explode(array(node, other)) AS point")
    return endpoints_df.selectExpr("*", "nullif(other, point) AS lesser")
