"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from driftdock.runtime.frames import broadcast_if_small, is_broadcastable
from driftdock.runtime.scratch import checkpoint, checkpoint_with_metrics
from driftdock.runtime.skew import skew_join_summaries


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(node, other)`` with the minimum id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node. Even a
    long chain takes only about a logarithmic number of iterations, and the number of edges never
    grows. A node's neighbours are aggregated with ``min`` and joined back, never collected, and a
    high-degree node's edges are salted across many tasks.
    """
    while True:
        edges = checkpoint(edges.filter("node != other").distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbourhoods, metrics = checkpoint_with_metrics(
            symmetric_edges.groupBy("node").agg(
                expr("least(node, min(other)) AS component"),
                count("*").alias("members"),
            ),
            size="coalesce(sum(2 * octet_length(CAST(node AS STRING)) + 32), 0)",
            ends="sum(members)",
            outside_stars="count_if(component < node AND members > 1)",
        )
        total_degree = metrics["ends"]
        size_bytes = metrics["size"]
        if not metrics["outside_stars"]:
            return broadcast_if_small(
                neighbourhoods.select("node", "component"), size_bytes
            )
        edges = _small_star(
            _large_star(symmetric_edges, neighbourhoods, total_degree, size_bytes),
            total_degree,
            size_bytes,
        )


def _large_star(
    symmetric_edges: DataFrame,
    neighbourhoods: DataFrame,
    total_degree: int,
    size_bytes: int,
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    ascending_edges = skew_join_summaries(
        symmetric_edges.filter("other > node"),
        neighbourhoods,
        "node",
        total_degree,
        size_bytes,
    )
    return ascending_edges.selectExpr("other AS node", "component AS other")


def _small_star(
    descending_edges: DataFrame, total_degree: int, size_bytes: int
) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    # Deduplicate before a salted join, as duplicate edges would get the same salt.
    edges = (
        descending_edges
        if is_broadcastable(size_bytes)
        else descending_edges.distinct()
    )
    neighbourhoods = edges.groupBy("node").agg(
        F.min("other").alias("hub"), count("*").alias("members")
    )
    return skew_join_summaries(
        edges, neighbourhoods, "node", total_degree, size_bytes
    ).selectExpr("IF(other = hub, node, other) AS node", "hub AS other")
