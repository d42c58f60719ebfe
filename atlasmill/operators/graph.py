"""Connected components and hop counts for graphs of any diameter.

Each iteration is checkpointed to truncate the query plan and tolerate executor loss.
Only the final result is kept on disk.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from atlasmill.operators.frames import union_all
from atlasmill.operators.joins import join_skewed
from atlasmill.sources.scratch import (
    IterationCheckpointer,
    materialize_and_count,
    with_size_stats,
    scratch_path,
    scratch_scope,
)


def link_to_min_node(memberships: DataFrame) -> DataFrame:
    """Build ``(node, other)`` edges from the nodes of each ``group`` to its minimum node.

    This yields at most one edge per membership, whereas linking all pairs would be quadratic.
    """
    is_shared = (F.max("node") > F.min("node")).alias("is_shared")
    groups = memberships.groupBy("group").agg(F.min("node").alias("other"), is_shared)
    min_nodes = with_size_stats(groups.filter("is_shared").drop("is_shared"))
    edges = join_skewed(memberships, min_nodes, ["group"], spread_by=["node"])
    return edges.filter(col("node") != col("other")).select("node", "other").distinct()


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for nodes connected through shared groups.

    The component ID is its minimum node, which has no output row of its own. ``memberships``
    should be a materialized table of distinct, non-null ``(group, node)`` rows.
    """
    return connected_components_from_edges(link_to_min_node(memberships))


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` from distinct edges where ``node > other``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves every path.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = checkpointer.store(edges)
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(checkpointer.store(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def hop_counts(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` for every node reachable from ``sources`` through shared groups.

    ``memberships`` should be a materialized table of distinct, non-null ``(group, node)`` rows.
    It is never rewritten: each level of the breadth-first search writes only its newly visited
    nodes, as one partition of the result.
    """
    spark = sources.sparkSession
    frontier = sources.select("node")
    recent_levels = []
    output_path = scratch_path(spark, "hops")
    for hops in count():
        with scratch_scope(spark):
            if recent_levels:
                frontier = _next_frontier(memberships, recent_levels)
            level, node_count = materialize_and_count(
                frontier, f"{output_path}/hops={hops}"
            )
        if not node_count:
            return spark.read.schema(f"{level.schema.toDDL()}, hops int").parquet(
                output_path
            )
        recent_levels = [*recent_levels[-1:], level]


def _next_frontier(memberships: DataFrame, recent_levels: list[DataFrame]) -> DataFrame:
    """Return the last level's unvisited neighbours. Visited ones are all in the last two levels."""
    matched = join_skewed(
        memberships, recent_levels[-1], ["node"], "left_semi", spread_by=["group"]
    )
    groups = with_size_stats(matched.select("group"))
    neighbours = join_skewed(
        memberships, groups, ["group"], "left_semi", spread_by=["node"]
    )
    return (
        neighbours.select("node")
        .distinct()
        .join(union_all(recent_levels), "node", "left_anti")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each ``node``. Edges always satisfy ``node > other``."""
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = join_skewed(edges, min_neighbours, ["other"], "left", spread_by=["node"])
    return joined.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed(edges, _min_neighbours(edges), ["node"])
    src = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return joined.select(src.alias("node"), col("lowest").alias("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
