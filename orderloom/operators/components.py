"""Connected components of members that share tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keys import skew_join
from orderloom.sources.scratch import materialize


def group_by_shared_tokens(member_tokens: DataFrame) -> DataFrame:
    """Map each linked member to the lowest member of its component, returned as ``root``.

    Expects ``member`` and ``token`` columns. Members are linked if they share a token, directly or
    transitively. Isolated members are omitted. Members are connected to each token's lowest member
    rather than pairwise, so even a very common token produces only one edge per member.
    """
    member_tokens = member_tokens.select("member", "token").dropna().distinct()
    shared_tokens = (
        member_tokens.groupBy("token")
        .agg(F.min("member").alias("root"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_join(member_tokens, shared_tokens, "token").filter(
        F.col("member") != F.col("root")
    )
    return connected_components(edges.select("member", "root").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from ``member`` to a lower ``root`` until each points to its component's lowest node.

    Most members are leaf nodes and inherit their root's component. The rest go through alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), which never increase the edge count and halve a chain's length per iteration. Each iteration
    is materialized to truncate lineage, so a lost executor costs at most one iteration.
    """
    edges = materialize(edges, "edges")
    core_edges = materialize(
        skew_join(edges, _find_junctions(edges), "member"), "edges"
    )
    while not _find_junctions(core_edges).isEmpty():
        core_edges = materialize(_small_star(_large_star(core_edges)), "edges")
    resolved_edges = _propagate_roots(edges, core_edges.toDF("member", "lowest"))
    return materialize(resolved_edges.unionByName(core_edges).distinct(), "components")


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Find members that have multiple roots or are roots themselves. If none exist, every component is a star."""
    endpoints = edges.selectExpr(
        "stack(2, member, true, root, false) AS (node, is_member)"
    )
    node_degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or("is_member").alias("is_member")
    )
    return node_degrees.filter("is_member AND edges > 1").selectExpr("node AS member")


def _find_lowest_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("member").agg(F.min("root").alias("lowest"))


def _propagate_roots(edges: DataFrame, lowest_roots: DataFrame) -> DataFrame:
    root_lookup = lowest_roots.withColumnRenamed("member", "root")
    return skew_join(edges, root_lookup, "root", "left").select(
        "member", F.coalesce("lowest", "root").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the lowest neighbour of its root."""
    return _propagate_roots(edges, _find_lowest_roots(edges))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each member's lowest root, and connect its other roots to that root."""
    new_member = F.when(F.col("root") == F.col("lowest"), F.col("member")).otherwise(
        F.col("root")
    )
    edges_with_lowest = skew_join(edges, _find_lowest_roots(edges), "member")
    return edges_with_lowest.select(
        new_member.alias("member"), F.col("lowest").alias("root")
    ).distinct()
