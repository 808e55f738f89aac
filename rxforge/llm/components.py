"""Distributed computation of a graph's connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforge.llm.frames import Stored, salted_join, add_salt, collect_salts


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with the smallest node it can reach as its `component`.

    `edges` has the same two columns, with the larger node first. Each iteration reconnects a node's
    smaller neighbors to the smallest one (its parent), then points the node at its grandparent.
    The edge count therefore never grows, and path lengths halve.
    """
    node = F.col("node")
    neighbor = F.col("component")
    parent = F.col("parent")
    current = Stored(edges.distinct())
    while True:
        with_parents = _join_parents(current.rows.select("node", "component"))
        is_parent_edge = neighbor == parent
        updated_edges = with_parents.groupBy(
            F.when(is_parent_edge, node).otherwise(neighbor).alias("node"),
            F.coalesce(F.when(is_parent_edge, F.col("grandparent")), parent).alias(
                "component"
            ),
        ).agg(F.bool_or(~is_parent_edge | F.isnotnull("grandparent")).alias("moved"))
        previous, current = current, Stored(updated_edges)
        previous.discard()
        if current.rows.where("moved").isEmpty():
            return current.rows.drop("moved")


def _join_parents(edges: DataFrame) -> DataFrame:
    """Add the minimum smaller neighbor of each endpoint as `parent` and `grandparent` (nullable).

    Both joins are salted to handle skew, since one node may be an endpoint of most edges.
    """
    endpoints = "node", "component"
    salted_edges = add_salt(edges, *endpoints)
    lower_endpoints = salted_edges.selectExpr("component AS node", "salt")
    parents = (
        salted_edges.unionByName(lower_endpoints, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("component").alias("parent"), collect_salts())
    )
    with_parent = add_salt(salted_join(salted_edges, parents, ["node"]), *endpoints)
    return salted_join(
        with_parent, parents.toDF("component", "grandparent", "salts"), ["component"]
    )
