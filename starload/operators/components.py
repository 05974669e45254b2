"""Connected components, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is
logarithmic in the path length, and the number of edges never grows. Adjacency lists are never
collected: each step is an aggregation and a lookup join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.operators.frames import union_all
from starload.operators.joins import lookup
from starload.runtime import materialize


def connected_components(links: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Label each node with `root`, the minimum node reachable through shared `link_col` values.

    A null `link_col` creates no edge. Nodes that share a value are linked to their minimum rather
    than pairwise. `links` is read three times, so it should be materialized.
    """
    min_nodes = links.groupBy(link_col).agg(F.min(node_col).alias("low"))
    edges = lookup(links, min_nodes, [link_col], "inner").select(
        F.col(node_col).alias("high"), "low"
    )
    roots = component_roots(edges).toDF(node_col, "root")
    nodes = links.select(node_col).distinct()
    return nodes.join(roots, node_col, "left").withColumn(
        "root", F.coalesce("root", node_col)
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite `high` -> `low` edges until each points to its component's root, the minimum node.

    Every non-root node ends up with exactly one edge.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    edges = materialize(edges.filter(high != low).distinct())
    while not _is_star_forest(edges):
        large_star = lookup(edges, _min_neighbours(edges, "low"), ["low"])
        edges = materialize(
            large_star.select(high, F.coalesce(min_neighbour, low).alias("low"))
        )
        small_star = lookup(edges, _min_neighbours(edges, "high"), ["high"]).select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        edges = materialize(small_star.distinct())
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other edge."""
    endpoints = [
        edges.select(F.col("high").alias("node"), "low"),
        edges.select("low").toDF("node"),
    ]
    not_converged = (F.count("low") > 0) & (row_count() > 1)
    return (
        union_all(endpoints)
        .groupBy("node")
        .agg(not_converged.alias("open"))
        .filter("open")
        .isEmpty()
    )
