"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Each step is a partial ``min`` aggregation and a join, so adjacency lists are never collected.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from weightbook.operators.joins import join_per_key
from weightbook.operators.skew import get_max_group_rows
from weightbook.workspace import materialize

JoinFn = Callable[..., DataFrame]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and nodes that have only self-loops are omitted.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
        stats = _get_graph_stats(edges)
        if not stats.unsettled:
            return edges
        is_skewed = stats.max_degree > get_max_group_rows(edges.sparkSession)
        join_fn = join_per_key if is_skewed else DataFrame.join
        edges = _small_star(_large_star(edges, join_fn), join_fn)


def _get_graph_stats(edges: DataFrame) -> Row:
    """Return the maximum degree and whether any node with a smaller neighbour has another edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return nodes.agg(
        F.bool_or((F.col("is_upper") == 1) & (F.col("n") > 1)).alias("unsettled"),
        F.max("n").alias("max_degree"),
    ).first()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, join_fn: JoinFn) -> DataFrame:
    """Relink each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_fn(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, join_fn: JoinFn) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    endpoints = F.explode(F.array("node", "root")).alias("node")
    joined = join_fn(edges, _min_neighbours(edges), ["node"])
    return joined.select(endpoints, F.col("least").alias("root"))
