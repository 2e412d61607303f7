"""Connected components of a graph, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a chain of n nodes takes about log n iterations. Joins are salted if any node is a hot key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from gridcarbon.operators import joins
from gridcarbon.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as (node, root).

    `edges` must have two columns of the same type. Root nodes get no row of their own.
    """
    src, dst = edges.columns
    current_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    current_edges = materialize(current_edges.filter("node != root").distinct())
    while True:
        unconverged_count, max_degree = _compute_convergence_stats(current_edges)
        if not unconverged_count:
            return current_edges
        join_fn = (
            joins.salted_join if max_degree > joins.HOT_KEY_ROWS else DataFrame.join
        )
        current_edges = materialize(
            _small_star(_large_star(current_edges, join_fn), join_fn)
        )


def _large_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_fn(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_fn(edges, min_neighbours, ["node"])
    return joined.select(
        child_node.alias("node"), col("least").alias("root")
    ).distinct()


def _compute_convergence_stats(edges: DataFrame) -> Row:
    """Return the number of non-root nodes with more than one edge, and the maximum node degree."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.agg(
        count_if(expr("points = 1 AND links > 1")), F.max("links")
    ).first()
