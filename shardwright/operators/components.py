"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the longest path length, and no component is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from shardwright.operators.ordering import with_group_totals
from shardwright.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    `edges` must have two columns of the same orderable type. The result has `node` and `root`
    columns and omits nodes that are their own root.
    """
    endpoint_columns = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    directed_edges = materialize(directed_edges.filter("node != root").distinct())
    while not _has_converged(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("root").alias("node"), col("node").alias("root"))
    return edges.select(inline(array(struct("node", "root"), reversed_edge)))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], "root", F.min, smallest="root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_smallest_neighbour(_symmetrize_edges(edges))
        .filter("root > node")
        .select(col("root").alias("node"), least("node", "smallest").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_smallest_neighbour(edges)
        .select(explode(array("node", "root")).alias("moved"), "smallest")
        .toDF("node", "root")
        .filter("node != root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("links"),
            bool_or(col("root") < col("node")).alias("has_root"),
        )
    )
    return degrees.filter("has_root AND links > 1").isEmpty()
