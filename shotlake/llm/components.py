"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from shotlake.llm.staging import Scratch


def connected_components(
    input_edges: DataFrame, scratch: Scratch, estimated_rows: int | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two integer columns and roughly ``estimated_rows`` rows. Large-star and small-star steps
    alternate (Kiveris et al., 2014) until the graph is a star forest, which takes a logarithmic number of steps.
    Neighbourhoods are aggregated with ``min`` and never collected, so nodes can have any degree.
    """
    src_column, dst_column = input_edges.columns
    edges = input_edges.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("root"),
    )
    edges = scratch.stage(edges.filter("node != root").distinct(), estimated_rows)
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(_large_star(edges)), estimated_rows)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, neighbour)"
    )
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), count("*").alias("degree")
    )
    return nodes.filter("smallest < node AND degree > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, rebalanced as Spark cannot split skewed join keys against an aggregate."""
    return edges.groupBy("node").agg(F.min("root").alias("lowest")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
