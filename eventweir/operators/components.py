"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from eventweir.session import materialize, parallelism


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting the minimum itself.

    ``edges`` has two columns of the same type. Direction, duplicates and self-loops are ignored.
    """
    src, dst = edges.columns
    star_edges = edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    star_edges = materialize(star_edges.distinct())
    while not _has_converged(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    return star_edges.withColumnRenamed("neighbour", "component")


def with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the node's minimum neighbour to each ``(node, neighbour)`` edge as ``least``.

    Salting keeps a node's edges spread across tasks. Only the minimum per salt is shuffled by node.
    """
    salt = pmod(F.hash("neighbour"), lit(parallelism(edges.sparkSession)))
    salted = edges.withColumn("share", salt)
    min_neighbours = (
        salted.groupBy("node", "share")
        .agg(F.min("neighbour").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbours, ["node", "share"]).drop("share")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node = col("node")
    neighbour = col("neighbour")
    return (
        with_min_neighbour(_symmetrize_edges(edges))
        .where(neighbour > node)
        .select(neighbour.alias("node"), least(node, "least").alias("neighbour"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbour = col("neighbour")
    min_neighbour = col("least")
    source_node = when(neighbour == min_neighbour, col("node")).otherwise(neighbour)
    new_edges = with_min_neighbour(edges).select(
        source_node.alias("node"), min_neighbour.alias("neighbour")
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((bool_or(col("neighbour") < col("node")) & (count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_edge(src: str, dst: str) -> Column:
        return struct(col(src).alias("node"), col(dst).alias("neighbour"))

    return edges.select(
        inline(array(make_edge("node", "neighbour"), make_edge("neighbour", "node")))
    )
