"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    struct,
    when,
)

from tickloom.operators.joins import join_lookup
from tickloom.workspace import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Input edges must point from ``node`` to a smaller ``parent``. Roots have no output row. Each
    iteration aggregates only per-node minimums and either broadcasts them or salts high-degree
    nodes, so no single task collects all of a hub's edges. Each iteration is checkpointed.
    """
    edges = checkpoint_dataframe(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(_small_star(_large_star(edges)).distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (("node", "parent"), ("parent", "node"))
    pairs = (
        struct(col(src).alias("centre"), col(dst).alias("other"))
        for src, dst in directions
    )
    return edges.select(inline(array(*pairs)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    has_parent = bool_or(col("other") < col("centre"))
    is_non_leaf_child = (has_parent & (count("*") > 1)).alias("tangled")
    nodes = _symmetrize_edges(edges).groupBy("centre").agg(is_non_leaf_child)
    return not nodes.agg(bool_or("tangled")).first()[0]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    joined = join_lookup(
        edges, min_parents.withColumnRenamed("node", "parent"), ["parent"], "left"
    )
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = join_lookup(edges, min_parents, ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent"))
