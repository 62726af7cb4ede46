"""Connected components, computed locally in one task or distributed over an edge table of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from keepbook.operators.skew import salted_left_join
from keepbook.sources.workspace import materialize

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_TASK = 250_000


def spanning_edges(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the pairs ``ids[left], ids[right]`` to at most one edge per id, preserving connectivity."""
    nodes, node_index = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    left = node_index[left]
    right = node_index[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    has_parent = root != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[root[has_parent]]})


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    Alternates the small-star and large-star steps of Kiveris et al. (2014), which never increase
    the edge count. A node's edges only go through aggregations and salted joins, so arbitrarily
    skewed node degrees are safe.
    """
    edges_df = materialize(_orient_edges(edges_df))
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(edges_df.count() / _EDGES_PER_TASK), parallelism)
    while not _is_star_forest(edges_df.coalesce(num_partitions)):
        edges_df = materialize(
            _small_star(edges_df.coalesce(num_partitions)).coalesce(num_partitions)
        )
        edges_df = materialize(_large_star(edges_df).coalesce(num_partitions))
    return edges_df.coalesce(num_partitions)


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    return edges_df.filter(col("node") != col("parent")).select(*endpoints).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("links")
    )
    return degrees_df.filter((col("parents") > 0) & (col("links") > 1)).count() == 0


def _with_min_parent(edges_df: DataFrame, join_key: str) -> DataFrame:
    min_parents_df = edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return salted_left_join(
        edges_df, min_parents_df, [join_key], spread_by=["node", "parent"]
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = _with_min_parent(edges_df, "node")
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node's children to that node's smallest parent."""
    joined_df = _with_min_parent(edges_df, "parent")
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()
