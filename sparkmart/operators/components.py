"""Connected components of a graph whose nodes are 64-bit integers.

Edges always point from a child to a smaller parent. Iterations alternate the large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component is a star rooted at
its smallest node. The small-star step is extended to merge all nodes that are connected within a partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from sparkmart.operators.joins import skew_aware_join
from sparkmart.scratch import checkpoint_df, materialize_to_parquet

# More edges per task means fewer iterations. This many edges take about 30 MB.
EDGES_PER_TASK = 300_000

# Larger partitions are merged in chunks of this many edges.
MAX_BUFFERED_EDGES = 1_000_000


def connected_components(
    edges_df: DataFrame,
    src_col: str,
    dst_col: str,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node id) and that component's ``size``."""
    forest_df = build_star_forest(edges_df, src_col, dst_col, links_per_task)
    sizes_df = materialize_to_parquet(
        forest_df.groupBy("parent").agg((count("*") + 1).alias("size")), "components"
    )
    children_df = skew_aware_join(forest_df, sizes_df, ["parent"]).selectExpr(
        "child as node", "parent as component", "size"
    )
    return children_df.unionByName(
        sizes_df.selectExpr("parent as node", "parent as component", "size")
    )


def build_star_forest(
    edges_df: DataFrame,
    src_col: str,
    dst_col: str,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return an edge from each non-root node (``child``) to the smallest node in its component (``parent``)."""
    typed_edges_df = edges_df.select(
        col(src_col).cast("bigint").alias("child"),
        col(dst_col).cast("bigint").alias("parent"),
    )
    forest_df = checkpoint_df(
        _merge_within_partitions(typed_edges_df.filter("child != parent"))
    )
    num_partitions = forest_df.count() // links_per_task + 1
    while not _is_star_forest(forest_df):
        # Merging leaves each child at most one edge per partition, so this shuffle has no hot keys.
        forest_df = checkpoint_df(
            _merge_within_partitions(
                _link_to_grandparents(forest_df).repartition(num_partitions, "child")
            )
        )
    return forest_df


def find_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root[root], root):
            root = root[root]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root][is_child]


def _link_to_grandparents(edges_df: DataFrame) -> DataFrame:
    grandparents_df = (
        edges_df.groupBy("child")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("child", "parent")
    )
    joined_df = skew_aware_join(
        edges_df,
        materialize_to_parquet(grandparents_df, "grandparents"),
        ["parent"],
        "left",
    )
    return joined_df.select("child", coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child has degree one, counting both incoming and outgoing edges."""
    endpoints_df = edges_df.select(
        posexplode(array("child", "parent")).alias("side", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees_df.filter("side = 0 and links > 1").isEmpty()


def _merge_within_partitions(edges_df: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < MAX_BUFFERED_EDGES
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            )
            yield pa.record_batch(
                list(find_spanning_edges(*endpoints)), ["child", "parent"]
            )

    return edges_df.mapInArrow(merge_partition, "child bigint, parent bigint")
