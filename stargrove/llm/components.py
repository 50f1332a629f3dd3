"""Connected components of a graph whose nodes are 64-bit integers.

Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is repeatedly merged into
the minimum of itself and its neighbours under a random ordering. Each iteration removes a constant
fraction of the nodes in expectation, regardless of path length or component size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by, when, xxhash64

from stargrove.operators.joins import skew_aware_join
from stargrove.runtime.storage import scratch_table

EDGE_SCHEMA = "node bigint, other bigint"
# Approximate number of edges a task buffers before emitting their spanning forest.
LINKS_AT_ONCE = 2**20


def build_spanning_edges(adjacency_df: DataFrame, order: int = 0) -> DataFrame:
    """Reduce adjacency lists (``node``, ``others``) to a sparse edge list with equal connectivity.

    Each task reduces its input to star graphs, so the pairs in a dense component are never
    materialized as rows. A star is centred on its minimum node in the random ordering seeded by
    ``order``, which lets a single iteration contract it.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            nodes, neighbours = batch.columns
            buffer.append(
                np.stack(
                    [
                        nodes.take(neighbours.value_parent_indices()),
                        neighbours.flatten(),
                    ]
                )
            )
            n_edges += buffer[-1].shape[1]
            if n_edges >= LINKS_AT_ONCE:
                yield _build_star_edges(np.hstack(buffer), order)
                buffer, n_edges = [], 0
        if n_edges:
            yield _build_star_edges(np.hstack(buffer), order)

    return adjacency_df.select("node", "others").mapInArrow(
        reduce_partition, EDGE_SCHEMA
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with a ``label`` that identifies its component."""
    edges_df, label_maps = scratch_table(edges_df), []
    while not edges_df.isEmpty():
        adjacency_df = edges_df.hint("rebalance", "node").withColumn(
            "others", array("other")
        )
        # Use each ordering twice so the second iteration merges stars built by different tasks.
        order = len(label_maps) // 2
        stars_df = scratch_table(build_spanning_edges(adjacency_df, order))
        label_maps.append(scratch_table(_find_min_neighbours(stars_df, order)))
        contracted_df = _relabel(
            _relabel(stars_df, "node", label_maps[-1]), "other", label_maps[-1]
        )
        edges_df = scratch_table(contracted_df.filter(col("node") != col("other")))

    labels = label_maps.pop() if label_maps else edges_df.toDF("node", "label")
    for label_map in reversed(label_maps):
        labels = scratch_table(_relabel(label_map, "label", labels))
    return labels


def _find_min_neighbours(edges_df: DataFrame, order: int) -> DataFrame:
    def hash_node(col_name: str) -> Column:
        return xxhash64(col(col_name).bitwiseXOR(order))

    min_node = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    endpoints_df = edges_df.select(
        min_node.alias("label"), explode(array("node", "other")).alias("node")
    )
    return endpoints_df.groupBy("node").agg(
        min_by("label", hash_node("label")).alias("label")
    )


def _relabel(rows: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``col_name`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = skew_aware_join(
        rows, labels.toDF(col_name, "new_label"), [col_name], "left"
    )
    return joined_df.withColumn(col_name, coalesce("new_label", col_name)).select(
        *rows.columns
    )


def _build_star_edges(edges: np.ndarray, order: int) -> pa.RecordBatch:
    """Connect each node in a 2 x n edge array to the lowest-hash node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    # Use seed 42 to match Spark's ``xxhash64``.
    hashes = [
        xxhash.xxh64_intdigest(node, 42) for node in (nodes ^ order).view("V8").tolist()
    ]
    sort_indices = np.argsort(np.array(hashes, np.uint64).view(np.int64))
    nodes, endpoints, parent = (
        nodes[sort_indices],
        np.argsort(sort_indices)[endpoints],
        np.arange(len(nodes)),
    )
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[parent[is_leaf]]], ["node", "other"])
