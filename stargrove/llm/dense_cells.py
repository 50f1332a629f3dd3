"""Connect similar fingerprints in oversized index cells without materializing every pair.

The cross product of a cell's entries and probes (the fingerprints that look it up) is split into
bounded-size tiles. A task flood-fills each tile, removing fingerprints from the candidate set once
they are visited. Denser components exhaust their candidates sooner, and emit one row per member.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stargrove.llm.components import EDGE_SCHEMA
from stargrove.operators.joins import skew_aware_join
from stargrove.operators.skew import get_shuffle_partitions
from stargrove.runtime.storage import scratch_table

# Approximate maximum number of entries per tile. The same limit applies to probes.
TILE_SIDE = 2**16

_DISTANCES_PER_BATCH = 2**17
_TILE_KEYS = ["cell", "entry_strip", "probe_strip"]


def connect_dense_cells(
    entries_df: DataFrame, probes_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting each probe to similar entries in its cell.

    Both inputs need ``cell`` and ``fingerprint`` columns. An edge's endpoints may only be connected
    transitively, through a path whose hops are each within Hamming distance ``max_distance``.
    """
    is_probe = col("is_probe")
    fingerprints_df = scratch_table(
        entries_df.select("cell", "fingerprint", lit(False).alias("is_probe")).union(
            probes_df.select("cell", "fingerprint", lit(True))
        )
    )
    strip_counts_df = fingerprints_df.groupBy("cell").agg(
        _strip_count(~is_probe).alias("entry_strips"),
        _strip_count(is_probe).alias("probe_strips"),
    )

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        return pa.table(
            list(flood_fill_edges(tile["fingerprint"].to_numpy(), max_distance)),
            ["node", "other"],
        )

    return (
        skew_aware_join(fingerprints_df, scratch_table(strip_counts_df), ["cell"])
        .withColumn("entry_strip", _assign_strips(~is_probe, col("entry_strips")))
        .withColumn("probe_strip", _assign_strips(is_probe, col("probe_strips")))
        .select(*_TILE_KEYS, "fingerprint")
        # Tiles are small but CPU-intensive, so prevent AQE from coalescing partitions by size.
        .repartition(get_shuffle_partitions(fingerprints_df.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(build_tile_edges, EDGE_SCHEMA)
    )


def flood_fill_edges(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a 2 x n edge array linking each component of similar fingerprints to its root."""
    unvisited = np.unique(fingerprints).view(np.uint64)
    edges = [np.empty((2, 0), np.uint64)]
    while len(unvisited):
        root = unvisited[0]
        queue = unvisited[:1]
        unvisited = unvisited[1:]
        while len(queue) and len(unvisited):
            batch_size = max(_DISTANCES_PER_BATCH // len(unvisited), 1)
            distances = np.bitwise_count(queue[:batch_size, None] ^ unvisited)
            queue = queue[batch_size:]
            if (is_close := distances.min(axis=0) <= max_distance).any():
                neighbours = unvisited[is_close]
                unvisited = unvisited[~is_close]
                queue = np.concatenate([queue, neighbours])
                edges.append(np.stack([neighbours, np.full_like(neighbours, root)]))
    return np.hstack(edges).view(np.int64)


def _strip_count(is_on_side: Column) -> Column:
    return floor(count_if(is_on_side) / TILE_SIDE) + 1


def _assign_strips(is_on_side: Column, n_strips: Column) -> Column:
    """Hash this side's rows to one strip each and replicate the other side's rows to all strips."""
    hashed_strip = array(pmod(xxhash64("fingerprint"), n_strips))
    all_strips = sequence(lit(0), n_strips - 1)
    return explode(when(is_on_side, hashed_strip).otherwise(all_strips))
