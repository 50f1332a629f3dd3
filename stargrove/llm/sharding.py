"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is
needed. Resizing from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from stargrove.operators.skew import get_shuffle_partitions
from stargrove.runtime.storage import scratch_table
from stargrove.sources.reports import replace_folder

# Slots are assigned per hash range. The range offsets are broadcast, so cap the number of ranges.
MAX_HASH_RANGES = 2**20
_HASH_RANGES_PER_PARTITION = 8
# Multiplier of the 64-bit linear congruential generator specified by the algorithm.
_MULTIPLIER = 2862933555777941757
# Grouping keys for identical rows within one input partition.
_DUPLICATE_GROUP_KEYS = ["shard", "row_hash", "split_no"]


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard id from 0 to ``num_shards - 1``."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        state = state * np.uint64(_MULTIPLIER) + np.uint64(1)
        target = (shard_ids[active_idx] + 1) * (
            2.0**31 / ((state >> np.uint64(33)) + np.uint64(1))
        )
        in_range = target < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = target[in_range]
    return shard_ids


def shard_for_key(key_col: str, num_shards: int) -> Column:
    """Return each key's shard. Keys are hashed as strings, so widening their type moves no rows."""
    if not 1 <= num_shards <= MAX_HASH_RANGES:
        raise ValueError(
            f"the number of shards must lie between 1 and {MAX_HASH_RANGES}"
        )

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(col(key_col).cast("string")))


def assign_shards(df: DataFrame, key_col: str, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within each shard.

    Slots are ordered by the hash of the whole row, giving each shard a deterministic pseudorandom
    order regardless of how many rows share a key. No task processes an entire shard: hash ranges
    are indexed independently and only their row counts are combined. Identical rows are counted and
    indexed per input partition. The input is computed, materialized and shuffled once.

    Rows with equal keys, including null, share a shard. Identical rows get consecutive slots.
    Existing ``shard`` or ``slot`` columns are replaced. Empty input produces an empty result.
    """
    num_ranges = min(
        _HASH_RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_HASH_RANGES,
    )
    sharded = scratch_table(
        df.select(
            struct("*").alias("row"), shard_for_key(key_col, num_shards).alias("shard")
        )
        .withColumn("row", col("row").dropFields("shard", "slot"))
        .withColumn("row_hash", xxhash64(to_json("row", {"timeZone": "UTC"})))
        .withColumn("split_no", spark_partition_id())
    )
    prefix_bits = max((num_ranges // num_shards).bit_length() - 1, 1)
    hash_range = shiftright("row_hash", 64 - prefix_bits).alias("stretch")
    range_counts = sharded.groupBy("shard", hash_range).count()
    offsets = range_counts.select(
        "shard",
        "stretch",
        _count_preceding_rows(["shard"], ["stretch"]).alias("offset"),
    )
    first_slot = col("offset") + _count_preceding_rows(
        ["shard", "stretch"], ["row_hash", "split_no"]
    )
    first_slots = (
        sharded.groupBy(*_DUPLICATE_GROUP_KEYS, hash_range)
        .count()
        .join(broadcast(offsets), ["shard", "stretch"])
        .select(*_DUPLICATE_GROUP_KEYS, first_slot.alias("first_slot"))
    )
    duplicate_rank = row_number().over(
        Window.partitionBy(*_DUPLICATE_GROUP_KEYS).orderBy("shard")
    )
    slot = (col("first_slot") + duplicate_rank - 1).alias("slot")
    return sharded.join(first_slots.hint("shuffle_hash"), _DUPLICATE_GROUP_KEYS).select(
        "row.*", "shard", slot
    )


def find_reassigned_rows(
    df: DataFrame, key_col: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": shard_for_key(key_col, num_shards),
        "new_shard": shard_for_key(key_col, new_num_shards),
    }
    return df.withColumns(shard_columns).filter(col("shard") != col("new_shard"))


def write_shards(df: DataFrame, key_col: str, num_shards: int, output_dir: str) -> str:
    """Write rows and slots to ``<output_dir>/shards``, partitioned by shard; return that path."""
    return replace_folder(
        assign_shards(df, key_col, num_shards), output_dir, "shards", by=["shard"]
    )


def _count_preceding_rows(partition_by: list[str], order_by: list[str]) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    ) - col("count")
