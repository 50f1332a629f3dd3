"""Skew-aware joins that distribute hot keys across tasks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stargrove.operators.skew import (
    find_hot_keys,
    number_duplicates,
    get_shuffle_partitions,
)
from stargrove.runtime.bounded import broadcast_if_small
from stargrove.runtime.storage import materialize

# Target number of rows per salt value for a hot key in a lookup join.
ROWS_PER_SALT = 50_000
# A key with more rows than this on either side of a many-to-many join is hot.
HOT_KEY_ROWS = 256


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join distinct, possibly skewed fact rows to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise, fact rows with hot keys are salted, and only the
    lookup rows for those keys are replicated.
    """
    keys = list(keys)
    broadcast_df = broadcast_if_small(lookup_df)
    if broadcast_df is not None:
        return fact_df.join(broadcast_df, keys, how)
    hot_keys = find_hot_keys(fact_df, keys, ROWS_PER_SALT)
    num_salts = ceil(coalesce("key_rows", lit(1)) / ROWS_PER_SALT)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("salt", salt).drop("key_rows")

    return (
        with_salt(fact_df, _hash_salt(fact_df.columns, num_salts))
        .join(with_salt(lookup_df, _explode_salts(num_salts)), [*keys, "salt"], how)
        .drop("salt")
    )


def join_non_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """Return the inner join on non-skewed keys and each side's unjoined hot-key rows, if any.

    Hot-key rows include ``left_rows`` and ``right_rows``, the key's row count on each side.
    """
    keys = list(keys)
    is_left = col("is_left")
    hot_key_counts = (
        left.select(*keys, lit(True).alias("is_left"))
        .union(right.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
        )
        .filter(greatest("left_rows", "right_rows") > HOT_KEY_ROWS)
    )
    hot_keys = materialize(hot_key_counts)
    if hot_keys.isEmpty():
        return left.join(right, keys), None
    hot_keys = broadcast_if_small(hot_keys) or hot_keys
    non_skewed_df = left.join(hot_keys, keys, "anti").join(
        right.join(hot_keys, keys, "anti"), keys
    )
    return non_skewed_df, (left.join(hot_keys, keys), right.join(hot_keys, keys))


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join, salting hot keys on both sides to spread bounded-size tiles across tasks."""
    non_skewed_df, skewed_dfs = join_non_skewed_keys(left, right, keys)
    if skewed_dfs is None:
        return non_skewed_df

    def with_tile_ids(df: DataFrame, side: str, other_side: str) -> DataFrame:
        numbered_df = number_duplicates(df, get_shuffle_partitions(df.sparkSession))
        num_tiles, num_other_tiles = (
            floor(col(f"{name}_rows") / HOT_KEY_ROWS) + 1 for name in (side, other_side)
        )
        return (
            numbered_df.withColumn(
                f"{side}_tile", _hash_salt(numbered_df.columns, num_tiles)
            )
            .withColumn(f"{other_side}_tile", _explode_salts(num_other_tiles))
            .drop("left_rows", "right_rows", "copy_no")
        )

    skewed_left, skewed_right = skewed_dfs
    joined_tiles = with_tile_ids(skewed_left, "left", "right").join(
        with_tile_ids(skewed_right, "right", "left"), [*keys, "left_tile", "right_tile"]
    )
    return non_skewed_df.unionByName(joined_tiles.drop("left_tile", "right_tile"))


def _hash_salt(columns: Sequence[str], parts: Column) -> Column:
    # Hash the row's values so the salt is deterministic across task retries.
    return pmod(xxhash64(*columns), parts)


def _explode_salts(parts: Column) -> Column:
    return explode(sequence(lit(0), parts.cast("bigint") - 1))
