"""Utilities for handling data skew caused by large files, hot keys or duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from stargrove.runtime.bounded import collect_at_most
from stargrove.runtime.buckets import materialize_bucketed

MOST_HOT_KEYS = 100_000
COPIES_PER_CHUNK = 10_000
# Input splits are hashed into buckets, so use several buckets per split to reduce collisions.
BUCKETS_PER_SPLIT = 4


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(df: DataFrame) -> int:
    """Return the larger of a scan's partition count and the cluster's core count."""
    return max(df.rdd.getNumPartitions(), get_core_count(df.sparkSession))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, get_core_count(spark))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores; leave larger scans unchanged."""
    num_cores = get_core_count(df.sparkSession)
    return df.repartition(num_cores, key) if task_count(df) < 2 * num_cores else df


def find_hot_keys(rows: DataFrame, keys: Sequence[str], least_rows: int) -> DataFrame:
    """Eagerly compute hot keys and their ``key_rows`` counts, returned with a broadcast hint.

    Among keys with at least ``least_rows`` rows, a hot key accounts for at least
    ``1 / MOST_HOT_KEYS`` of those rows, which caps the result at ``MOST_HOT_KEYS`` keys.
    """
    key_rows = col("key_rows")
    candidates = (
        rows.groupBy(*keys)
        .agg(count("*").alias("key_rows"))
        .filter(key_rows >= least_rows)
    )
    hot_keys = candidates.filter(
        key_rows >= candidates.agg(F.sum(key_rows) / MOST_HOT_KEYS).scalar()
    )
    collected_keys = collect_at_most(hot_keys, MOST_HOT_KEYS, "hot keys")
    return broadcast(rows.sparkSession.createDataFrame(collected_keys, hot_keys.schema))


def count_duplicates(rows: DataFrame) -> DataFrame:
    """One row for each set of identical rows, with their number as ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def number_duplicates(rows: DataFrame, tasks: int) -> DataFrame:
    """Add ``copy_no``, which counts identical rows from 1.

    The copies are collapsed before the shuffle and made again in chunks that many tasks share, so
    no task ever holds all copies of a row, as it would in a window.
    """
    chunk_starts = sequence(lit(1), "copies", lit(COPIES_PER_CHUNK))
    chunks = count_duplicates(rows).withColumn("first_copy", explode(chunk_starts))
    last_copy = least(col("first_copy") + (COPIES_PER_CHUNK - 1), "copies")
    return (
        chunks.repartition(tasks, *chunks.columns)
        .withColumn("copy_no", explode(sequence("first_copy", last_copy)))
        .drop("copies", "first_copy")
    )


def with_row_key(rows: DataFrame, source_col: str, splits: int) -> DataFrame:
    """Replace ``source_col``, from which the other columns derive, with a ``row_key`` for sampling.

    The key is a hash of the source, rehashed with the copy number for subsequent duplicates. Each
    duplicate is thus sampled independently, and keys do not depend on file layout or other rows.

    ``splits`` is the approximate number of input splits. Rows are materialized once, bucketed by
    split. Only hashes are shuffled, to count duplicates in preceding splits. With
    ``BUCKETED_JOIN_CONF``, those counts join back without shuffling the rows, regardless of size.
    """
    key_exprs = {"split_no": spark_partition_id(), "row_key": xxhash64(source_col)}
    keyed_df = rows.withColumns(key_exprs).drop(source_col)
    bucketed_df = materialize_bucketed(keyed_df, "split_no", BUCKETS_PER_SPLIT * splits)
    running_count = F.sum("count").over(
        Window.partitionBy("row_key").orderBy("split_no")
    )
    counts = bucketed_df.groupBy(*key_exprs).count()
    offsets = counts.select(
        *key_exprs, (running_count - col("count")).alias("before")
    ).filter("before > 0")

    split_row_number = row_number().over(
        Window.partitionBy(*key_exprs).orderBy("row_key")
    )
    rehashed_key = when(col("copy_no") > 1, xxhash64("row_key", "copy_no"))
    return (
        bucketed_df.join(offsets, list(key_exprs), "left")
        .withColumn("copy_no", zeroifnull("before") + split_row_number)
        .select(
            *rows.drop(source_col).columns,
            coalesce(rehashed_key, "row_key").alias("row_key"),
        )
    )
