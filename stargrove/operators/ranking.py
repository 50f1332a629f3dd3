"""Exact ranking and lag operators that avoid processing an entire group in one task."""

from collections.abc import Sequence
from functools import cache

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    percentile_approx,
    shiftright,
    struct,
    when,
)

from stargrove.operators.skew import get_shuffle_partitions
from stargrove.runtime.storage import materialize

RANGES_PER_PARTITION = 4
MAX_RANGES = 10_000
# A histogram collected to the driver has about 2 ** HISTOGRAM_BITS buckets.
HISTOGRAM_BITS = 10


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within every task before the shuffle, so a skewed group stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order`` values per key, using partial aggregation."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(max_by(values, struct(*order)).alias("latest"))
    return latest_df.select(*keys, "latest.*")


def with_value_range(df: DataFrame, value: str) -> DataFrame:
    """Add ``value_range``, the ascending index of the value's approximate quantile bucket.

    Boundaries are estimated once, eagerly. They affect load balancing only, not results.
    """
    num_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    probabilities = expr(
        f"array({', '.join(f'{i / num_ranges!r}D' for i in range(1, num_ranges))})"
    )
    bounds = df.agg(percentile_approx(value, probabilities, 4 * num_ranges)).first()[
        0
    ] or [0]
    splits = sorted({float("-inf"), *map(float, bounds), 0.0, float("inf")})
    return Bucketizer(splits=splits, inputCol=value, outputCol="value_range").transform(
        df
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value: str, count_col: str
) -> DataFrame:
    """Add cumulative sums of ``count_col`` to a histogram with one row per group and value.

    ``rows_below`` counts the group's rows with a smaller value; ``group_rows`` is the group total.
    Each value range is summed independently, so only range totals are shuffled to a single task.
    """
    ranged_df = with_value_range(materialize(counts), value)
    range_keys = [*keys, "value_range"]

    def sum_preceding(partition_cols: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return F.sum(count_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(count_col)

    range_totals = ranged_df.groupBy(*range_keys).agg(F.sum(count_col).alias(count_col))
    offsets = range_totals.select(
        *range_keys,
        sum_preceding(keys, "value_range").alias("range_offset"),
        F.sum(count_col).over(Window.partitionBy(*keys)).alias("group_rows"),
    )
    return (
        ranged_df.join(offsets, range_keys)
        .withColumn(
            "rows_below", col("range_offset") + sum_preceding(range_keys, value)
        )
        .drop("value_range", "range_offset")
    )


def median_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``n_rows`` and the exact ``median`` per group, even for high-cardinality values."""
    counts = df.groupBy(*keys, value).agg(count("*").alias("n_rows"))
    rows_below = col("rows_below")
    total = col("group_rows")
    is_middle_value = (2 * rows_below <= total) & (
        2 * (rows_below + col("n_rows")) >= total
    )
    return (
        with_cumulative_counts(counts, keys, value, "n_rows")
        .filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.max(total).alias("n_rows"), avg(value).alias("median"))
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``, the lag of the non-null expression ``value`` within each group.

    Requires a ``value_range`` derived from the first order column. The lag is computed within each
    range, then only the first and last rows of each range are combined to fill in the boundaries.
    """
    range_window = Window.partitionBy(*keys, "value_range").orderBy(*order)
    lagged_df = df.withColumns(
        {
            "previous": lag(value).over(range_window),
            "followed": lead(lit(True)).over(range_window),
        }
    )
    interior_range = when(
        col("previous").isNotNull() & col("followed"), col("value_range")
    )
    boundary_window = Window.partitionBy(*keys, interior_range).orderBy(*order)
    previous = coalesce("previous", lag(value).over(boundary_window))
    return lagged_df.withColumn("previous", previous).drop("followed")


def nth_smallest(df: DataFrame, value: str, ranks: Sequence[int]) -> list[int | None]:
    """Return the integer at each 1-based rank, or None if the rank exceeds the number of values.

    Refines a histogram until one value remains. A sort with a large limit would instead send
    that many rows from every partition to a single task.
    """
    agg_exprs = [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        count(value).alias("size"),
    ]

    @cache
    def collect_histogram(low: int, high: int) -> list[Row]:
        bucket_id = shiftright(
            value, max((high - low).bit_length() - HISTOGRAM_BITS, 0)
        )
        histogram_df = (
            df.filter(col(value).between(low, high)).groupBy(bucket_id).agg(*agg_exprs)
        )
        return sorted(histogram_df.collect())

    def find_value_at_rank(bucket: Row, rank: int) -> int:
        while bucket.low < bucket.high:
            for bucket in collect_histogram(bucket.low, bucket.high):
                if rank <= bucket.size:
                    break
                rank -= bucket.size
        return bucket.low

    root_bucket = df.agg(*agg_exprs).first()
    return [
        find_value_at_rank(root_bucket, rank) if rank <= root_bucket.size else None
        for rank in ranks
    ]
