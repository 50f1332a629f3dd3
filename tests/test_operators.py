"""Tests that joins, rankings and row keys stay exact and keep partitions balanced under skew."""

from collections import Counter
from itertools import pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from stargrove.operators import joins, skew
from stargrove.operators.joins import skew_aware_join, skew_join
from stargrove.operators.pairs import aggregate_pair_metrics, get_worst_pairs
from stargrove.operators.ranking import (
    median_per_group,
    nth_smallest,
    with_previous_value,
    with_value_range,
)
from stargrove.operators.skew import find_hot_keys, number_duplicates, with_row_key
from stargrove.runtime import bounded
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.session import session_settings
from tests.helpers import assert_same_rows, to_sorted_rows


def make_skewed_keys(size, seed):
    rng = Random(seed)
    return [0 if i % 3 == 0 else rng.randrange(1, 60) for i in range(size)]


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling auto-broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("broadcast_rows", [10, 1000])
def test_skew_aware_join_matches_inner_join_and_distributes_hot_key(
    spark, monkeypatch, as_if_large, broadcast_rows
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 40)
    facts = [
        (key, i) for i, key in enumerate([*make_skewed_keys(3000, 1), *[None] * 100])
    ]
    lookup = [(key, f"name {key}") for key in (None, 0, *range(50))]

    joined_df = skew_aware_join(
        create_local_dataframe(spark, facts, "key int, no int"),
        create_local_dataframe(spark, lookup, "key int, name string"),
        ["key"],
    )

    expected = [
        (k, i, name) for k, i in facts for key, name in lookup if k == key is not None
    ]
    assert_same_rows(joined_df, expected)
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_many_to_many_skew_join_matches_inner_join_and_distributes_hot_key(
    spark, monkeypatch, as_if_large, broadcast_rows
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 12)
    left = [(key, i % 2) for i, key in enumerate(make_skewed_keys(400, 1))]
    right = [(key, i % 5) for i, key in enumerate(make_skewed_keys(200, 2))]

    joined_df = skew_join(
        create_local_dataframe(spark, left, "key int, a int"),
        create_local_dataframe(spark, right, "key int, b int"),
        ["key"],
    )

    assert_same_rows(
        joined_df, [(k, a, b) for k, a in left for key, b in right if k == key]
    )
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_skew_aware_left_join_keeps_unmatched_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", broadcast_rows)
    facts_df = create_local_dataframe(spark, [(1,), (2,), (None,)], "key int")
    joined_df = skew_aware_join(
        facts_df,
        create_local_dataframe(spark, [(1, "a")], "key int, name string"),
        ["key"],
        "left",
    )
    assert to_sorted_rows(joined_df) == [(1, "a"), (2, None), (None, None)]


def test_pair_reports_avoid_cartesian_product_on_hot_key(spark):
    num_rows = 60_000
    is_tree = col("id") < num_rows
    predictions_df = spark.range(2 * num_rows).select(
        lit(1).alias("run_id"),
        lit("hot").alias("review_id"),
        when(is_tree, "dt").otherwise("rf").alias("model"),
        lit(1.0).alias("actual"),
        when(is_tree, 2.0)
        .otherwise(1 + 4 * (col("id") - num_rows) / num_rows)
        .alias("prediction"),
    )

    totals = aggregate_pair_metrics(predictions_df).first()
    assert (totals.n_pairs, totals.rf_wins) == (
        num_rows * num_rows,
        num_rows * num_rows // 4,
    )
    assert totals.dt_wins == num_rows * (3 * num_rows // 4 - 1)
    assert [row.pred_rf for row in get_worst_pairs(predictions_df).collect()] == [
        pytest.approx(5 - 4 / num_rows)
    ] * 20


def test_hot_key_count_does_not_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 5)
    df = create_local_dataframe(spark, zip(make_skewed_keys(3000, 1)), "key int")
    assert to_sorted_rows(find_hot_keys(df, ["key"], least_rows=2)) == [(0, 1000)]


def test_number_duplicates_distributes_work_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 7)
    keys = [*[0] * 2000, *[None] * 14, *make_skewed_keys(100, 1)]
    numbered_df = number_duplicates(
        create_local_dataframe(spark, zip(keys), "key int"), tasks=8
    )

    assert_same_rows(
        numbered_df, [(k, i + 1) for k, n in Counter(keys).items() for i in range(n)]
    )
    assert largest_task_share(numbered_df) < 0.3


def test_duplicates_get_unique_row_keys_independent_of_other_rows(spark):
    def get_keyed_rows(num_extra_rows, num_partitions):
        df = spark.range(num_extra_rows).select(
            (col("id") % 110_000).cast("string").alias("line")
        )
        df = df.union(
            create_local_dataframe(spark, zip(lines), "line string")
        ).repartition(num_partitions)
        keyed_df = with_row_key(
            df.withColumn("source", col("line")), "source", num_partitions
        )
        return to_sorted_rows(keyed_df.filter(col("line").isin(*set(lines))))

    lines = ["once", "twice", "twice", *["four times"] * 4, *["often"] * 500]
    keyed_rows = get_keyed_rows(num_extra_rows=0, num_partitions=1)
    assert Counter(line for line, _ in set(keyed_rows)) == Counter(lines)
    assert keyed_rows == get_keyed_rows(num_extra_rows=440_000, num_partitions=7)


def test_median_per_group_is_exact(spark):
    rng = Random(4)
    rows = [
        (key, rng.choice([2.0, -0.0, rng.uniform(-9, 9)]))
        for key in make_skewed_keys(900, 1)
    ]
    groups = {key: [value for k, value in rows if k == key] for key, _ in rows}

    result_df = median_per_group(
        create_local_dataframe(spark, rows, "key int, value double"), ["key"], "value"
    )
    assert_same_rows(
        result_df,
        [(key, len(values), median(values)) for key, values in groups.items()],
    )


def test_with_previous_value_crosses_range_boundaries(spark):
    rng = Random(5)
    rows = sorted(
        (key, rng.randrange(99), i) for i, key in enumerate(make_skewed_keys(900, 1))
    )
    ranged_df = with_value_range(
        create_local_dataframe(spark, rows, "key int, time int, no int"), "time"
    )

    result_df = with_previous_value(
        ranged_df, ["key"], ["time", "no"], col("no")
    ).select("no", "previous")
    previous_by_id = {
        row[2]: prev_row[2] for prev_row, row in pairwise(rows) if prev_row[0] == row[0]
    }
    assert_same_rows(result_df, [(i, previous_by_id.get(i)) for i in range(900)])


def test_nth_smallest_handles_ties_and_full_bigint_range(spark):
    values = sorted(
        [-(2**63), 2**63 - 1, *make_skewed_keys(100, 1), *range(10**12, 10**12 + 3000)]
    )
    df = create_local_dataframe(spark, zip(values), "value bigint")
    ranks = [1, 20, 2000, len(values)]

    actual = nth_smallest(df, "value", [*ranks, len(values) + 1])
    assert actual == [*(values[rank - 1] for rank in ranks), None]
