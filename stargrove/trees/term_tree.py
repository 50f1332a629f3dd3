"""Train a regression tree on unhashed terms using only aggregations.

Every term in the corpus is a split candidate at every node, so the label sums per node and term
stay in a distributed table. Only a few values per tree node are collected to the driver.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    stack,
    struct,
    zeroifnull,
)

from stargrove.functions.metrics import split_gain
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import materialize

MIN_GAIN = 1e-6
# Gains within this relative tolerance of the best gain count as ties.
TIE_TOLERANCE = 1e-9
# The tree is sent to tasks as arrays indexed by node number, which double in size with each level.
MAX_TERM_TREE_DEPTH = 14

TERM_TREE_SCHEMA = (
    "node_no int, depth int, n_rows bigint, mean_stars double, split_term string"
)


class _LabelStats(NamedTuple):
    """Row count and sum of star ratings."""

    n_rows: int
    total: float


def grow_term_tree(df: DataFrame, max_depth: int) -> DataFrame:
    """Train a tree that predicts ``stars`` from the presence of ``terms`` and return its nodes."""
    if max_depth > MAX_TERM_TREE_DEPTH:
        raise ValueError(f"a term tree is at most {MAX_TERM_TREE_DEPTH} deep")
    df = materialize(df.select("stars", array_distinct("terms").alias("terms")))
    root = _LabelStats(*df.agg(count("*"), F.sum("stars")).first())
    node_stats = {1: root} if root.n_rows else {}
    split_terms = {}
    assigned_df = df.withColumn("node_no", lit(1))
    sums_df = _sum_label_stats(_explode_term_labels(assigned_df, "n_rows", "total"))

    for _ in range(max_depth):
        sums_df = materialize(sums_df)
        smaller_children = {}
        for node_no, (term, right_stats) in _find_best_split_terms(
            sums_df, node_stats
        ).items():
            parent = node_stats[node_no]
            left = 2 * node_no
            right = 2 * node_no + 1
            node_stats[left] = _LabelStats(
                parent.n_rows - right_stats.n_rows, parent.total - right_stats.total
            )
            node_stats[right] = right_stats
            split_terms[node_no] = term
            smaller_children[node_no] = min(left, right, key=node_stats.get)
        if not smaller_children:
            break
        goes_right = array_contains(
            "terms", _lookup_by_node(split_terms, "string")
        ).cast("int")
        assigned_df = assigned_df.withColumn("node_no", 2 * col("node_no") + goes_right)
        sums_df = _compute_child_sums(assigned_df, sums_df, smaller_children)

    node_rows = [
        (
            node_no,
            node_no.bit_length() - 1,
            n_rows,
            total / n_rows,
            split_terms.get(node_no),
        )
        for node_no, (n_rows, total) in sorted(node_stats.items())
    ]
    return create_local_dataframe(df.sparkSession, node_rows, TERM_TREE_SCHEMA)


def _find_best_split_terms(
    sums_df: DataFrame, node_stats: Mapping[int, _LabelStats]
) -> dict[int, tuple[str, _LabelStats]]:
    """Return the best split term and its label stats for each node with gain above ``MIN_GAIN``."""
    parent_stats = _lookup_by_node(node_stats, "array<double>")
    gain = split_gain(parent_stats[0], parent_stats[1], col("n_rows"), col("total"))
    best_gains = sums_df.groupBy("node_no").agg(zeroifnull(F.max(gain))).collect()
    gain_thresholds = {
        no: best * (1 - TIE_TOLERANCE) for no, best in best_gains if best > MIN_GAIN
    }
    best_splits_df = (
        sums_df.filter(gain >= _lookup_by_node(gain_thresholds, "double"))
        .groupBy("node_no")
        .agg(F.min(struct("term", "n_rows", "total")))
    )
    return {
        no: (term, _LabelStats(*stats))
        for no, (term, *stats) in best_splits_df.collect()
    }


def _compute_child_sums(
    assigned_df: DataFrame, sums_df: DataFrame, smaller_children: Mapping[int, int]
) -> DataFrame:
    """Aggregate each smaller child, then subtract from its parent to get its sibling's sums."""
    parents = {child: [parent] for parent, child in smaller_children.items()}
    # Select rows with explode. A filter would be pushed down and repeat the tree traversal.
    smaller_df = assigned_df.withColumn(
        "node_no", explode(_lookup_by_node(parents, "array<int>"))
    )
    combined_df = _explode_term_labels(
        smaller_df, "small_rows", "small_total"
    ).unionByName(sums_df, True)

    smaller_child = _lookup_by_node(smaller_children, "int")
    child_stats = stack(
        lit(2),
        *(smaller_child, col("small_rows"), col("small_total")),
        smaller_child.bitwiseXOR(1),
        col("n_rows") - zeroifnull("small_rows"),
        col("total") - zeroifnull("small_total"),
    )
    return (
        _sum_label_stats(combined_df.filter(smaller_child.isNotNull()))
        .select("term", child_stats.alias("node_no", "n_rows", "total"))
        .filter(col("n_rows") > 0)
    )


def _explode_term_labels(df: DataFrame, count_col: str, total_col: str) -> DataFrame:
    stat_cols = lit(1).alias(count_col), col("stars").alias(total_col)
    return df.select("node_no", explode("terms").alias("term"), *stat_cols)


def _sum_label_stats(stats_df: DataFrame) -> DataFrame:
    keys = ["node_no", "term"]
    sum_exprs = [
        F.sum(name).alias(name) for name in stats_df.columns if name not in keys
    ]
    return stats_df.groupBy(*keys).agg(*sum_exprs)


def _lookup_by_node(values: Mapping[int, object], data_type: str) -> Column:
    """Look up a value by ``node_no``, or null if absent. Spark constant-folds the JSON array."""
    dense_values = [
        values.get(node_no) for node_no in range(max(values, default=0) + 1)
    ]
    return get(
        from_json(lit(json.dumps(dense_values)), f"array<{data_type}>"), "node_no"
    )
