"""Save and load regression models using the ``model_nodes`` and ``model_slots`` tables."""

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stargrove.runtime.bounded import collect_at_most, create_local_dataframe
from stargrove.settings import MAX_NUM_FEATURES
from stargrove.sources.reports import replace_folder
from stargrove.sources.tables import SCHEMAS, read_table
from stargrove.trees.model import LEAF, MOST_NODES, Forest, Node, Tree


def load_models(spark: SparkSession, folder: str) -> dict[str, Forest]:
    """Load all models in a folder, keyed by name. They share one set of slot weights."""
    slots = collect_at_most(
        read_table(spark, folder, "model_slots"), MAX_NUM_FEATURES, "slots"
    )
    slots = slots.sort_by("slot")
    if not np.array_equal(slots["slot"].to_numpy(), np.arange(slots.num_rows)):
        raise ValueError(f"the slots in {folder} must count from 0 without gaps")
    weights = slots["weight"].to_numpy()

    nodes = collect_at_most(
        read_table(spark, folder, "model_nodes"), MOST_NODES, "tree nodes"
    )
    nodes_by_tree = defaultdict(dict)
    for model, tree_no, node_no, slot, threshold, value in zip(
        *nodes.to_pydict().values()
    ):
        # A null threshold becomes NaN. ``feature <= NaN`` is always false, so every row goes right.
        split = (
            () if slot is None else (slot, math.nan if threshold is None else threshold)
        )
        nodes_by_tree[model, tree_no][node_no] = Node(node_no, [value], *split)

    trees_by_model = defaultdict(list)
    for (model, tree_no), tree_nodes in sorted(nodes_by_tree.items()):
        if not _is_valid_tree(tree_nodes, len(weights)):
            raise ValueError(
                f"tree {tree_no} of {model} in {folder} lacks a node or a slot"
            )
        trees_by_model[model].append(Tree.of(tree_no, tree_nodes.values()))
    return {model: Forest(trees, weights) for model, trees in trees_by_model.items()}


def save_forest(spark: SparkSession, folder: str, name: str, forest: Forest) -> None:
    """Save a regression model under ``name`` in the format read by :func:`load_models`."""
    nodes = [
        (
            name,
            tree.tree_no,
            node_no,
            *((None, None) if slot == LEAF else (slot, threshold)),
            value,
        )
        for tree in forest.trees
        for node_no, slot, threshold, (value,) in zip(
            tree.node_no.tolist(),
            tree.slot.tolist(),
            tree.threshold.tolist(),
            tree.value.tolist(),
        )
    ]
    save_model_tables(
        folder,
        create_local_dataframe(spark, nodes, SCHEMAS["model_nodes"]).coalesce(1),
        create_local_dataframe(
            spark, enumerate(forest.weights.tolist()), SCHEMAS["model_slots"]
        ).coalesce(1),
    )


def save_model_tables(folder: str, nodes_df: DataFrame, slots_df: DataFrame) -> None:
    """Save models that are already in table form."""
    replace_folder(nodes_df, folder, "model_nodes.parquet")
    replace_folder(slots_df, folder, "model_slots.parquet")


def _is_valid_tree(nodes: Mapping[int, Node], num_features: int) -> bool:
    splits = [node for node in nodes.values() if node.slot != LEAF]
    required_nodes = {1} | {
        2 * node.node_no + side for node in splits for side in (0, 1)
    }
    return required_nodes <= nodes.keys() and all(
        0 <= node.slot < num_features for node in splits
    )
