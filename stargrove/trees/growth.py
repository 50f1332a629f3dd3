"""State for level-wise tree growth: partial trees and the leaves that can still be split."""

import math
from collections import defaultdict
from collections.abc import Mapping
from itertools import batched

import numpy as np
from pyspark.sql import Row

from stargrove.trees.histograms import Frontier
from stargrove.trees.model import LEAF, MOST_NODES, Forest, Node, Tree
from stargrove.trees.spec import ModelSpec

# Wide levels are split into several frontiers so that each histogram fits in a task's memory.
SLOTS_PER_FRONTIER = 2**22
NODES_PER_FRONTIER = 2**15


class ForestBuilder:
    """Builds every model's trees level by level, each starting from a root with an unknown value."""

    def __init__(self, specs: Mapping[str, ModelSpec]) -> None:
        self._specs = specs
        tree_keys = [
            (model, tree_no)
            for model, spec in specs.items()
            for tree_no in spec.tree_numbers()
        ]
        self._nodes = {tree_key: {1: Node(1, [math.nan])} for tree_key in tree_keys}
        # Maps each open leaf to whether it is the larger of two siblings.
        self._open_leaves = {tree_key: {1: False} for tree_key in tree_keys}

    def take_frontiers(self) -> list[Frontier]:
        """Consume the open leaves and return them as frontiers; empty once all trees are complete."""
        if sum(map(len, self._nodes.values())) > MOST_NODES:
            raise ValueError(
                f"the models exceed {MOST_NODES:,} nodes; lower maxDepth or numTrees"
            )
        frontiers = []
        for (model, tree_no), leaves in sorted(self._open_leaves.items()):
            spec = self._specs[model]
            tree = self._tree(model, tree_no)
            batch_size = min(
                SLOTS_PER_FRONTIER // len(spec.weights), NODES_PER_FRONTIER
            )
            for node_no in batched(sorted(leaves), max(batch_size, 1)):
                sampling_params = spec.slot_draws(tree_no, node_no)
                is_larger = np.array([leaves[leaf] for leaf in node_no])
                frontiers.append(
                    Frontier(
                        model, spec, tree, np.array(node_no), sampling_params, is_larger
                    )
                )
        self._open_leaves = defaultdict(dict)
        return frontiers

    def apply(self, frontier: Frontier, split: Row) -> None:
        """Apply the best split to a frontier node, or finalize the node as a leaf."""
        tree_key = frontier.tree_key
        node_no = split.node_no
        if not split.weight:
            # Only a root can be empty, which happens when the tree's sample has no rows.
            del self._nodes[tree_key]
            return
        nodes = self._nodes[tree_key]
        max_depth = frontier.spec.settings.max_depth
        child_depth = frontier.tree.depth + 1
        if split.slot == LEAF or child_depth > max_depth:
            nodes[node_no] = Node(node_no, split.value)
            return
        nodes[node_no] = Node(
            node_no, split.value, split.slot, split.threshold, split.gain
        )
        for child_no, value in enumerate((split.left, split.right), 2 * node_no):
            nodes[child_no] = Node(child_no, value)
            if child_depth < max_depth:
                self._open_leaves[tree_key][child_no] = (
                    child_no % 2 == split.right_is_larger
                )

    def forest(self, model: str) -> Forest:
        """Build the forest for the given model."""
        trees = [
            self._tree(name, tree_no) for name, tree_no in self._nodes if name == model
        ]
        return Forest(trees, self._specs[model].weights)

    def _tree(self, model: str, tree_no: int) -> Tree:
        return Tree.of(tree_no, self._nodes[model, tree_no].values())
