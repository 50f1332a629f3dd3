"""Trained trees and forests."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from stargrove.functions.stars import STARS
from stargrove.trees.blocks import CountBlock, decode_counts, decode_slots

# Sentinel slot value that marks a leaf node.
LEAF = -1
# Models are collected and broadcast, so their size is limited.
MOST_NODES = 4_000_000
# A tree with more splits than this is traversed level by level rather than split by split.
_FEW_SPLITS_THRESHOLD = 512


class Node(NamedTuple):
    """Node ``n`` routes a row to ``2n`` if its feature is at most the threshold, else ``2n + 1``."""

    node_no: int
    value: Sequence[float]
    slot: int = LEAF
    threshold: float = math.nan
    gain: float = 0.0


class TraversalStep(NamedTuple):
    """Each row's node index before and after one level, and the rows containing their split slot."""

    before: np.ndarray
    after: np.ndarray
    holders: np.ndarray


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel arrays of node fields, sorted by node number."""

    tree_no: int
    node_no: np.ndarray
    value: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, tree_no: int, nodes: Iterable[Node]) -> "Tree":
        """Build a tree from the given nodes."""
        return cls(tree_no, *map(np.array, zip(*sorted(nodes))))

    @property
    def depth(self) -> int:
        """The number of edges from the root to the deepest node."""
        return int(self.node_no[-1]).bit_length() - 1

    def pruned(self, max_depth: int) -> "Tree":
        """Return a copy pruned to ``max_depth``, equivalent to training with that limit."""
        keep_mask = self.node_no < 2 ** (max_depth + 1)
        can_split = self.node_no < 2**max_depth
        slot = np.where(can_split, self.slot, LEAF)
        columns = (
            self.node_no,
            self.value,
            slot,
            self.threshold,
            self.gain * can_split,
        )
        return Tree(self.tree_no, *(column[keep_mask] for column in columns))

    def moves(self, block: CountBlock, weights: np.ndarray) -> Iterator[TraversalStep]:
        """Traverse the tree level by level, yielding each row's index into the node arrays.

        All rows first take the default (zero-feature) branch; the few that contain their node's
        split slot are then corrected.
        """
        is_split = self.slot != LEAF
        node_indices = np.arange(len(self.node_no))
        left_child = np.searchsorted(self.node_no, 2 * self.node_no)

        def select_child(
            parents: np.ndarray, features: np.ndarray | float
        ) -> np.ndarray:
            return left_child[parents] + np.where(
                features <= self.threshold[parents], 0, 1
            )

        default_next = np.where(is_split, select_child(node_indices, 0.0), node_indices)
        before = np.zeros(block.size, np.intp)
        for depth in range(self.depth):
            level_mask = self.node_no >> depth == 1
            bins, sizes, rows = block.select(
                np.unique(self.slot[is_split & level_mask])
            )
            bins = np.repeat(bins, sizes)
            matches = np.flatnonzero(self.slot[before[rows]] == decode_slots(bins))
            matched_rows, bins = rows[matches], bins[matches]
            after = default_next[before]
            after[matched_rows] = select_child(
                before[matched_rows], decode_counts(bins) * weights[decode_slots(bins)]
            )
            yield TraversalStep(before, after, matched_rows)
            before = after

    def leaves(self, block: CountBlock, weights: np.ndarray) -> np.ndarray:
        """Return the array index of the leaf that each row reaches."""
        splits = np.flatnonzero(self.slot != LEAF)
        if len(splits) <= _FEW_SPLITS_THRESHOLD:
            return self._leaves_by_split(block, weights, splits)
        node_indices = np.zeros(block.size, np.intp)
        for step in self.moves(block, weights):
            node_indices = step.after
        return node_indices

    def _leaves_by_split(
        self, block: CountBlock, weights: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        """Find leaves split by split, visiting only rows whose count selects the non-default branch.

        Between splits, each row is assigned the leaf it would reach if all further slots were zero.
        """
        slot = self.slot[splits]
        threshold = self.threshold[splits]
        left = np.searchsorted(self.node_no, 2 * self.node_no[splits])
        default_left = threshold >= 0
        default_leaf = np.arange(len(self.node_no))
        default_leaf[splits] = left + ~default_left
        for _ in range(self.depth.bit_length()):
            default_leaf = default_leaf[default_leaf]

        split, bin_no, end = block.bins_of(slot)
        goes_left = (
            decode_counts(block.bins[bin_no]) * weights[slot[split]] <= threshold[split]
        )
        # Features are monotonic in the count, so the non-default branch gets a slot's highest counts.
        first = end - np.bincount(
            split[goes_left != default_left[split]], minlength=len(splits)
        )
        updates = (
            *block.starts[[first, end]],
            default_leaf[splits],
            default_leaf[left + default_left],
        )
        leaf_indices = np.full(block.size, default_leaf[0])
        for start, stop, old_leaf, new_leaf in zip(
            *(column.tolist() for column in updates)
        ):
            if start < stop:
                rows = block.rows[start:stop].astype(np.intp)
                leaf_indices[rows.compress(leaf_indices.take(rows) == old_leaf)] = (
                    new_leaf
                )
        return leaf_indices


@dataclass(frozen=True)
class Forest:
    """An ensemble of averaged trees, with the slot weights that convert counts to features.

    A single tree is stored as a one-tree forest. A model trained on empty input has no trees.
    """

    trees: Sequence[Tree]
    weights: np.ndarray

    @property
    def depth(self) -> int:
        """The maximum depth across all trees."""
        return max((tree.depth for tree in self.trees), default=0)

    def pruned(self, num_trees: int, max_depth: int) -> "Forest":
        """Return a copy with fewer, shallower trees, equivalent to training with those limits."""
        return replace(
            self, trees=[tree.pruned(max_depth) for tree in self.trees[:num_trees]]
        )

    def predict(self, block: CountBlock) -> np.ndarray:
        """Predict the mean value or the class with the highest mean probability; NaN if no trees."""
        if not self.trees:
            return np.full(block.size, np.nan)
        total = sum(tree.value[tree.leaves(block, self.weights)] for tree in self.trees)
        if total.shape[1] == 1:
            return total[:, 0] / len(self.trees)
        return np.array(STARS, float)[total.argmax(axis=1)]

    def importances(self) -> dict[int, float]:
        """Return each used slot's feature importance as its fraction of the total split gain."""
        gains = np.zeros(len(self.weights))
        for tree in self.trees:
            np.add.at(gains, tree.slot[tree.slot != LEAF], tree.gain[tree.slot != LEAF])
        used_slots = np.flatnonzero(gains)
        return dict(
            zip(used_slots.tolist(), (gains[used_slots] / gains.sum()).tolist())
        )


class FitResult(NamedTuple):
    """A trained model and its training time in seconds."""

    forest: Forest
    seconds: float
