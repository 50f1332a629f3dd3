"""Training specification: model type, features and random sampling."""

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from stargrove.functions.draws import POISSON_CDF
from stargrove.functions.stars import STARS
from stargrove.settings import Settings

# A row's count in a bootstrap sample is the number of these thresholds that its hash exceeds.
_POISSON_THRESHOLDS = np.array([int(prob * 2**64) for prob in POISSON_CDF], np.uint64)
_NUM_COMMON_THRESHOLDS = 4


class SlotSamplingParams(NamedTuple):
    """Per-node feature sampling parameters: a slot is selected if ``key * multiplier >= bar``."""

    multiplier: np.ndarray
    bar: np.ndarray


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model trained on the features ``count * weights[slot]``.

    A random forest uses a bootstrap sample of rows per tree and a random subset of slots per split;
    otherwise the model is a single tree trained without sampling. With ``class_weights`` it
    classifies whole-star ratings. With ``parts`` it trains only on rows in those parts.
    """

    weights: np.ndarray
    settings: Settings
    random_forest: bool
    class_weights: Mapping[int, float] | None = None
    parts: Sequence[int] | None = None
    first_tree: int = 0

    def tree_numbers(self) -> range:
        """Return the tree numbers to train. Sampling depends only on the seed and tree number."""
        num_trees = self.settings.num_trees if self.random_forest else 1
        return range(self.first_tree, self.first_tree + num_trees)

    def slots_per_split(self) -> int:
        """Return the number of candidate slots per split.

        A single tree uses all usable slots. A forest uses a third of them for regression, or the
        square root of their count for classification.
        """
        num_usable = int(np.count_nonzero(self.weights))
        if not self.random_forest:
            return num_usable
        return math.ceil(
            num_usable / 3 if self.class_weights is None else math.sqrt(num_usable)
        )

    @cached_property
    def slot_keys(self) -> np.ndarray:
        """A unique random odd 32-bit key for each usable slot, and 0 for zero-weight slots."""
        base_keys = self._random(0, 1).choice(2**31, len(self.weights), replace=False)
        return np.where(self.weights != 0, 2 * base_keys + 1, 0).astype(np.uint32)

    def slot_draws(self, tree_no: int, node_nos: Sequence[int]) -> SlotSamplingParams:
        """Derive each node's slot sampling parameters from the seed, tree number and node number.

        Multiplying the keys permutes their order, and the threshold selects exactly
        ``slots_per_split`` of them, so each subset can be sent to the tasks as two numbers.
        """
        subset_size = self.slots_per_split()
        if not (self.random_forest and subset_size):
            return SlotSamplingParams(*np.ones((2, len(node_nos)), np.uint32))
        node_keys = (
            f"{self.settings.seed}:{tree_no}:{node_no}".encode() for node_no in node_nos
        )
        digests = b"".join(
            hashlib.blake2b(key, digest_size=4).digest() for key in node_keys
        )
        multiplier = np.frombuffer(digests, "<u4") | 1
        permuted_keys = multiplier[:, None] * self.slot_keys
        permuted_keys.partition(-subset_size, axis=1)
        return SlotSamplingParams(multiplier, permuted_keys[:, -subset_size].copy())

    def candidate_slots(self, tree_no: int, node_no: int) -> np.ndarray:
        """Return the candidate slots for one node's split."""
        multiplier, threshold = self.slot_draws(tree_no, [node_no])
        return np.flatnonzero(self.slot_keys * multiplier >= threshold)

    def times_drawn(
        self, tree_no: int, row_keys: np.ndarray, parts: np.ndarray
    ) -> np.ndarray:
        """Return how many times each row appears in the tree's sample. Row keys must be hashes."""
        sample_counts = np.ones(len(row_keys), np.int64)
        if self.random_forest:
            multiplier = self._random(tree_no, 0).integers(
                2**64, dtype=np.uint64
            ) | np.uint64(1)
            sample_counts = _count_thresholds_below(row_keys * multiplier)
        if self.parts is None:
            return sample_counts
        # kind="sort" compares a few values directly, whereas the default builds a lookup table.
        return sample_counts * np.isin(parts, self.parts, kind="sort")

    def statistics(self, labels: np.ndarray) -> np.ndarray:
        """Return per-row statistics: ``(1, label)`` for regression, or a one-hot class vector."""
        if self.class_weights is None:
            return np.stack([np.ones_like(labels), labels])
        return np.equal.outer(STARS, labels).astype(float)

    def estimate(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and mean label (or class probabilities) of each statistics column."""
        if self.class_weights is None:
            weight, totals = sums[0], sums[1:]
        else:
            totals = sums * np.array(
                [[self.class_weights.get(star, 0.0)] for star in STARS]
            )
            weight = totals.sum(axis=0)
        return weight, totals / np.where(weight > 0, weight, 1.0)

    def _random(self, tree_no: int, stream: int) -> np.random.Generator:
        return np.random.default_rng([tree_no, stream, self.settings.seed % 2**64])


def _count_thresholds_below(hashes: np.ndarray) -> np.ndarray:
    """Count the Poisson thresholds below each hash.

    Direct comparison is faster than binary search, and few hashes exceed all the common thresholds.
    """
    counts = sum(
        (hashes > threshold).view(np.int8)
        for threshold in _POISSON_THRESHOLDS[:_NUM_COMMON_THRESHOLDS]
    )
    tail_indices = np.flatnonzero(counts == _NUM_COMMON_THRESHOLDS)
    counts[tail_indices] = np.searchsorted(_POISSON_THRESHOLDS, hashes[tail_indices])
    return counts.astype(np.int64)
