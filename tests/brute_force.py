"""Plain Python reference implementations of the library's logic: slow, but easy to verify."""

import hashlib
import math
import re
from collections.abc import Collection, Iterable
from itertools import pairwise
from statistics import fmean

import numpy as np

from stargrove.trees.model import LEAF, Tree


def plain_unigrams(text: str, stop_words: Collection[str]) -> list[str]:
    """Split the text into lowercase tokens and remove stop words."""
    tokens = re.split(r"[\t-\r ]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return [token for token in tokens if token not in stop_words]


def plain_bigrams(text: str, stop_words: Collection[str]) -> list[str]:
    """Return the bigrams formed from adjacent unigrams."""
    return list(map(" ".join, pairwise(plain_unigrams(text, stop_words))))


def reference_terms(text: str, stop_words: Collection[str]) -> list[str]:
    """Return the unigrams followed by the bigrams."""
    return plain_unigrams(text, stop_words) + plain_bigrams(text, stop_words)


def reference_split_side(review_id: object) -> str:
    """Assign a review to train or test by id hash, using the default seed and train fraction."""
    digest = hashlib.md5(f"42:{review_id}".encode()).hexdigest()
    return "train" if int(digest[:8], 16) % 1000 < 800 else "test"


def whole_stars(prediction: float) -> float:
    """Round the prediction half up and clamp it to 1-5 stars."""
    return float(min(max(math.floor(prediction + 0.5), 1), 5))


def reference_metrics(
    actual_and_predicted: Iterable[tuple[float, float]],
) -> dict[str, float]:
    """Compute RMSE, MAE and the three accuracy metrics."""
    pairs = list(actual_and_predicted)
    rounded_pairs = [(actual, whole_stars(prediction)) for actual, prediction in pairs]
    return {
        "rmse": math.sqrt(fmean((a - p) ** 2 for a, p in pairs)),
        "mae": fmean(abs(a - p) for a, p in pairs),
        "rounded_accuracy": fmean(a == p for a, p in rounded_pairs),
        "within1_accuracy": fmean(abs(a - p) <= 1 for a, p in rounded_pairs),
        "bucket3_accuracy": fmean(
            (a <= 2, a <= 3) == (p <= 2, p <= 3) for a, p in rounded_pairs
        ),
    }


def decision_path(tree: Tree, features: np.ndarray) -> list[int]:
    """Return the node indices from root to leaf for a dense feature vector."""
    index_by_node = {node_no: index for index, node_no in enumerate(tree.node_no)}
    path = [index_by_node[1]]
    while tree.slot[current := path[-1]] != LEAF:
        goes_left = features[tree.slot[current]] <= tree.threshold[current]
        path.append(index_by_node[2 * tree.node_no[current] + (0 if goes_left else 1)])
    return path


def leaf_value(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the tree's prediction for a dense feature vector."""
    return tree.value[decision_path(tree, features)[-1]]


def impurity(targets: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted sum of squared deviations (weighted Gini for one-hot targets)."""
    if not weights.any():
        return 0.0
    deviations = targets - np.average(targets, axis=0, weights=weights)
    return float(weights @ np.square(deviations).sum(axis=1))
