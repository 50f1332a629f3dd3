"""Gradient boosting with squared error loss, using the sparse or MLlib learner."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stargrove.operators.features import Features
from stargrove.settings import SPARSE, TREE, Settings
from stargrove.trees.learners import fit_together
from stargrove.trees.model import Forest, Tree
from stargrove.trees.scoring import prediction_column
from stargrove.trees.spec import ModelSpec
from stargrove.trees.training import training_set

LEARNING_RATE = 0.2


def fit_boosted_trees(
    features: Features, settings: Settings, rate: float = LEARNING_RATE
) -> list[Tree]:
    """Fit trees whose outputs sum to the prediction. An empty training set produces no trees.

    Each tree is fit on the full training set to the residuals of the previous trees. Its node
    values are shrunk toward the mean residual (the mean rating for the first tree) by scaling
    their deviation from it by the learning ``rate``.
    """
    spec = ModelSpec(features.weights, settings, random_forest=False)
    trees = []
    with _residual_learner(features.train, spec) as fit_residuals:
        for tree_no in range(settings.num_trees):
            for tree in fit_residuals(
                to_additive_forest(trees, features.weights)
            ).trees:
                shrunk_values = tree.value[0] + rate * (tree.value - tree.value[0])
                trees.append(replace(tree, tree_no=tree_no, value=shrunk_values))
            if not trees:
                break
    return trees


def to_additive_forest(trees: Sequence[Tree], weights: np.ndarray) -> Forest:
    """Build a forest whose mean prediction equals the sum of the given trees.

    The result can be scored and saved like any other forest.
    """
    return Forest(
        [replace(tree, value=tree.value * len(trees)) for tree in trees], weights
    )


@contextmanager
def _residual_learner(
    rows: DataFrame, spec: ModelSpec
) -> Iterator[Callable[[Forest], Forest]]:
    """A function that fits a tree to a forest's errors. The sparse learner indexes rows once."""

    def fit_from_rows(ensemble: Forest) -> Forest:
        residual = col("label") - (prediction_column(ensemble) if ensemble.trees else 0)
        return fit_together(rows.withColumn("label", residual), {TREE: spec})[TREE]

    def fit_from_blocks(ensemble: Forest) -> Forest:
        with (
            train_set.errors_of(ensemble) if ensemble.trees else nullcontext(train_set)
        ) as residuals:
            return residuals.fit({TREE: spec})[TREE]

    if spec.settings.learner == SPARSE:
        with training_set(rows) as train_set:
            yield fit_from_blocks
    else:
        yield fit_from_rows
