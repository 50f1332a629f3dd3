"""Training entry point and specs for the four standard models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stargrove.operators.classes import fit_class_weights
from stargrove.operators.features import Features
from stargrove.settings import (
    CLASSIFIERS,
    FOREST,
    FOREST_CLASSIFIER,
    MLLIB,
    SPARSE,
    Settings,
)
from stargrove.trees.mllib import fit_with_mllib
from stargrove.trees.model import FitResult, Forest
from stargrove.trees.spec import ModelSpec
from stargrove.trees.training import fit_sparse, training_set

_FIT_BY_LEARNER = {SPARSE: fit_sparse, MLLIB: fit_with_mllib}


def fit(train_df: DataFrame, specs: Mapping[str, ModelSpec]) -> dict[str, FitResult]:
    """Train and time each model separately, using its configured learner."""
    results = {}
    for learner, fit_models in _FIT_BY_LEARNER.items():
        if learner_specs := {
            name: spec
            for name, spec in specs.items()
            if spec.settings.learner == learner
        }:
            results |= fit_models(train_df, learner_specs)
    return {name: results[name] for name in specs}


def fit_together(
    train_df: DataFrame, specs: Mapping[str, ModelSpec]
) -> dict[str, Forest]:
    """The same models without timings, which lets the sparse learner share its passes."""
    if any(spec.settings.learner != SPARSE for spec in specs.values()):
        return {name: result.forest for name, result in fit(train_df, specs).items()}
    with training_set(train_df) as train_set:
        return train_set.fit(specs)


def build_standard_specs(
    features: Features, settings: Settings, models: Sequence[str]
) -> dict[str, ModelSpec]:
    """Build specs for ``dt``, ``rf`` and the class-weighted ``dt_class`` and ``rf_class``."""
    class_weights = (
        fit_class_weights(features.train) if set(models) & set(CLASSIFIERS) else None
    )
    return {
        model: ModelSpec(
            features.weights,
            settings,
            random_forest=model in (FOREST, FOREST_CLASSIFIER),
            class_weights=class_weights if model in CLASSIFIERS else None,
        )
        for model in models
    }


def fit_forest(features: Features, settings: Settings) -> Forest:
    """Fit only the random forest regressor on the training split."""
    return fit(features.train, build_standard_specs(features, settings, [FOREST]))[
        FOREST
    ].forest
