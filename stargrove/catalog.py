"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stargrove.plans import (
    alternatives,
    calibration,
    comparison,
    corrections,
    error_analysis,
    estimates,
    evaluation,
    experiments,
    features,
    ingest,
    model_checks,
    models,
    runs,
    saved_models,
    splits,
    terms,
    training_runs,
    validation,
)
from stargrove.streaming import predictions, retraining, reviews

_MODULES = (
    training_runs,
    runs,
    ingest,
    splits,
    terms,
    features,
    models,
    alternatives,
    experiments,
    validation,
    saved_models,
    corrections,
    model_checks,
    evaluation,
    calibration,
    comparison,
    error_analysis,
    estimates,
    reviews,
    predictions,
    retraining,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public query functions whose signature starts with ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
