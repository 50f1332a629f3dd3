"""Alternatives to the tree and forest models, using the same features and id-based split."""

import logging
import time
from itertools import accumulate, count

import numpy as np
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnotnull, lit, stddev_pop, when

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.metrics import metrics, rmse
from stargrove.functions.stars import clamp_to_star_range
from stargrove.operators.examples import (
    build_examples,
    split_side_by_id,
    filter_train_rows,
)
from stargrove.operators.features import (
    Features,
    hashed_features,
    store_by_side,
    with_tfidf,
)
from stargrove.plans.inputs import extract_review_terms
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import resolve_output_folder
from stargrove.settings import DEFAULT_SETTINGS, Settings
from stargrove.sources.reports import store_table, write_metrics
from stargrove.sources.tables import read_rated_reviews
from stargrove.trees.boosting import fit_boosted_trees, to_additive_forest
from stargrove.trees.model import Forest
from stargrove.trees.scoring import with_predictions
from stargrove.trees.store import save_forest

logger = logging.getLogger(__name__)

BOOSTED, LINEAR = "boosted", "linear"
_EXACT_RIDGE_PARAMS = {"standardization": False, "tol": 1e-12, "maxIter": 1000}
_LINEAR_SCHEMA = "slot bigint, weight double, coefficient double"
_CURVE_SCHEMA = "trees int, train bigint, test bigint, train_rmse double, test_rmse double, best boolean"


def boost_regression_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train boosted trees and return the train and test RMSE after each boosting iteration.

    Saves the full ensemble along with its test set ``predictions`` and ``metrics``.
    """
    output = resolve_output_folder(spark, output, "boosting")
    features = _build_features(spark, data_dir, settings)
    start_time = time.monotonic()
    trees = fit_boosted_trees(features, settings)
    train_seconds = time.monotonic() - start_time
    ensemble = to_additive_forest(trees, features.weights)
    save_forest(spark, output, BOOSTED, ensemble)
    predictions = _select_record_predictions(
        with_predictions(features.test, {"prediction": ensemble})
    )
    _write_test_metrics(
        BOOSTED, store_table(predictions, output, "predictions"), train_seconds, output
    )
    if not trees or features.test.isEmpty():
        return create_local_dataframe(spark, [], _CURVE_SCHEMA)

    tree_models = {
        f"tree_{tree.tree_no}": Forest([tree], features.weights) for tree in trees
    }
    staged_rmse = array(
        *(rmse("label", total) for total in accumulate(map(col, tree_models)))
    )
    split_metrics = (
        with_predictions(features.rows, tree_models)
        .groupBy("side")
        .agg(F.count("*"), staged_rmse)
    )
    curves = {split: stats for split, *stats in split_metrics.collect()}
    (train_count, train_errors), (test_count, test_errors) = curves[TRAIN], curves[TEST]
    best_iteration = test_errors.index(min(test_errors))
    iteration_errors = enumerate(zip(train_errors, test_errors))
    rows = [
        (i + 1, train_count, test_count, *errors, i == best_iteration)
        for i, errors in iteration_errors
    ]
    return create_local_dataframe(spark, rows, _CURVE_SCHEMA)


def linear_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    penalty: float = 0.1,
) -> DataFrame:
    """Score the train and test sets with a ridge regression baseline on TF-IDF features.

    Minimises the training MSE plus ``penalty`` times the sum of squared coefficients. The ``model``
    table has one row per feature index (``slot``), plus an intercept row with a null ``slot``.
    """
    output = resolve_output_folder(spark, output, "linear")
    features = _build_features(spark, data_dir, settings)
    start_time = time.monotonic()
    intercept, coefficients, predictions = _fit_ridge(features, penalty)
    train_seconds = time.monotonic() - start_time

    coefficient_rows = zip(count(), features.weights.tolist(), coefficients.tolist())
    model_df = create_local_dataframe(
        spark, [(None, None, intercept), *coefficient_rows], _LINEAR_SCHEMA
    )
    store_table(model_df.coalesce(1), output, "model")
    clamped = when(isnotnull("prediction"), clamp_to_star_range("prediction"))
    predictions = store_by_side(
        _select_record_predictions(predictions.withColumn("prediction", clamped))
    )
    _write_test_metrics(
        LINEAR, predictions.filter(col("side") == TEST), train_seconds, output
    )
    return predictions


def _fit_ridge(
    features: Features, penalty: float
) -> tuple[float | None, np.ndarray, DataFrame]:
    """Fit a ridge model and return its intercept, coefficients and all rows with a ``prediction``."""
    tfidf_df = with_tfidf(features.rows, features.weights)
    coefficients = 0 * features.weights
    label_mean, label_std = features.train.agg(
        avg("label"), stddev_pop("label")
    ).first()
    # MLlib does not regularise constant features, which would make the normal equations singular.
    selector = VarianceThresholdSelector(outputCol="varying")
    if not (
        label_std
        and (
            selector_model := selector.fit(filter_train_rows(tfidf_df))
        ).selectedFeatures
    ):
        return (
            label_mean,
            coefficients,
            tfidf_df.withColumn("prediction", lit(label_mean).cast("double")),
        )

    # MLlib divides the penalty by the label stddev. It fits up to 4,096 features in a single pass.
    estimator = LinearRegression(
        featuresCol="varying", regParam=penalty * label_std, **_EXACT_RIDGE_PARAMS
    )
    model = estimator.fit(filter_train_rows(selector_model.transform(tfidf_df)))
    coefficients[selector_model.selectedFeatures] = model.coefficients.toArray()
    return (
        model.intercept,
        coefficients,
        model.transform(selector_model.transform(tfidf_df)),
    )


def _build_features(spark: SparkSession, data_dir: str, settings: Settings) -> Features:
    examples = build_examples(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir),
        split_side_by_id(settings),
    )
    return hashed_features(examples, settings.num_features)


def _select_record_predictions(predictions: DataFrame) -> DataFrame:
    selected_df = predictions.select("row_key", "side", "label", "prediction")
    return selected_df.toDF("record_no", "side", "actual", "prediction")


def _write_test_metrics(
    model: str, test: DataFrame, train_seconds: float, output: str
) -> None:
    scores = test.agg(*metrics()).first().asDict() | {"train_seconds": train_seconds}
    logger.info("%s model on the test side: %s", model, scores)
    write_metrics(
        test.sparkSession, {f"{model}_{key}": v for key, v in scores.items()}, output
    )
