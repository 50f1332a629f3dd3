"""Single-model training and inference on the review archive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.numbers import is_finite
from stargrove.functions.stars import rounded_stars
from stargrove.operators.examples import build_examples, split_side_by_record
from stargrove.operators.features import (
    Features,
    hashed_features,
    vocabulary_features,
    with_slot,
)
from stargrove.operators.terms import most_frequent_term, count_term_occurrences
from stargrove.plans.inputs import extract_review_terms
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import resolve_output_folder, scratch_table
from stargrove.settings import (
    CLASSIFIER_SETTINGS,
    DEFAULT_SETTINGS,
    FOREST,
    FOREST_CLASSIFIER,
    TREE,
    TREE_CLASSIFIER,
    Settings,
)
from stargrove.sources.reports import store_table
from stargrove.sources.tables import (
    read_rated_reviews,
    read_whole_star_reviews,
    read_reviews_with_text,
)
from stargrove.sources.versions import VersionedFolder
from stargrove.trees.learners import fit, fit_forest, build_standard_specs
from stargrove.trees.model import Forest
from stargrove.trees.scoring import with_predictions
from stargrove.trees.store import load_models, save_forest
from stargrove.trees.term_tree import grow_term_tree

logger = logging.getLogger(__name__)


def tree_regressor_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a regression tree on hashed TF-IDF features and score the train and test splits."""
    return _run_regression(spark, data_dir, settings, TREE)


def forest_regressor_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a random forest on hashed TF-IDF features and score the train and test splits."""
    return _run_regression(spark, data_dir, settings, FOREST)


def weighted_tree_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = CLASSIFIER_SETTINGS
) -> DataFrame:
    """Train a class-weighted tree on vocabulary TF-IDF features and predict whole stars."""
    return _run_classification(spark, data_dir, settings, TREE_CLASSIFIER)


def weighted_forest_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = CLASSIFIER_SETTINGS
) -> DataFrame:
    """Train a class-weighted forest on vocabulary TF-IDF features and predict whole stars."""
    return _run_classification(spark, data_dir, settings, FOREST_CLASSIFIER)


def rate_unrated_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a forest on all rated reviews, then reload it to impute missing ratings."""
    reviews_df = extract_review_terms(read_reviews_with_text(spark, data_dir), data_dir)
    split = when(is_finite("stars"), TRAIN).otherwise(TEST)
    features = hashed_features(build_examples(reviews_df, split), settings.num_features)

    output = resolve_output_folder(spark, output, "ratings")
    with VersionedFolder(spark, f"{output}/models").writing() as model_dir:
        save_forest(spark, model_dir, FOREST, fit_forest(features, settings))
    loaded_forest = load_models(spark, model_dir).get(
        FOREST, Forest([], features.weights)
    )

    is_rated = col("side") == TRAIN
    imputed_df = with_predictions(features.rows, {"prediction": loaded_forest}).select(
        col("row_key").alias("record_no"),
        is_rated.alias("rated"),
        "prediction",
        when(is_rated, col("label"))
        .otherwise(rounded_stars("prediction"))
        .alias("filled_stars"),
    )
    return store_table(imputed_df, output, "ratings")


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a forest on all rated reviews and return each slot's importance and most frequent term."""
    examples_df = build_examples(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir), lit(TRAIN)
    )
    examples_df = scratch_table(examples_df)
    forest = fit_forest(hashed_features(examples_df, settings.num_features), settings)
    importances_df = create_local_dataframe(
        spark, forest.importances().items(), "slot int, importance double"
    )
    return (
        with_slot(count_term_occurrences(examples_df), settings.num_features)
        .groupBy("slot")
        .agg(most_frequent_term().alias("top_term"))
        .join(importances_df, "slot", "left")
        .fillna(0.0, ["importance"])
    )


def grow_regression_tree(
    spark: SparkSession, data_dir: str, max_depth: int = DEFAULT_SETTINGS.max_depth
) -> DataFrame:
    """Fit an interpretable regression tree that splits on unhashed terms and uses no sampling."""
    return grow_term_tree(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir), max_depth
    )


def _run_regression(
    spark: SparkSession, data_dir: str, settings: Settings, model: str
) -> DataFrame:
    examples_df = build_examples(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir),
        split_side_by_record(settings),
    )
    predictions_df = _fit_and_predict(
        hashed_features(examples_df, settings.num_features), settings, model
    )
    return predictions_df.withColumn("prediction_rounded", rounded_stars("prediction"))


def _run_classification(
    spark: SparkSession, data_dir: str, settings: Settings, model: str
) -> DataFrame:
    reviews_df = extract_review_terms(
        read_whole_star_reviews(spark, data_dir), data_dir
    )
    examples_df = build_examples(reviews_df, split_side_by_record(settings))
    predictions_df = _fit_and_predict(
        vocabulary_features(examples_df, settings.num_features), settings, model
    )
    is_correct = (col("prediction") == col("actual")).cast("double")
    (accuracy,) = (
        predictions_df.filter(col("side") == TEST).agg(avg(is_correct)).first()
    )
    logger.info("%s: test accuracy %s", model, accuracy)
    return predictions_df.withColumn("prediction", col("prediction").cast("int"))


def _fit_and_predict(features: Features, settings: Settings, model: str) -> DataFrame:
    specs = build_standard_specs(features, settings, [model])
    if specs[model].class_weights is not None:
        logger.info("%s: class weights %s", model, specs[model].class_weights)
    forest, fit_seconds = fit(features.train, specs)[model]
    num_trees, depth = len(forest.trees), forest.depth
    logger.info(
        "%s: %d trees, depth %d, fitted in %.2f seconds",
        model,
        num_trees,
        depth,
        fit_seconds,
    )
    return with_predictions(features.rows, {"prediction": forest}).select(
        col("row_key").alias("record_no"),
        "side",
        col("label").alias("actual"),
        "prediction",
    )
