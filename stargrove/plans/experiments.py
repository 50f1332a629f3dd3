"""Experiments that train and compare multiple models.

Models with the same features share training passes over the reviews. Models with different
features are trained concurrently.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_divide,
)

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.metrics import mae, metrics, rmse
from stargrove.functions.stars import STARS
from stargrove.functions.text import exclude_negations
from stargrove.jobs.forest_growth import grow_until_converged
from stargrove.operators.examples import build_examples, split_side_by_record
from stargrove.operators.features import (
    hashed_features,
    store_by_side,
    vocabulary_features,
)
from stargrove.operators.terms import with_terms_from_words
from stargrove.plans.inputs import extract_review_terms
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import resolve_output_folder, scratch_table
from stargrove.runtime.threads import map_concurrently
from stargrove.settings import (
    CLASSIFIER_SETTINGS,
    DEFAULT_SETTINGS,
    FOREST_CLASSIFIER,
    SPARSE,
    Settings,
)
from stargrove.sources.tables import (
    read_rated_reviews,
    read_stop_words,
    read_whole_star_reviews,
)
from stargrove.trees.learners import fit_forest, fit_together, build_standard_specs
from stargrove.trees.scoring import with_predictions


def class_weight_effect(
    spark: SparkSession, data_dir: str, settings: Settings = CLASSIFIER_SETTINGS
) -> DataFrame:
    """Each star's recall under the forest classifier, trained with and without class weights."""
    reviews = extract_review_terms(read_whole_star_reviews(spark, data_dir), data_dir)
    examples = build_examples(reviews, split_side_by_record(settings))
    features = vocabulary_features(examples, settings.num_features)
    weighted_spec = build_standard_specs(features, settings, [FOREST_CLASSIFIER])[
        FOREST_CLASSIFIER
    ]
    unweighted_spec = replace(weighted_spec, class_weights=dict.fromkeys(STARS, 1.0))
    models = fit_together(
        features.train, {"weighted": weighted_spec, "unweighted": unweighted_spec}
    )

    is_test = col("side") == TEST
    return (
        with_predictions(features.rows, models)
        .unpivot(
            ["side", col("label").alias("stars")], list(models), "model", "prediction"
        )
        .groupBy((col("model") == "weighted").alias("weighted"), "stars")
        .agg(
            count("*").alias("class_rows"),
            count_if(is_test).alias("test_rows"),
            count_if(is_test & (col("prediction") == col("stars"))).alias("hits"),
        )
        .withColumn("recall", try_divide("hits", "test_rows"))
    )


def parameter_search(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (2048, 8192),
    depths: Sequence[int] = (4, 8),
    sizes: Sequence[int] = (20, 50),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a grid search over feature count, max depth and tree count, and flag the lowest RMSE.

    The sparse learner's random sampling is independent of max depth and tree count, so pruning the
    largest forest reproduces the smaller ones exactly. MLlib has no such guarantee, so it fits
    each combination separately.
    """
    examples = build_examples(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir),
        split_side_by_record(settings),
    )
    examples = store_by_side(examples)
    max_settings = replace(settings, max_depth=max(depths), num_trees=max(sizes))
    param_grid = {
        f"forest_{depth}_{size}": (depth, size)
        for depth, size in product(depths, sizes)
    }

    def evaluate_grid(num_features: int) -> list[tuple]:
        features = hashed_features(examples, num_features)
        if settings.learner == SPARSE:
            forest = fit_forest(features, max_settings)
            models = {
                name: forest.pruned(size, depth)
                for name, (depth, size) in param_grid.items()
            }
        else:
            models = {
                name: fit_forest(
                    features, replace(settings, max_depth=depth, num_trees=size)
                )
                for name, (depth, size) in param_grid.items()
            }
        n_test, *errors = (
            with_predictions(features.test, models)
            .agg(
                count("*"), *(array(rmse("label", m), mae("label", m)) for m in models)
            )
            .first()
        )
        n_reviews = features.rows.count()
        return [
            (num_features, *params, n_reviews, n_test, *e)
            for params, e in zip(param_grid.values(), errors)
        ]

    results = create_local_dataframe(
        spark,
        chain.from_iterable(map_concurrently(spark, evaluate_grid, widths)),
        "num_features int, max_depth int, num_trees int, reviews bigint, test bigint, "
        "rmse double, mae double",
    )
    rank_window = Window.orderBy("rmse", "num_features", "max_depth", "num_trees")
    return results.withColumn("chosen", row_number().over(rank_window) == 1)


def feature_set_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how bigrams, retained negations and a learned vocabulary each affect forest error."""
    reviews = extract_review_terms(read_rated_reviews(spark, data_dir), data_dir)
    reviews = scratch_table(reviews.select("record_no", "stars", "words"))
    split = split_side_by_record(settings)
    stop_words = read_stop_words(spark, data_dir)
    baseline_terms = with_terms_from_words(reviews, stop_words)
    feature_sets = {
        "hashed": (baseline_terms, hashed_features),
        "unigrams": (
            baseline_terms.withColumn("terms", col("unigrams")),
            hashed_features,
        ),
        "negations": (
            with_terms_from_words(reviews, exclude_negations(stop_words)),
            hashed_features,
        ),
        "vocabulary": (baseline_terms, vocabulary_features),
    }
    n_reviews = lit(reviews.count()).cast("bigint")

    def evaluate_feature_set(name: str) -> DataFrame:
        terms, featurize = feature_sets[name]
        features = featurize(build_examples(terms, split), settings.num_features)
        return with_predictions(
            features.test, {"prediction": fit_forest(features, settings)}
        ).agg(
            lit(name).alias("feature_set"),
            n_reviews.alias("reviews"),
            count("*").alias("test"),
            *metrics("label"),
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, evaluate_feature_set, feature_sets)
    )


def grow_forest_until_stable(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add trees until the out-of-bag error converges. Rerun with the same ``output`` to resume."""
    examples = build_examples(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir), lit(TRAIN)
    )
    features = hashed_features(examples, settings.num_features)
    return grow_until_converged(
        features, settings, resolve_output_folder(spark, output, "forest")
    )
