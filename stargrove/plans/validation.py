"""Cross-validation and yearly backtesting on held-out folds of the review data.

Reviews are vectorized once. The models for all folds are then trained in shared passes, each with
IDF weights from its own training folds, and applied in one additional pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull

from stargrove.functions.draws import random_group
from stargrove.functions.metrics import mae, rmse
from stargrove.functions.utc import utc_year
from stargrove.operators.examples import build_examples
from stargrove.operators.features import SlotFrequencies, hashed_counts
from stargrove.plans.inputs import extract_review_terms
from stargrove.runtime.bounded import collect_at_most, create_local_dataframe
from stargrove.runtime.storage import scratch_table
from stargrove.settings import DEFAULT_SETTINGS, FOREST, REGRESSORS, Settings
from stargrove.sources.tables import read_rated_reviews
from stargrove.trees.learners import fit_together
from stargrove.trees.scoring import predict_by_part
from stargrove.trees.spec import ModelSpec

MAX_YEARS = 1_000

_TRAIN_STATS_SCHEMA = "part int, train bigint, train_mean double"
_BACKTEST_SCHEMA = "test_year int, train bigint, test bigint, baseline_rmse double, rmse double, mae double"


def cross_validated_predictions(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return out-of-fold tree and forest predictions. All records of a review share one fold."""
    review_key = coalesce("review_id", col("record_no").cast("string"))
    fold_col = random_group(folds, settings.seed, review_key)
    features = _vectorize_with_folds(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir),
        fold_col,
        settings,
    )
    train_folds = {
        test_fold: [fold for fold in range(folds) if fold != test_fold]
        for test_fold in range(folds)
    }
    return _predict_held_out_folds(features, train_folds, REGRESSORS, settings).select(
        col("row_key").alias("record_no"),
        col("part").alias("fold"),
        col("label").alias("actual"),
        *(col(model).alias(f"pred_{model}") for model in REGRESSORS),
    )


def yearly_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the forest on each year's reviews after training it on all earlier years."""
    dated_reviews = read_rated_reviews(spark, data_dir).filter(isnotnull("posted_at"))
    year_col = utc_year("posted_at").alias("year")
    yearly_totals = dated_reviews.groupBy(year_col).agg(count("*"), F.sum("stars"))
    sorted_totals = collect_at_most(yearly_totals, MAX_YEARS, "years").sort_by("year")
    years, row_counts, star_sums = sorted_totals.to_pydict().values()
    if len(years) < 2:
        return create_local_dataframe(spark, [], _BACKTEST_SCHEMA)

    test_indices = range(1, len(years))
    train_years = {years[i]: years[:i] for i in test_indices}
    train_stats = [
        (years[i], sum(row_counts[:i]), sum(star_sums[:i]) / sum(row_counts[:i]))
        for i in test_indices
    ]
    features = _vectorize_with_folds(
        extract_review_terms(dated_reviews, data_dir), year_col, settings
    )
    return (
        _predict_held_out_folds(features, train_years, [FOREST], settings)
        .join(
            broadcast(create_local_dataframe(spark, train_stats, _TRAIN_STATS_SCHEMA)),
            "part",
        )
        .groupBy(col("part").alias("test_year"), "train")
        .agg(
            count("*").alias("test"),
            rmse("label", "train_mean").alias("baseline_rmse"),
            rmse("label", FOREST).alias("rmse"),
            mae("label", FOREST).alias("mae"),
        )
    )


def _vectorize_with_folds(
    reviews: DataFrame, fold_col: Column, settings: Settings
) -> DataFrame:
    examples = build_examples(reviews, fold_col).withColumnRenamed("side", "part")
    return scratch_table(hashed_counts(examples, settings.num_features))


def _predict_held_out_folds(
    features: DataFrame,
    train_folds: Mapping[int, Sequence[int]],
    model_names: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Add a prediction column per model, training on ``train_folds[fold]`` to score each fold."""
    frequencies = SlotFrequencies(features, settings.num_features)
    specs = {}
    for test_fold, folds in train_folds.items():
        idf_weights = frequencies.idf(folds)
        for model in model_names:
            specs[f"{model}_{test_fold}"] = ModelSpec(
                idf_weights, settings, random_forest=model == FOREST, parts=folds
            )
    all_train_folds = sorted({fold for folds in train_folds.values() for fold in folds})
    trained = fit_together(features.filter(col("part").isin(all_train_folds)), specs)
    models_by_fold = {
        fold: {model: trained[f"{model}_{fold}"] for model in model_names}
        for fold in train_folds
    }
    predictions = predict_by_part(models_by_fold, model_names).alias("predictions")
    return features.select("*", predictions).select(
        "row_key", "part", "label", "predictions.*"
    )
