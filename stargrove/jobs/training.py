"""Main training job: train models on JSON Lines reviews, evaluate them and write the results."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, xxhash64

from stargrove.functions.draws import TEST, TRAIN, random_split_side
from stargrove.functions.metrics import METRICS, metrics
from stargrove.operators.features import (
    Features,
    Store,
    hashed_features,
    store_by_side,
    vocabulary_features,
)
from stargrove.operators.pairs import (
    SAMPLE_SIZE,
    with_rounded_predictions,
    order_by_forest_error_desc,
)
from stargrove.operators.ranking import top_n_per_group
from stargrove.operators.skew import spread, task_count, with_row_key
from stargrove.operators.terms import with_terms
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.buckets import BUCKETED_JOIN_CONF
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import claim, exists, materialize
from stargrove.runtime.threads import map_concurrently
from stargrove.settings import (
    CLASSIFIERS,
    DEFAULT_SETTINGS,
    FOREST,
    FULL_VOCABULARY_SETTINGS,
    REGRESSORS,
    TREE,
    Settings,
)
from stargrove.sources.reports import (
    METRICS_FOLDER,
    SAMPLE_FOLDER,
    write_metrics,
    write_predictions,
    write_sample,
)
from stargrove.sources.review_lines import (
    select_valid_reviews,
    parse_lines,
    read_lines,
    filter_candidate_lines,
)
from stargrove.trees.learners import fit, build_standard_specs
from stargrove.trees.model import FitResult
from stargrove.trees.scoring import with_predictions

logger = logging.getLogger(__name__)

# The last key written to the metrics file. Its presence marks the run as complete.
TOTAL_SECONDS = "total_seconds"

_PREDICTIONS_FOLDER = "predictions_{}"
_REPORT_SCHEMA = (
    "model string, reviews bigint, train bigint, test bigint, trees int, depth int, "
    + ", ".join(f"{name} double" for name in (*METRICS, "train_seconds", TOTAL_SECONDS))
)

# Model name -> metric name -> value. Values are None when the test set is empty.
MetricsByModel = Mapping[str, Mapping[str, float | None]]


def split_by_content(lines: DataFrame, settings: Settings) -> DataFrame:
    """Assign valid reviews a ``row_key`` and train/test ``side``, reproducibly on any cluster."""
    parsed_df = parse_lines(spread(filter_candidate_lines(lines), "line"))
    reviews_df = with_row_key(
        select_valid_reviews(parsed_df, "line"), "line", task_count(lines)
    )
    side = random_split_side(settings.train_fraction, settings.seed, "row_key")
    return reviews_df.withColumn("side", side)


def split_by_position(lines: DataFrame, settings: Settings) -> DataFrame:
    """Assign valid reviews a ``row_key`` and a train/test ``side`` from ``randomSplit``.

    The result is reproducible only when the input file splits are the same.
    """
    weights = [settings.train_fraction, 1 - settings.train_fraction]
    train_df, test_df = select_valid_reviews(parse_lines(lines)).randomSplit(
        weights, settings.seed
    )
    reviews_df = train_df.withColumn("side", lit(TRAIN)).union(
        test_df.withColumn("side", lit(TEST))
    )
    return reviews_df.withColumn("row_key", xxhash64(*train_df.columns))


@dataclass(frozen=True)
class SplitStrategy:
    """A train/test split function and the function that persists the resulting features."""

    draw: Callable[[DataFrame, Settings], DataFrame]
    store: Store


BY_CONTENT = SplitStrategy(split_by_content, store_by_side)
# Checkpointing preserves partitioning and order, which MLlib's bootstrap sampling depends on.
BY_POSITION = SplitStrategy(split_by_position, materialize)


@dataclass(frozen=True)
class Variant:
    """A training configuration: featurizer, models, default settings and split strategy."""

    featurize: Callable[[DataFrame, int, Store], Features]
    models: Sequence[str]
    defaults: Settings
    split: SplitStrategy = BY_CONTENT


HASHED = Variant(hashed_features, REGRESSORS, DEFAULT_SETTINGS)
VOCABULARY = Variant(
    vocabulary_features, REGRESSORS + CLASSIFIERS, FULL_VOCABULARY_SETTINGS
)


@dataclass(frozen=True)
class RunReport:
    """The input, settings, row counts, fitted models and metrics of a training run."""

    input_path: str
    settings: Settings
    train: int
    test: int
    models: Mapping[str, FitResult]
    scores: MetricsByModel
    total_seconds: float

    def by_key(self) -> dict[str, object]:
        """Return the key-value pairs to write to the metrics file."""
        values = {
            "input": self.input_path,
            "reviews": self.train + self.test,
            "train": self.train,
            "test": self.test,
            **self.settings.by_key(),
            "dt_depth": self.models[TREE].forest.depth,
            "rf_trees": len(self.models[FOREST].forest.trees),
        }
        for name, model in self.models.items():
            model_metrics = {**self.scores[name], "train_seconds": model.seconds}
            values |= {f"{name}_{key}": value for key, value in model_metrics.items()}
        return values | {TOTAL_SECONDS: self.total_seconds}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per model."""
        counts = (self.train + self.test, self.train, self.test)
        rows = [
            (name, *counts, len(forest.trees), forest.depth)
            + (*self.scores[name].values(), seconds, self.total_seconds)
            for name, (forest, seconds) in self.models.items()
        ]
        return create_local_dataframe(spark, rows, _REPORT_SCHEMA)


def run_training(
    spark: SparkSession,
    input_path: str,
    output: str,
    settings: Settings | None = None,
    variant: Variant = HASHED,
    stop_words: Sequence[str] | None = None,
) -> RunReport:
    """Train and evaluate models on a random train/test split of the valid reviews.

    Overwrites these folders under ``output``: ``predictions_<model>`` (all test rows),
    ``sample_predictions`` (the forest's largest errors) and finally ``metrics``. Stop words default
    to Spark's English list. The input is read once, and each model's fit is timed separately.
    """
    start_time = time.monotonic()
    settings = settings or variant.defaults
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    lines = read_lines(spark, input_path)
    _prepare_output_folders(spark, output, variant.models)

    with session_settings(spark, BUCKETED_JOIN_CONF):
        reviews_df = with_terms(variant.split.draw(lines, settings), stop_words)
        examples_df = reviews_df.select(
            "row_key", "review_id", "label", "side", "terms"
        )
        features = variant.featurize(
            examples_df, settings.num_features, variant.split.store
        )
    split_counts = dict(features.rows.groupBy("side").count().collect())
    n_train = split_counts.get(TRAIN, 0)
    n_test = split_counts.get(TEST, 0)
    logger.info("loaded %d reviews from %s", n_train + n_test, input_path)
    logger.info(
        "fitting with %s",
        _format_key_values({"train": n_train, "test": n_test, **settings.by_key()}),
    )
    models = fit(
        features.train, build_standard_specs(features, settings, variant.models)
    )

    # Score all models in a single pass so their predictions can be compared without a join.
    test_df = features.test.select("review_id", col("label").alias("actual"), "counts")
    forests_by_column = {f"pred_{name}": model.forest for name, model in models.items()}
    scored_df = materialize(with_predictions(test_df, forests_by_column))
    scores = _evaluate_models(scored_df, variant.models)

    elapsed_seconds = time.monotonic() - start_time
    report = RunReport(
        input_path, settings, n_train, n_test, models, scores, elapsed_seconds
    )
    _write_results(scored_df, report, output)
    logger.info("finished with %s", _format_key_values(report.by_key()))
    return report


def _format_key_values(values: Mapping[str, object]) -> str:
    return " ".join(f"{key}={value}" for key, value in values.items())


def _prepare_output_folders(
    spark: SparkSession, output: str, models: Sequence[str]
) -> None:
    """Prepare the output folders before training to fail fast if any is unusable."""
    for name in (
        METRICS_FOLDER,
        SAMPLE_FOLDER,
        *map(_PREDICTIONS_FOLDER.format, models),
    ):
        claim(spark, output, name)


def _evaluate_models(scored_df: DataFrame, models: Sequence[str]) -> MetricsByModel:
    """Compute the metrics for all models in a single aggregation."""
    agg_exprs = [
        struct(*metrics("actual", f"pred_{model}")).alias(model) for model in models
    ]
    scores = scored_df.agg(*agg_exprs).first().asDict(recursive=True)
    for model, model_metrics in scores.items():
        formatted = {
            name: f"{value:.4f}"
            for name, value in model_metrics.items()
            if value is not None
        }
        logger.info("%s scores %s", model, _format_key_values(formatted))
    return scores


def _write_results(scored_df: DataFrame, report: RunReport, output: str) -> None:
    spark = scored_df.sparkSession
    if exists(spark, f"{output}/{METRICS_FOLDER}"):
        # Reset stale metrics first so an interrupted run's partial output doesn't look complete.
        write_metrics(spark, {"input": report.input_path}, output)

    def write_model_predictions(model: str) -> None:
        predictions_df = scored_df.withColumnRenamed(f"pred_{model}", "prediction")
        write_predictions(predictions_df, output, _PREDICTIONS_FOLDER.format(model))

    map_concurrently(spark, write_model_predictions, report.models)
    top_errors_df = top_n_per_group(
        scored_df.filter(isnotnull("review_id")),
        [],
        order_by_forest_error_desc(),
        SAMPLE_SIZE,
    )
    write_sample(with_rounded_predictions(top_errors_df), output)
    write_metrics(spark, report.by_key(), output)
