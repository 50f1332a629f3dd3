"""Retrain the random forest on incoming rated reviews and promote it only if test RMSE improves.

Each batch is scored by the live model, and its rated reviews are appended to a history table. The
train/test split is by review ID, which prevents leakage. A batch's last write is its decision,
which records the live model version, so a failure before then leaves the previous model live. Once
test data exists, each batch with new training rows trains a challenger, so the trigger interval
controls the retraining frequency.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.metrics import rmse
from stargrove.functions.numbers import is_finite
from stargrove.operators.examples import build_examples, split_side_by_id
from stargrove.operators.features import Features, fit_slot_weights, hashed_counts
from stargrove.operators.terms import with_terms
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import resolve_output_folder
from stargrove.settings import DEFAULT_SETTINGS, FOREST, Settings
from stargrove.sources.tables import read_stop_words
from stargrove.sources.versions import VersionedTable, VersionedFolder
from stargrove.streaming.backfill import backfill, create_review_replay_source
from stargrove.streaming.sinks import write_versions
from stargrove.trees.learners import fit_forest
from stargrove.trees.model import Forest
from stargrove.trees.scoring import with_predictions
from stargrove.trees.store import load_models, save_forest


class RetrainingDecision(NamedTuple):
    """Retraining state after a batch. Both RMSE fields are None if no challenger was trained."""

    batch_no: int = -1
    train: int = 0
    test: int = 0
    last_trained_on: int = 0
    live_rmse: float | None = None
    challenger_rmse: float | None = None
    promoted: bool = False
    live_version: int = 0


def decisions_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the append-only table of retraining decisions, one row per batch."""
    schema = (
        "batch_no bigint, train bigint, test bigint, last_trained_on bigint, live_rmse double, "
        "challenger_rmse double, promoted boolean, live_version int"
    )
    return VersionedTable(spark, f"{output}/decisions", schema)


def live_scores_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of predictions, each from the model live when its review arrived."""
    schema = "record_no bigint, model_version int, prediction double"
    return VersionedTable(spark, f"{output}/scores", schema)


def start_retraining(
    reviews: DataFrame,
    initial_model: Forest,
    stop_words: Sequence[str],
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[StreamingQuery]:
    """Start scoring and retraining from ``initial_model``. All models share its feature count."""
    spark = reviews.sparkSession
    tokenized_df = with_terms(reviews.filter(isnotnull("text")), stop_words)
    split_if_rated = when(is_finite("stars"), split_side_by_id(settings))
    term_counts_df = hashed_counts(
        build_examples(tokenized_df, split_if_rated), len(initial_model.weights)
    )
    history = VersionedTable(spark, f"{output}/history", term_counts_df.schema)
    decision_log = decisions_table(spark, output)
    models = VersionedFolder(spark, f"{output}/models")

    def save_model(forest: Forest, version: int) -> None:
        with models.writing(version) as folder:
            save_forest(spark, folder, FOREST, forest)

    def process_batch(batch_df: DataFrame, batch_no: int) -> DataFrame:
        previous_state = RetrainingDecision(
            *decision_log.latest(before=batch_no).first() or ()
        )
        live = load_models(spark, models.path(previous_state.live_version))[FOREST]
        history.write(batch_df, batch_no)
        new_df = history.latest(before=batch_no + 1)
        live_scores_table(spark, output).write(
            _score_batch(new_df, live, previous_state.live_version), batch_no
        )

        state = _advance_batch_state(previous_state, new_df)
        if state.test and state.train > state.last_trained_on:
            state, challenger = _train_and_evaluate_challenger(
                state, live, history.log(before=batch_no + 1), settings
            )
            if state.promoted:
                save_model(challenger, state.live_version)
        return create_local_dataframe(spark, [state], decision_log.schema)

    if not models.has(0):
        save_model(initial_model, 0)
    return [write_versions(term_counts_df, decision_log, process_batch)]


def stream_retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill champion/challenger retraining from the saved forest and return the decisions."""
    output = resolve_output_folder(spark, output, "stream-retraining")
    initial_model = load_models(spark, data_dir)[FOREST]
    stop_words = read_stop_words(spark, data_dir)
    source = create_review_replay_source(spark, data_dir, output)
    backfill(
        lambda stream: start_retraining(
            stream, initial_model, stop_words, output, settings
        ),
        source,
    )
    return decisions_table(spark, output).log()


def _score_batch(batch_df: DataFrame, live: Forest, version: int) -> DataFrame:
    return with_predictions(batch_df, {"prediction": live}).select(
        col("row_key").alias("record_no"),
        lit(version).alias("model_version"),
        "prediction",
    )


def _advance_batch_state(
    before: RetrainingDecision, batch_df: DataFrame
) -> RetrainingDecision:
    num_train, num_test = batch_df.agg(
        *(count_if(col("side") == s) for s in (TRAIN, TEST))
    ).first()
    return RetrainingDecision(
        batch_no=before.batch_no + 1,
        train=before.train + num_train,
        test=before.test + num_test,
        last_trained_on=before.last_trained_on,
        live_version=before.live_version,
    )


def _train_and_evaluate_challenger(
    state: RetrainingDecision, live: Forest, history_df: DataFrame, settings: Settings
) -> tuple[RetrainingDecision, Forest]:
    features = Features(history_df, fit_slot_weights(history_df, len(live.weights)))
    models = {"live": live, "challenger": fit_forest(features, settings)}
    rmse_df = with_predictions(features.test, models).agg(
        *(rmse("label", name) for name in models)
    )
    live_rmse, challenger_rmse = rmse_df.first()
    promoted = challenger_rmse is not None and challenger_rmse < live_rmse
    decision = state._replace(
        last_trained_on=state.train,
        live_rmse=live_rmse,
        challenger_rmse=challenger_rmse,
        promoted=promoted,
        live_version=state.live_version + promoted,
    )
    return decision, models["challenger"]
