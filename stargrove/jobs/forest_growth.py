"""Incremental random forest training with early stopping."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_xor, count, lit, unwrap_udt, xxhash64

from stargrove.functions.metrics import rmse
from stargrove.operators.features import Features
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.settings import FOREST, SPARSE, Settings
from stargrove.sources.reports import read_metrics, write_metrics
from stargrove.sources.versions import VersionedTable, VersionedFolder
from stargrove.trees.model import Forest
from stargrove.trees.spec import ModelSpec
from stargrove.trees.store import load_models, save_forest
from stargrove.trees.training import training_set

TREES_PER_ROUND = 10
MAX_ROUNDS = 5
# Training stops when the out-of-bag error exceeds this fraction of the previous round's error.
CONVERGENCE_RATIO = 0.995

_PROGRESS_SCHEMA = (
    "round_no int, trees int, reviews bigint, oob_rows bigint, oob_rmse double"
)


def grow_until_converged(
    features: Features, settings: Settings, output: str, most_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Grow the forest ten trees at a time and report the out-of-bag error after each round.

    Each forest is checkpointed under ``<output>/forests`` before its error is logged under
    ``<output>/progress``. A restart with the same rows and settings resumes from the last logged
    forest and produces the same trees as an uninterrupted run. Resuming with different rows or
    settings raises ``ValueError``.
    """
    if settings.learner != SPARSE:
        raise ValueError(
            "only the sparse learner tells which rows a tree's sample left out"
        )
    spark = features.rows.sparkSession
    checkpoints = VersionedFolder(spark, f"{output}/forests")
    progress = VersionedTable(spark, f"{output}/progress", _PROGRESS_SCHEMA)
    history = sorted(progress.log().collect())
    _record_or_validate_provenance(
        features, settings, f"{output}/origin", resuming=bool(history)
    )
    forest = Forest([], features.weights)
    if history:
        forest = load_models(spark, checkpoints.path(len(history) - 1)).get(
            FOREST, forest
        )

    round_settings = replace(settings, num_trees=TREES_PER_ROUND)
    with training_set(features.train) as training:
        while len(history) < most_rounds and not _has_converged(history):
            first_tree = len(history) * TREES_PER_ROUND
            spec = ModelSpec(
                forest.weights,
                round_settings,
                random_forest=True,
                first_tree=first_tree,
            )
            new_trees = training.fit({FOREST: spec})[FOREST].trees
            forest = replace(forest, trees=[*forest.trees, *new_trees])
            with checkpoints.writing(len(history)) as folder:
                save_forest(spark, folder, FOREST, forest)
            round_metrics = training.out_of_bag(spec, forest).agg(
                lit(len(history) + 1).alias("round_no"),
                lit(first_tree + TREES_PER_ROUND).alias("trees"),
                count("*").alias("reviews"),
                count("prediction").alias("oob_rows"),
                rmse("label", "prediction").alias("oob_rmse"),
            )
            history.append(round_metrics.first())
            progress.write(
                create_local_dataframe(spark, history[-1:], _PROGRESS_SCHEMA)
            )
    return create_local_dataframe(spark, history, _PROGRESS_SCHEMA)


def _record_or_validate_provenance(
    features: Features, settings: Settings, folder: str, resuming: bool
) -> None:
    """Record the settings and training data checksum, or verify that they match when resuming."""
    spark = features.rows.sparkSession
    checksum = bit_xor(xxhash64("row_key", "label", unwrap_udt("counts")))
    num_reviews, checksum = features.train.agg(count("*"), checksum).first()
    provenance = {
        "input": f"{num_reviews} reviews with checksum {checksum}",
        **settings.by_key(),
    }
    recorded = read_metrics(spark, folder)
    if not resuming:
        write_metrics(spark, provenance, folder)
    elif changed_keys := [
        key for key in provenance if provenance[key] != recorded.get(key)
    ]:
        raise ValueError(
            f"{folder} records other {', '.join(changed_keys)}; choose another output"
        )


def _has_converged(history: list[Row]) -> bool:
    errors = [row.oob_rmse for row in history[-2:]]
    return (
        len(errors) == 2
        and None not in errors
        and errors[1] > CONVERGENCE_RATIO * errors[0]
    )
