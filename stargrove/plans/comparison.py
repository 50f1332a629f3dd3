"""Compare logged predictions between the tree and forest models and across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    sqrt,
    struct,
    unix_micros,
)

from stargrove.functions.metrics import absolute_error, mae
from stargrove.functions.stars import rounded_stars
from stargrove.operators.joins import skew_aware_join
from stargrove.operators.pairs import (
    SAMPLE_SIZE,
    aggregate_pair_metrics,
    pair_predictions,
    with_rounded_predictions,
    get_worst_pairs,
)
from stargrove.operators.ranking import (
    latest_per_key,
    with_previous_value,
    with_value_range,
)
from stargrove.runtime.storage import materialize, resolve_output_folder
from stargrove.sources.reports import SAMPLE_FORMATS, write_sample
from stargrove.sources.tables import read_table, read_valid_predictions


def pair_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tree and forest predictions on run and review."""
    return with_rounded_predictions(
        pair_predictions(read_valid_predictions(spark, data_dir))
    )


def worst_error_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return each run's prediction pairs with the largest forest errors and write a report."""
    worst_pairs = with_rounded_predictions(
        get_worst_pairs(read_valid_predictions(spark, data_dir), size)
    )
    sample = materialize(
        worst_pairs.select("run_id", "place", "review_id", *SAMPLE_FORMATS)
    )
    write_sample(sample, resolve_output_folder(spark, output, "sample"), by=["run_id"])
    return sample


def tree_versus_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run wins, ties, agreement rate, and the RMSE of both models and their average."""
    n_pairs = col("n_pairs")
    return aggregate_pair_metrics(read_valid_predictions(spark, data_dir)).select(
        "run_id",
        "n_pairs",
        "dt_wins",
        "rf_wins",
        (n_pairs - col("dt_wins") - col("rf_wins")).alias("ties"),
        (col("agreements") / n_pairs).alias("agreement"),
        *(
            sqrt(col(f"{name}_squares") / n_pairs).alias(f"{name}_rmse")
            for name in ("dt", "rf", "blend")
        ),
    )


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's prediction drift from the previous run that scored the same reviews."""
    predictions = read_valid_predictions(spark, data_dir).filter(isnotnull("review_id"))
    latest_predictions = latest_per_key(
        predictions,
        ["run_id", "model", "review_id"],
        ["scored_at", "prediction", "actual"],
    ).drop("scored_at")
    runs = read_table(spark, data_dir, "runs").select(
        "run_id", unix_micros("submitted_at").alias("submitted")
    )
    lagged_df = with_previous_value(
        skew_aware_join(
            latest_predictions, with_value_range(runs, "submitted"), ["run_id"]
        ),
        keys=["model", "review_id"],
        order=["submitted", "run_id"],
        value=struct("run_id", "actual", "prediction"),
    )
    previous_error = absolute_error("previous.actual", "previous.prediction")
    star_changed = rounded_stars("prediction") != rounded_stars("previous.prediction")
    return (
        lagged_df.filter(isnotnull("previous"))
        .groupBy("model", col("previous.run_id").alias("earlier_run_id"), "run_id")
        .agg(
            count("*").alias("n_reviews"),
            mae("previous.prediction", "prediction").alias("mean_shift"),
            count_if(star_changed).alias("star_changed"),
            count_if(absolute_error() < previous_error).alias("improved"),
            count_if(absolute_error() > previous_error).alias("worsened"),
        )
    )
