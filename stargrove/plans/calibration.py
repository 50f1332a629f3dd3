"""Measure the regressors' bias towards mid-scale ratings and learn thresholds to correct it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
)

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.metrics import weighted_count_if
from stargrove.functions.stars import (
    HIGHEST,
    LOWEST,
    STARS,
    clamp_to_star_range,
    is_whole_star,
)
from stargrove.operators.examples import split_side_by_id
from stargrove.operators.ranking import with_cumulative_counts
from stargrove.runtime.storage import materialize
from stargrove.settings import DEFAULT_SETTINGS, REGRESSORS, Settings
from stargrove.sources.tables import RUN_AND_MODEL, read_valid_predictions


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean predicted and actual stars per exact prediction decile; ties share a decile."""
    prediction_counts = (
        read_valid_predictions(spark, data_dir)
        .filter(col("model").isin(*REGRESSORS))
        .groupBy(*RUN_AND_MODEL, "prediction")
        .agg(count("*").alias("rows"), F.sum("actual").alias("actual_sum"))
    )
    decile = expr("1 + 10 * rows_below DIV group_rows").cast("int")
    n_rows = F.sum("rows")
    return (
        with_cumulative_counts(prediction_counts, RUN_AND_MODEL, "prediction", "rows")
        .groupBy(*RUN_AND_MODEL, decile.alias("decile"))
        .agg(
            n_rows.alias("n_rows"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            (F.sum(col("prediction") * col("rows")) / n_rows).alias("mean_prediction"),
            (F.sum("actual_sum") / n_rows).alias("mean_actual"),
        )
    )


def learn_star_cut_points(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    steps_per_star: int = 20,
) -> DataFrame:
    """Learn the optimal lower threshold for each star rating and compare it with rounding.

    Thresholds are fitted on logged predictions in the id-based training split. The grid search runs
    from a threshold all clamped predictions meet to one that none do. Ties go to the threshold
    closest to the rounding threshold, then to the lower one. A miss is a row classified on the
    wrong side of the boundary between ``stars`` and the rating below.
    """
    if steps_per_star < 2 or steps_per_star % 2:
        raise ValueError(
            "the steps per star must be even, so that rounding is among the cuts"
        )
    step = floor(clamp_to_star_range("prediction") * steps_per_star).alias("step")
    histogram_df = materialize(
        read_valid_predictions(spark, data_dir)
        .filter(col("model").isin(*REGRESSORS) & is_whole_star("actual"))
        .groupBy(
            *RUN_AND_MODEL, step, "actual", split_side_by_id(settings).alias("side")
        )
        .agg(count("*").alias("n_rows"))
    )
    grid = sequence(lit(LOWEST * steps_per_star - 1), lit(HIGHEST * steps_per_star))
    grid_df = (
        histogram_df.select(*RUN_AND_MODEL).distinct().withColumn("step", explode(grid))
    )

    star_window = Window.partitionBy(*RUN_AND_MODEL, "stars")
    is_positive = col("actual") >= col("stars")
    rounding_step = (col("stars") - 0.5) * steps_per_star
    is_misrounded = (col("step") >= rounding_step) != is_positive
    is_train, is_test = (col("side") == split for split in (TRAIN, TEST))

    def count_misclassified(in_split: Column) -> Column:
        positives = weighted_count_if(in_split & is_positive)
        negatives = weighted_count_if(in_split & ~is_positive)
        cumulative_window = star_window.orderBy("step")
        return (
            positives.over(cumulative_window)
            + negatives.over(star_window)
            - negatives.over(cumulative_window)
        )

    candidate = struct(
        count_misclassified(is_train).alias("train_misses"),
        F.abs(col("step") + 1 - rounding_step).alias("from_rounding"),
        ((col("step") + 1) / steps_per_star).alias("cut_point"),
        count_misclassified(is_test).alias("test_misses"),
    )
    return (
        histogram_df.unionByName(grid_df, allowMissingColumns=True)
        .withColumn("stars", explode(lit(list(STARS[1:]))))
        .withColumn("cut", candidate)
        .groupBy(*RUN_AND_MODEL, "stars")
        .agg(
            F.min("cut")["cut_point"].alias("cut_point"),
            weighted_count_if(is_test).alias("test_rows"),
            weighted_count_if(is_test & is_misrounded).alias("rounding_misses"),
            F.min("cut")["test_misses"].alias("cut_point_misses"),
        )
    )
