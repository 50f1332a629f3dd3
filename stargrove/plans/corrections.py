"""User and business bias correction and prediction intervals for the saved random forest."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.metrics import absolute_error, rmse
from stargrove.functions.numbers import is_finite
from stargrove.functions.stars import (
    HIGHEST,
    LOWEST,
    clamp_to_star_range,
    rounded_stars,
)
from stargrove.operators.examples import split_side_by_id, filter_train_rows
from stargrove.operators.joins import skew_aware_join
from stargrove.operators.offsets import fit_offsets
from stargrove.operators.ranking import with_cumulative_counts
from stargrove.plans.inputs import vectorize_for_model
from stargrove.runtime.storage import resolve_output_folder, scratch_table
from stargrove.settings import DEFAULT_SETTINGS, FOREST
from stargrove.sources.reports import store_table, write_metrics
from stargrove.sources.tables import read_rated_reviews, read_reviews_with_text
from stargrove.trees.scoring import prediction_column
from stargrove.trees.store import load_models

logger = logging.getLogger(__name__)

_OFFSET_COLUMNS = {"user_id": "user_offset", "business_id": "business_offset"}
_CALIBRATION = "calibration"


def user_business_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalty: float = 10.0,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Adjust the saved forest's predictions for per-user and per-business rating bias.

    Offsets are fitted on the ID-based training split, and ``penalty`` shrinks those with few
    reviews towards zero. Writes both offset tables and the test RMSE before and after adjustment.
    """
    output = resolve_output_folder(spark, output, "offsets")
    df = scored = _score_reviews(
        read_rated_reviews(spark, data_dir), data_dir, *_OFFSET_COLUMNS
    )
    train = filter_train_rows(scored).withColumn(
        "error", col("actual") - col("pred_rf")
    )
    offsets = fit_offsets(train, list(_OFFSET_COLUMNS), "error", penalty, tolerance)
    for key, offset_col in _OFFSET_COLUMNS.items():
        key_offsets = (
            offsets.filter(col("kind") == key)
            .select("id", "offset")
            .toDF(key, offset_col)
        )
        key_offsets = store_table(key_offsets, output, f"{offset_col}s")
        # Wrap the join key in a struct so nulls match, and are salted if skewed, like any other key.
        df, key_offsets = (
            side.withColumn(key, struct(key)) for side in (df, key_offsets)
        )
        df = scratch_table(
            skew_aware_join(df, key_offsets, [key], "left").fillna(0.0, [offset_col])
        )

    df = df.withColumn(
        "adjusted", sum(map(col, _OFFSET_COLUMNS.values()), col("pred_rf"))
    )
    rmse_exprs = (
        rmse("actual", name).alias(f"{name}_rmse") for name in ("pred_rf", "adjusted")
    )
    report = df.filter(col("side") == TEST).agg(*rmse_exprs).first().asDict()
    logger.info("test error before and after the offsets: %s", report)
    write_metrics(spark, report, output)
    return df.select(
        "record_no", "side", "actual", "pred_rf", *_OFFSET_COLUMNS.values(), "adjusted"
    )


def rating_prediction_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None, percent: int = 90
) -> DataFrame:
    """Compute a split conformal prediction interval for each review's star rating.

    The margin is an exact order statistic of the absolute errors on the ID-based training split,
    grouped by rounded prediction. If a group has too few calibration rows, its margin is null and
    the interval spans the full rating scale. Writes the intervals to ``ranges`` and their
    empirical coverage on the test split to ``coverage``.
    """
    output = resolve_output_folder(spark, output, "intervals")
    group_col = "pred_rf_rounded"
    role = when(~is_finite("actual"), "unrated").when(
        col("side") == TRAIN, _CALIBRATION
    )
    scored = _score_reviews(
        read_reviews_with_text(spark, data_dir), data_dir
    ).withColumns({"role": role.otherwise(TEST), group_col: rounded_stars("pred_rf")})
    margins = _compute_margins(
        scored.filter(col("role") == _CALIBRATION), group_col, percent
    )
    half_width = coalesce("margin", lit(float("inf")))
    intervals = scratch_table(
        scored.join(broadcast(margins), group_col, "left").select(
            *("record_no", "role", "pred_rf", group_col),
            zeroifnull("peers").alias("peers"),
            "margin",
            clamp_to_star_range(col("pred_rf") - half_width).alias("stars_low"),
            clamp_to_star_range(col("pred_rf") + half_width).alias("stars_high"),
            "actual",
        )
    )
    is_covered = col("actual").between(col("stars_low"), col("stars_high"))
    coverage_rate = avg(when(col("role") == TEST, is_covered.cast("double"))).alias(
        "held_share"
    )
    coverage = store_table(
        intervals.groupBy(group_col, "margin").agg(coverage_rate), output, "coverage"
    )
    for row in coverage.orderBy(group_col).take(HIGHEST - LOWEST + 1):
        logger.info(
            "predicted %s stars: margin %s holds a share of %s of the test rows", *row
        )
    return store_table(intervals.drop("actual"), output, "ranges")


def _score_reviews(reviews: DataFrame, data_dir: str, *extra_cols: str) -> DataFrame:
    forest = load_models(reviews.sparkSession, data_dir)[FOREST]
    scores = vectorize_for_model(forest, reviews, data_dir).select(
        "record_no",
        split_side_by_id(DEFAULT_SETTINGS).alias("side"),
        col("label").alias("actual"),
        prediction_column(forest).alias("pred_rf"),
        *extra_cols,
    )
    return scratch_table(scores)


def _compute_margins(calibration: DataFrame, group_col: str, percent: int) -> DataFrame:
    """Return the row count (``peers``) and ``margin`` per rounded prediction (at most five rows)."""
    errors = calibration.groupBy(
        group_col, absolute_error("actual", "pred_rf").alias("error")
    )
    ranked = with_cumulative_counts(errors.count(), [group_col], "error", "count")
    rank = expr(f"({percent:d} * (group_rows + 1) + 99) DIV 100")
    rows_below = col("rows_below")
    error_at_rank = when(
        rank.between(rows_below + 1, rows_below + col("count")), col("error")
    )
    return ranked.groupBy(group_col).agg(
        F.max("group_rows").alias("peers"), F.max(error_at_rank).alias("margin")
    )
