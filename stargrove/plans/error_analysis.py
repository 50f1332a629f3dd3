"""Error analysis of logged predictions by business, review length, month and term.

The prediction log and the reviews table are both aggregated by review before joining, so a skewed
review ID in either table contributes only a few rows to the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    month,
    sqrt,
    when,
    year,
)

from stargrove.functions.metrics import (
    absolute_error,
    mae,
    metrics_from_sums,
    weighted_count_if,
    metric_sums,
    squared_error,
)
from stargrove.functions.numbers import finite_or_null, is_finite
from stargrove.functions.stars import (
    HIGHEST,
    LOWEST,
    NEGATIVE,
    rounded_stars,
    star_bucket,
)
from stargrove.functions.text import word_count
from stargrove.functions.utc import utc_month
from stargrove.operators.ranking import latest_per_key, top_n_per_group
from stargrove.operators.terms import explode_distinct_terms, with_terms
from stargrove.settings import FOREST, REGRESSORS
from stargrove.sources.tables import read_stop_words, read_table, read_valid_predictions

# Inclusive lower bound of each review length bucket, in words.
LENGTH_BUCKET_BOUNDS = (0, 10, 25, 50, 100, 200, 400)


def worst_errors_per_business(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Return each business's reviews with the largest absolute forest error, including their text."""
    errors = _forest_predictions_with_business(spark, data_dir).withColumn(
        "abs_error", absolute_error()
    )
    top_errors = top_n_per_group(
        errors, ["business_id"], [desc("abs_error"), "review_id"], size
    )
    # Join the text after ranking to keep it out of the ranking's shuffle and sort.
    texts = read_table(spark, data_dir, "reviews").select("record_no", "text")
    return top_errors.join(texts, "record_no").select(
        "business_id", "place", "review_id", "actual", "prediction", "abs_error", "text"
    )


def business_rating_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's mean rating predicted from text alone with its actual mean rating."""
    is_negative = star_bucket(rounded_stars("prediction")) == NEGATIVE
    return (
        _forest_predictions_with_business(spark, data_dir)
        .groupBy("business_id")
        .agg(
            *_review_summary_aggregates(),
            count_if(is_negative).alias("predicted_negative"),
        )
    )


def terms_behind_errors(
    spark: SparkSession, data_dir: str, least_reviews: int = 10
) -> DataFrame:
    """Aggregate the forest's errors by unigram and bigram to show over- and underprediction."""
    matched = _latest_forest_predictions(spark, data_dir).join(
        _read_latest_reviews(spark, data_dir, "text"), "review_id"
    )
    reviews = with_terms(matched, read_stop_words(spark, data_dir))
    return (
        explode_distinct_terms(reviews, "actual", "prediction")
        .groupBy("term")
        .agg(*_review_summary_aggregates())
        .filter(col("n_reviews") >= least_reviews)
    )


def error_by_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five evaluation metrics per model and review length bucket, across all runs."""
    lengths = _read_latest_reviews(spark, data_dir, word_count("text").alias("n_words"))
    lower_bounds = [
        when(col("n_words") >= bound, bound) for bound in LENGTH_BUCKET_BOUNDS
    ]
    return (
        _aggregate_log_by_review(spark, data_dir, *metric_sums())
        .join(lengths.filter(isnotnull("n_words")), "review_id")
        .groupBy("model", greatest(*lower_bounds).alias("min_words"))
        .agg(*metrics_from_sums())
    )


def monthly_error_drift(
    spark: SparkSession, data_dir: str, prior_months: int = 3
) -> DataFrame:
    """Compare each model's RMSE per posting month with its RMSE over the preceding months."""
    measures = {
        "n_rows": lit(1),
        "actual": col("actual"),
        "prediction": col("prediction"),
        "squares": squared_error(),
    }
    review_months = _read_latest_reviews(
        spark, data_dir, utc_month("posted_at").alias("posted_month")
    )
    monthly_totals = (
        _aggregate_log_by_review(
            spark, data_dir, *(F.sum(v).alias(name) for name, v in measures.items())
        )
        .join(review_months.filter(isnotnull("posted_month")), "review_id")
        .groupBy("model", "posted_month")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    month_index = year("posted_month") * 12 + month("posted_month")
    prior_window = (
        Window.partitionBy("model").orderBy(month_index).rangeBetween(-prior_months, -1)
    )
    n_rows = col("n_rows")
    return monthly_totals.select(
        "model",
        "posted_month",
        "n_rows",
        (col("actual") / n_rows).alias("mean_actual"),
        (col("prediction") / n_rows).alias("mean_prediction"),
        sqrt(col("squares") / n_rows).alias("rmse"),
        sqrt(
            F.sum("squares").over(prior_window) / F.sum(n_rows).over(prior_window)
        ).alias("prior_rmse"),
    )


def prediction_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per run: invalid values, duplicates, unmatched rows, stale labels."""
    is_valid = is_finite("actual") & is_finite("prediction")
    is_out_of_range = ~finite_or_null("prediction").between(LOWEST, HIGHEST)
    label_counts = (
        read_table(spark, data_dir, "predictions")
        .groupBy(
            "run_id", "review_id", "model", finite_or_null("actual").alias("label")
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("unusable"),
            count_if(is_out_of_range).alias("off_scale"),
        )
    )

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    row_counts = [sum_column("n_rows"), sum_column("unusable"), sum_column("off_scale")]
    has_id = isnotnull("review_id")
    has_tree, has_forest = (bool_or(col("model") == model) for model in REGRESSORS)
    latest_ratings = _read_latest_reviews(
        spark, data_dir, finite_or_null("stars").alias("stars")
    )
    review_counts = (
        label_counts.filter(has_id)
        .join(latest_ratings, "review_id", "left")
        .unionByName(label_counts.filter(~has_id), allowMissingColumns=True)
        .groupBy("run_id", "review_id")
        .agg(
            *row_counts,
            count_distinct("model").alias("models"),
            (has_tree != has_forest).alias("is_unpaired"),
            weighted_count_if(has_id & isnull("record_no")).alias("unknown_id"),
            weighted_count_if(col("label") != col("stars")).alias("stale_label"),
        )
    )
    return review_counts.groupBy("run_id").agg(
        *row_counts,
        weighted_count_if(~has_id).alias("no_id"),
        weighted_count_if(has_id, col("n_rows") - col("models")).alias("surplus"),
        count_if(has_id & col("is_unpaired")).alias("unpaired"),
        sum_column("unknown_id"),
        sum_column("stale_label"),
    )


def _read_latest_reviews(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return the given columns from the latest record for each review."""
    records = read_table(spark, data_dir, "reviews").filter(isnotnull("review_id"))
    projected = records.select("review_id", "record_no", *columns)
    return latest_per_key(projected, ["review_id"], ["record_no"])


def _aggregate_log_by_review(
    spark: SparkSession, data_dir: str, *sums: Column
) -> DataFrame:
    return (
        read_valid_predictions(spark, data_dir).groupBy("review_id", "model").agg(*sums)
    )


def _latest_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = (
        read_valid_predictions(spark, data_dir)
        .filter(col("model") == FOREST)
        .drop("model")
    )
    return latest_per_key(
        predictions, ["review_id"], ["scored_at", "run_id", "prediction", "actual"]
    )


def _forest_predictions_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    businesses = _read_latest_reviews(spark, data_dir, "business_id").filter(
        isnotnull("business_id")
    )
    return _latest_forest_predictions(spark, data_dir).join(businesses, "review_id")


def _review_summary_aggregates() -> list[Column]:
    return [
        count("*").alias("n_reviews"),
        avg("actual").alias("mean_actual"),
        avg("prediction").alias("mean_prediction"),
        mae().alias("mae"),
    ]
