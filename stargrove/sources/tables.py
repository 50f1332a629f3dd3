"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stargrove.functions.numbers import is_finite
from stargrove.functions.stars import is_whole_star
from stargrove.runtime.bounded import collect_at_most

SCHEMAS = {
    "reviews": (
        "record_no bigint, review_id string, user_id string, business_id string, stars double, "
        "votes int, text string, posted_at timestamp, received_at timestamp"
    ),
    "review_lines": "line_no bigint, file_name string, line string",
    "predictions": (
        "run_id bigint, model string, review_id string, actual double, prediction double, "
        "scored_at timestamp"
    ),
    "runs": "run_id bigint, submitted_at timestamp, workers int, args array<string>",
    "run_metric_lines": "run_id bigint, line_pos int, line string",
    "stop_words": "word string",
    "model_slots": "slot bigint, weight double",
    "model_nodes": (
        "model string, tree_no int, node_no int, slot bigint, threshold double, node_value double"
    ),
}

# Default grouping keys for evaluating the prediction log.
RUN_AND_MODEL = ("run_id", "model")

MAX_STOP_WORDS = 50_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Fails fast if the table is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reviews_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with non-null (possibly empty) text, for scoring."""
    return read_table(spark, data_dir, "reviews").filter(col("text").isNotNull())


def read_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with non-null text and a finite star rating, for training regressors."""
    return read_reviews_with_text(spark, data_dir).filter(is_finite("stars"))


def read_whole_star_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with text and a whole-star rating, cast to int, for training classifiers."""
    reviews_df = read_reviews_with_text(spark, data_dir).filter(is_whole_star("stars"))
    return reviews_df.withColumn("stars", col("stars").try_cast("int"))


def read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged predictions whose actual and predicted values are both finite."""
    predictions_df = read_table(spark, data_dir, "predictions")
    return predictions_df.filter(is_finite("actual") & is_finite("prediction"))


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted stop words to remove before term extraction."""
    words_df = read_table(spark, data_dir, "stop_words")
    return sorted(
        collect_at_most(words_df, MAX_STOP_WORDS, "stop words")["word"].to_pylist()
    )
