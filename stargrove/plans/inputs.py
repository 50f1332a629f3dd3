"""Shared loading and preprocessing steps for queries on review text."""

from pyspark.sql import DataFrame, SparkSession

from stargrove.functions.text import exclude_negations
from stargrove.operators.features import hashed_counts
from stargrove.operators.skew import spread
from stargrove.operators.terms import with_terms
from stargrove.sources.tables import read_stop_words, read_table
from stargrove.trees.model import Forest


def extract_review_terms(
    reviews_df: DataFrame, data_dir: str, keep_negations: bool = False
) -> DataFrame:
    """Tokenize reviews into words and terms, using the stop words in ``data_dir``."""
    stop_words = read_stop_words(reviews_df.sparkSession, data_dir)
    if keep_negations:
        stop_words = exclude_negations(stop_words)
    return with_terms(spread(reviews_df, "record_no"), stop_words)


def vectorize_for_model(
    model: Forest, reviews_df: DataFrame, data_dir: str
) -> DataFrame:
    """Add the ``counts`` vector that a saved model expects and rename ``stars`` to ``label``."""
    counts_df = hashed_counts(
        extract_review_terms(reviews_df, data_dir), len(model.weights)
    )
    return counts_df.withColumnRenamed("stars", "label")


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw delivery lines, distributed across partitions for parallel parsing."""
    return spread(read_table(spark, data_dir, "review_lines"), "line_no")
