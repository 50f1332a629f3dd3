"""Convert reviews to labeled examples and assign them to the train or test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stargrove.functions.draws import TRAIN, random_split_side, deterministic_split_side
from stargrove.settings import Settings


def build_examples(reviews: DataFrame, split_col: Column) -> DataFrame:
    """Select training columns from tokenized reviews, using the record number as ``row_key``."""
    row_key = col("record_no").alias("row_key")
    label = col("stars").alias("label")
    return reviews.select(row_key, split_col.alias("side"), label, "terms")


def split_side_by_record(settings: Settings) -> Column:
    """Randomly assign each record to the train or test split, independently of other records."""
    return random_split_side(settings.train_fraction, settings.seed, "record_no")


def split_side_by_id(settings: Settings) -> Column:
    """Assign all records with the same ``review_id`` to the same split."""
    return deterministic_split_side("review_id", settings.train_fraction, settings.seed)


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the training split, on which weights, vocabularies and models may be fitted."""
    return df.filter(col("side") == TRAIN)
