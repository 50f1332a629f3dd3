"""Monitoring for saved models: delivery metrics, feature drift and prediction uncertainty."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from stargrove.functions.metrics import metrics
from stargrove.operators.features import hashed_counts, slot_frequencies
from stargrove.operators.terms import with_terms
from stargrove.plans.inputs import vectorize_for_model, read_delivery_lines
from stargrove.runtime.storage import materialize
from stargrove.settings import FOREST
from stargrove.sources.review_lines import select_valid_reviews, parse_lines
from stargrove.sources.tables import read_rated_reviews, read_stop_words, read_table
from stargrove.trees.model import Forest
from stargrove.trees.scoring import predict_with_stddev, with_predictions
from stargrove.trees.store import load_models

_SOURCES = ("archive", "delivery")


def evaluate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved models on each delivered file to detect bad files before merging."""
    models = load_models(spark, data_dir)
    counts_df = _vectorize_delivery(spark, data_dir, models[FOREST])
    return (
        with_predictions(counts_df, models)
        .unpivot(["file_name", "label"], list(models), "model", "prediction")
        .groupBy("file_name", "model")
        .agg(count("*").alias("n_rows"), *metrics("label"))
    )


def delivery_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the archive and the delivery for slots the saved forest splits on.

    ``z_score`` is the difference between the proportions of rated reviews containing the slot, in
    standard errors. It is null when the standard error is zero or undefined.
    """
    forest = load_models(spark, data_dir)[FOREST]
    archive_df = vectorize_for_model(
        forest, read_rated_reviews(spark, data_dir), data_dir
    )
    delivery_df = _vectorize_delivery(spark, data_dir, forest)
    tagged_archive_df, tagged_delivery_df = (
        df.select(lit(source).alias("source"), "counts")
        for source, df in zip(_SOURCES, (archive_df, delivery_df))
    )
    grouped_by_slot = slot_frequencies(
        tagged_archive_df.union(tagged_delivery_df), ["source"]
    ).groupBy("slot")
    doc_freq_df = materialize(
        grouped_by_slot.pivot("source", list(_SOURCES)).sum("doc_freq")
    )
    row_counts = doc_freq_df.agg(
        *(zeroifnull(F.max(source)) for source in _SOURCES)
    ).first()

    split_slots_df = (
        read_table(spark, data_dir, "model_nodes")
        .filter((col("model") == FOREST) & isnotnull("slot"))
        .groupBy(col("slot").cast("int").alias("slot"))
        .agg(count("*").alias("n_splits"))
    )
    counts_df = split_slots_df.join(doc_freq_df, "slot", "left").fillna(0)
    return counts_df.select(
        "slot", "n_splits", *_two_proportion_test(*map(float, row_counts))
    )


def error_by_tree_spread(
    spark: SparkSession, data_dir: str, step: float = 0.25
) -> DataFrame:
    """Evaluate the saved forest on reviews binned by the standard deviation of tree predictions.

    The standard deviation needs no label, so it can indicate confidence for unrated reviews.
    """
    forest = load_models(spark, data_dir)[FOREST]
    bin_lower_bound = floor(col("trees.spread") / step) * step
    return (
        vectorize_for_model(forest, read_rated_reviews(spark, data_dir), data_dir)
        .withColumn("trees", predict_with_stddev(forest))
        .groupBy(bin_lower_bound.alias("min_spread"))
        .agg(count("*").alias("n_rows"), *metrics("label", "trees.prediction"))
    )


def _vectorize_delivery(spark: SparkSession, data_dir: str, model: Forest) -> DataFrame:
    reviews_df = select_valid_reviews(
        parse_lines(read_delivery_lines(spark, data_dir)), "file_name"
    )
    return hashed_counts(
        with_terms(reviews_df, read_stop_words(spark, data_dir)), len(model.weights)
    )


def _two_proportion_test(n_archive: float, n_delivery: float) -> list[Column]:
    """Return columns for each source's proportion and the pooled two-proportion z-score."""
    archive_freq, delivery_freq = map(col, _SOURCES)
    archive_share = try_divide(archive_freq, lit(n_archive))
    delivery_share = try_divide(delivery_freq, lit(n_delivery))
    total_freq = archive_freq + delivery_freq
    n_total = n_archive + n_delivery
    variance = try_divide(
        total_freq * (n_total - total_freq), lit(n_total * n_archive * n_delivery)
    )
    return [
        archive_share.alias("archive_share"),
        delivery_share.alias("delivery_share"),
        try_divide(delivery_share - archive_share, sqrt(variance)).alias("z_score"),
    ]
