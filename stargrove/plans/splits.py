"""Train/test splits, label balance, baseline metrics and class weights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, try_divide, when, zeroifnull

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.metrics import metrics
from stargrove.functions.text import fingerprint
from stargrove.operators.classes import class_weight_table
from stargrove.operators.examples import split_side_by_id, split_side_by_record
from stargrove.runtime.storage import materialize, resolve_output_folder
from stargrove.settings import DEFAULT_SETTINGS, Settings
from stargrove.sources.reports import store_table
from stargrove.sources.tables import read_rated_reviews, read_whole_star_reviews


def seeded_random_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each rated record to train or test. A seed gives the same split on any cluster."""
    split_col = split_side_by_record(settings).alias("side")
    return read_rated_reviews(spark, data_dir).select("record_no", "stars", split_col)


def stable_id_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split reviews by ID and write them partitioned by split.

    New data never reassigns an existing review, and no review is in both train and test.
    """
    reviews = read_rated_reviews(spark, data_dir).withColumn(
        "side", split_side_by_id(settings)
    )
    saved_reviews = store_table(
        reviews, resolve_output_folder(spark, output, "split"), "sides", by=["side"]
    )
    return saved_reviews.select("record_no", "review_id", "side")


def split_label_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count train and test rows per label, and the test rows whose text also occurs in train."""
    reviews = read_rated_reviews(spark, data_dir).withColumn(
        "text", fingerprint("text")
    )
    # Duplicate texts are aggregated to one row per label before this window is applied.
    in_train = F.max(TRAIN).over(Window.partitionBy("text")) > 0
    label_counts = materialize(
        _count_rows_per_split(reviews, settings, "text", "stars")
        .withColumn("test_seen", when(in_train, col(TEST)).otherwise(0))
        .groupBy("stars")
        .agg(*(F.sum(name).alias(name) for name in (TRAIN, TEST, "test_seen")))
    )
    share_cols = [
        try_divide(split, label_counts.agg(F.sum(split)).scalar()).alias(
            f"{split}_share"
        )
        for split in (TRAIN, TEST)
    ]
    total_reviews = (col(TRAIN) + col(TEST)).alias("reviews")
    return label_counts.select(
        "stars", total_reviews, TRAIN, TEST, *share_cols, "test_seen"
    )


def mean_baseline_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate a baseline that predicts the mean training rating for every test row."""
    label_counts = materialize(
        _count_rows_per_split(read_rated_reviews(spark, data_dir), settings, "stars")
    )
    train_label_sum = F.sum(col("stars") * col(TRAIN))
    train_mean = label_counts.agg(try_divide(train_label_sum, F.sum(TRAIN))).scalar()
    return label_counts.withColumn("prediction", train_mean).agg(
        *(zeroifnull(F.sum(split)).alias(split) for split in (TRAIN, TEST)),
        F.max("prediction").alias("prediction"),
        *metrics("stars", "prediction", rows=TEST),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each whole-star review by the inverse frequency of its rating."""
    reviews = read_whole_star_reviews(spark, data_dir)
    weight_lookup = broadcast(class_weight_table(reviews, "stars"))
    return reviews.join(weight_lookup, "stars").select(
        "record_no", "stars", "class_rows", "weight"
    )


def _count_rows_per_split(
    reviews: DataFrame, settings: Settings, *keys: str
) -> DataFrame:
    count_exprs = [
        count_if(col("side") == split).alias(split) for split in (TRAIN, TEST)
    ]
    return (
        reviews.withColumn("side", split_side_by_id(settings))
        .groupBy(*keys)
        .agg(*count_exprs)
    )
