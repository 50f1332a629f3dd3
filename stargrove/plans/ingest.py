"""Ingestion of review deliveries and data quality checks on the archive before training."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    inline,
    isnotnull,
    lit,
    percentile,
)

from stargrove.functions.json_objects import FIELD_TYPE, field_types
from stargrove.functions.metrics import weighted_count_if
from stargrove.functions.stars import is_whole_star
from stargrove.functions.text import fingerprint, word_count
from stargrove.jobs.ingest import run_ingest
from stargrove.jobs.merges import (
    initialize_review_store,
    upsert_reviews,
    review_store,
    read_stored_reviews,
)
from stargrove.plans.inputs import read_delivery_lines
from stargrove.runtime.storage import materialize, resolve_output_folder
from stargrove.sources.review_lines import parse_lines, stage_lines
from stargrove.sources.tables import read_rated_reviews, read_table


def ingest_review_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse JSON Lines into a table of ID, text and label, and quarantine invalid lines."""
    output = resolve_output_folder(spark, output, "ingest")
    staged_files = stage_lines(read_table(spark, data_dir, "review_lines"), output)
    return run_ingest(spark, staged_files, output)


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per delivered file, broken down by rejection reason."""
    lines_per_file = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return (
        parse_lines(read_delivery_lines(spark, data_dir))
        .groupBy("file_name", "outcome")
        .agg(*_line_counts())
        .withColumn("share", col("n_lines") / lines_per_file)
        .select("file_name", "outcome", "n_lines", "share", "first_line_no")
    )


def infer_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a delivery's schema: the JSON types of each top-level field and their frequencies."""
    # Append a null sentinel field to every object so the same pass also counts the objects.
    fields = array_append(field_types("line"), lit(None).cast(FIELD_TYPE))
    counts_df = materialize(
        read_delivery_lines(spark, data_dir)
        .select("line_no", inline(fields))
        .groupBy("field_name", "json_type")
        .agg(*_line_counts())
    )
    n_objects = counts_df.agg(F.max("n_lines")).scalar()
    share = (col("n_lines") / n_objects).alias("share")
    named_fields_df = counts_df.filter(isnotnull("field_name"))
    return named_fields_df.select(
        "field_name", "json_type", "n_lines", share, "first_line_no"
    )


def merge_review_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivery into the training table, initializing a new table from the archive."""
    output = resolve_output_folder(spark, output, "merge")
    store = review_store(spark, output)
    if not store.count():
        initialize_review_store(store, read_rated_reviews(spark, data_dir))
    upsert_reviews(store, read_delivery_lines(spark, data_dir), output)
    return read_stored_reviews(store)


def review_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate review IDs; a single version means the review was redelivered unchanged."""
    versions_df = (
        read_rated_reviews(spark, data_dir)
        .filter(isnotnull("review_id"))
        .groupBy("review_id", "stars", fingerprint("text"))
        .agg(
            count("*").alias("copies"),
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
        )
    )
    review_stats_df = versions_df.groupBy("review_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.min("first_record_no").alias("first_record_no"),
        F.max("last_record_no").alias("last_record_no"),
    )
    return review_stats_df.filter(col("copies") > 1)


def rating_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training data by label: class imbalance, off-scale labels and review length."""
    # Review length has low cardinality, so compute the exact median from a small histogram.
    histogram_df = materialize(
        read_rated_reviews(spark, data_dir)
        .groupBy("stars", word_count("text").alias("n_words"))
        .agg(count("*").alias("reviews"))
    )
    n_words = col("n_words")
    n_reviews = col("reviews")
    n_rows = F.sum(n_reviews)
    return histogram_df.groupBy("stars").agg(
        is_whole_star("stars").alias("on_scale"),
        n_rows.alias("n_rows"),
        (n_rows / histogram_df.agg(n_rows).scalar()).alias("share"),
        weighted_count_if(n_words == 0, n_reviews).alias("wordless"),
        (F.sum(n_words * n_reviews) / n_rows).alias("mean_words"),
        percentile(n_words, 0.5, n_reviews).alias("median_words"),
        F.max(n_words).alias("max_words"),
    )


def _line_counts() -> list[Column]:
    return [count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")]
