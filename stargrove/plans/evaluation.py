"""Evaluation of logged predictions per run and model."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from stargrove.functions.draws import random_group
from stargrove.functions.metrics import METRICS, metrics, weighted_count_if
from stargrove.functions.numbers import finite_or_null
from stargrove.functions.stars import (
    BUCKETS,
    STARS,
    hit_flags,
    is_whole_star,
    rounded_stars,
    star_bucket,
)
from stargrove.jobs.merges import merge_predictions, prediction_store
from stargrove.runtime.storage import materialize, resolve_output_folder
from stargrove.settings import CLASSIFIERS, DEFAULT_SETTINGS
from stargrove.sources.reports import (
    METRICS_FOLDER,
    read_predictions,
    replace_folder,
    write_predictions,
)
from stargrove.sources.tables import RUN_AND_MODEL, read_table, read_valid_predictions


def score_prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction's rounded rating and three accuracy flags, null if unknown."""
    predictions = read_table(spark, data_dir, "predictions")
    flags = hit_flags(finite_or_null("actual"), "rounded")
    scored = predictions.withColumn("rounded", rounded_stars("prediction")).withColumns(
        flags
    )
    return scored.select(*RUN_AND_MODEL, "review_id", "scored_at", "rounded", *flags)


def regression_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the five metrics per run and model, and write one ``key=value`` file per run."""
    run_metrics = materialize(
        read_valid_predictions(spark, data_dir)
        .groupBy(*RUN_AND_MODEL)
        .agg(count("*").alias("n_rows"), *metrics())
    )
    lines = [
        concat("model", lit(f"_{name}="), col(name).cast("string")) for name in METRICS
    ]
    formatted_metrics = (
        run_metrics.repartition("run_id")
        .sortWithinPartitions(*RUN_AND_MODEL)
        .select("run_id", concat_ws("\n", *lines))
    )
    output = resolve_output_folder(spark, output, "metrics")
    replace_folder(formatted_metrics, output, METRICS_FOLDER, "text", by=["run_id"])
    return run_metrics


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy and the majority-class baseline per run and classifier."""
    is_correct = col("prediction") == col("actual")
    class_counts = (
        read_valid_predictions(spark, data_dir)
        .filter(col("model").isin(*CLASSIFIERS) & is_whole_star("actual"))
        .groupBy(*RUN_AND_MODEL, "actual")
        .agg(count("*").alias("class_rows"), count_if(is_correct).alias("hits"))
    )
    n_rows = F.sum("class_rows")
    return class_counts.groupBy(*RUN_AND_MODEL).agg(
        n_rows.alias("n_rows"),
        count("*").cast("int").alias("n_classes"),
        (F.sum("hits") / n_rows).alias("accuracy"),
        avg(col("hits") / col("class_rows")).alias("balanced_accuracy"),
        (F.max("class_rows") / n_rows).alias("majority_accuracy"),
    )


def star_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full 5x5 confusion matrix of actual vs. rounded predicted stars per run and model."""
    predictions = read_valid_predictions(spark, data_dir).filter(
        is_whole_star("actual")
    )
    matrix = _build_confusion_matrix(
        predictions, col("actual"), rounded_stars("prediction"), STARS
    )
    actual_rows = F.sum("n_rows").over(Window.partitionBy(*RUN_AND_MODEL, "actual"))
    return matrix.withColumn("share", try_divide("n_rows", actual_rows))


def bucket_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for negative, neutral and positive reviews."""
    buckets = star_bucket("actual"), star_bucket(rounded_stars("prediction"))
    is_actual, is_predicted = (
        col(name) == col("bucket") for name in ("actual", "predicted")
    )
    f1_denominator = col("actual_rows") + col("predicted_rows")
    return (
        _build_confusion_matrix(
            read_valid_predictions(spark, data_dir), *buckets, BUCKETS
        )
        .withColumn("bucket", explode(lit(list(BUCKETS))))
        .groupBy(*RUN_AND_MODEL, "bucket")
        .agg(
            weighted_count_if(is_actual).alias("actual_rows"),
            weighted_count_if(is_predicted).alias("predicted_rows"),
            weighted_count_if(is_actual & is_predicted).alias("hits"),
        )
        .withColumns(
            {
                "bucket_precision": try_divide("hits", "predicted_rows"),
                "bucket_recall": try_divide("hits", "actual_rows"),
                "f1": try_divide(2 * col("hits"), f1_denominator),
            }
        )
    )


def export_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export predictions as CSV partitioned by run and model, and return the data read back."""
    output = resolve_output_folder(spark, output, "export")
    write_predictions(
        read_valid_predictions(spark, data_dir), output, "predictions", RUN_AND_MODEL
    )
    exported = read_predictions(
        spark, output, "predictions", "run_id bigint, model string"
    )
    # Empty partition values read back as null. Logged model names are never null, so restore "".
    return exported.fillna("", ["model"]).select(
        *RUN_AND_MODEL, "review_id", "actual", "prediction", "prediction_rounded"
    )


def upsert_latest_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the prediction log in batches, keeping the latest prediction per model and review."""
    store = prediction_store(spark, resolve_output_folder(spark, output, "latest"))
    predictions = read_table(spark, data_dir, "predictions")
    assigned_batch = random_group(
        batches, DEFAULT_SETTINGS.seed, "review_id", "scored_at"
    )
    for batch_no in range(batches):
        merge_predictions(store, predictions.filter(assigned_batch == batch_no))
    return store.current().drop("version")


def _build_confusion_matrix(
    predictions: DataFrame, actual: Column, predicted: Column, classes: Sequence[int]
) -> DataFrame:
    """Count rows per run, model and (``actual``, ``predicted``) class pair, including zero counts.

    Rows are pre-aggregated, so ``collect_list`` holds at most one entry per matrix cell.
    """
    cell = struct(
        actual.cast("int").alias("actual"), predicted.cast("int").alias("predicted")
    )
    all_cells_sql = ", ".join(
        f"named_struct('actual', {a}, 'predicted', {p})"
        for a, p in product(classes, classes)
    )
    return (
        predictions.groupBy(*RUN_AND_MODEL, cell.alias("cell"))
        .count()
        .groupBy(*RUN_AND_MODEL)
        .agg(map_from_entries(collect_list(struct("cell", "count"))).alias("counts"))
        .withColumn("cell", explode(expr(f"array({all_cells_sql})")))
        .withColumn("n_rows", zeroifnull(try_element_at("counts", "cell")))
        .select(*RUN_AND_MODEL, "cell.*", "n_rows")
    )
