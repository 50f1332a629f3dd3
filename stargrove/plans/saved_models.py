"""Score with, evaluate, explain and refresh the saved decision tree and random forest."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
    zeroifnull,
)

from stargrove.operators.features import hashed_counts
from stargrove.operators.pairs import with_rounded_predictions
from stargrove.plans.inputs import vectorize_for_model, extract_review_terms
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import resolve_output_folder
from stargrove.settings import DEFAULT_SETTINGS, FOREST, REGRESSORS
from stargrove.sources.reports import store_table
from stargrove.sources.tables import (
    read_rated_reviews,
    read_table,
    table_path,
    read_reviews_with_text,
)
from stargrove.sources.versions import VersionedFolder
from stargrove.trees.scoring import (
    sum_errors_by_forest_size,
    aggregate_leaf_totals,
    slot_contributions,
    with_predictions,
)
from stargrove.trees.store import load_models, save_model_tables

MIN_CONTRIBUTION = 1e-6


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each review's rating with the saved tree and forest, and write the scores."""
    models = load_models(spark, data_dir)
    features = vectorize_for_model(
        models[FOREST], read_reviews_with_text(spark, data_dir), data_dir
    )
    models_by_column = {f"pred_{model}": models[model] for model in REGRESSORS}
    scores = with_rounded_predictions(
        with_predictions(features.select("record_no", "counts"), models_by_column)
    )
    return store_table(scores, resolve_output_folder(spark, output, "scores"), "scores")


def forest_size_depth_curve(
    spark: SparkSession, data_dir: str, max_depth: int = DEFAULT_SETTINGS.max_depth
) -> DataFrame:
    """Compute the saved forest's RMSE and MAE for each tree count and depth in one traversal."""
    forest = load_models(spark, data_dir)[FOREST]
    features = vectorize_for_model(
        forest, read_rated_reviews(spark, data_dir), data_dir
    )
    param_grid = product(range(1, len(forest.trees) + 1), range(max_depth + 1))
    return (
        create_local_dataframe(spark, param_grid, "num_trees int, max_depth int")
        .join(
            sum_errors_by_forest_size(features, forest, max_depth),
            ["num_trees", "max_depth"],
            "left",
        )
        .select(
            "num_trees",
            "max_depth",
            zeroifnull("n_rows").alias("n_rows"),
            sqrt(col("squared_error") / col("n_rows")).alias("rmse"),
            (col("absolute_error") / col("n_rows")).alias("mae"),
        )
    )


def refresh_saved_model_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-estimate every node's value from current reviews and save a new model version."""
    models = load_models(spark, data_dir)
    features = vectorize_for_model(
        models[FOREST], read_rated_reviews(spark, data_dir), data_dir
    )
    node_keys = ["model", "tree_no", "node_no"]
    # Rows are aggregated per leaf. Right-shifting a leaf's node number yields its ancestors.
    shifts = sequence(lit(0), length(F.bin("node_no")) - 1)
    path_nodes = transform(
        shifts, lambda shift: call_function("shiftright", col("node_no"), shift)
    )
    node_stats = (
        aggregate_leaf_totals(features, models)
        .withColumn("node_no", explode(path_nodes))
        .groupBy(*node_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("label_sum") / F.sum("n_rows")).alias("mean"),
        )
    )
    refreshed_nodes = (
        read_table(spark, data_dir, "model_nodes")
        .join(node_stats, node_keys, "left")
        .select(
            *node_keys,
            "slot",
            "threshold",
            zeroifnull("n_rows").alias("n_rows"),
            col("node_value").alias("old_value"),
            coalesce("mean", "node_value").alias("node_value"),
        )
    )
    with VersionedFolder(
        spark, f"{resolve_output_folder(spark, output, 'refresh')}/models"
    ).writing() as folder:
        save_model_tables(
            folder, refreshed_nodes, read_table(spark, data_dir, "model_slots")
        )
    saved_nodes = spark.read.schema(refreshed_nodes.schema).parquet(
        table_path(folder, "model_nodes")
    )
    return saved_nodes.select(
        *node_keys, "n_rows", "old_value", col("node_value").alias("new_value")
    )


def explain_forest_predictions(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Return the top ``size`` terms in each review by contribution to its forest prediction."""
    forest = load_models(spark, data_dir)[FOREST]
    reviews = extract_review_terms(read_reviews_with_text(spark, data_dir), data_dir)
    features = hashed_counts(
        reviews.withColumn("own_terms", col("terms")), len(forest.weights)
    )
    top_contributions = posexplode(
        slot_contributions(forest, size, MIN_CONTRIBUTION)
    ).alias("above", "top")
    return (
        features.withColumnRenamed("own_terms", "terms")
        .select("record_no", top_contributions)
        .select("record_no", (col("above") + 1).alias("place"), "top.*")
    )
