"""Tracking and reporting for submitted runs, based on their metrics files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    forall,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    startswith,
    substr,
    when,
)

from stargrove.functions.numbers import DIGITS, parse_decimal, parse_integer
from stargrove.jobs.training import TOTAL_SECONDS
from stargrove.operators.ranking import median_per_group, top_n_per_group
from stargrove.plans.training_runs import train_and_compare
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import resolve_output_folder
from stargrove.settings import MAX_TREE_DEPTH, DEFAULT_SETTINGS, REGRESSORS, Settings
from stargrove.sources.reports import store_table
from stargrove.sources.tables import read_table

logger = logging.getLogger(__name__)

# Settings that must match for runs to be comparable, as column name -> metrics file key.
CONFIG_KEYS = {
    "input_path": "input",
    "num_features": "numFeatures",
    "train_fraction": "trainFraction",
    "max_depth": "maxDepth",
    "num_trees": "numTrees",
}
METRIC_KEYS = (
    "dt_rmse",
    "rf_rmse",
    "dt_train_seconds",
    "rf_train_seconds",
    TOTAL_SECONDS,
)

_RETRAINED_SCHEMA = (
    "model string, run_id bigint, num_features int, train_fraction double, max_depth int, "
    "num_trees int, seed bigint, recorded_rmse double, reviews bigint, train bigint, test bigint, "
    "rmse double"
)


def collect_run_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all run metrics to one typed table that flags missing and incomplete files."""
    output = resolve_output_folder(spark, output, "runs")
    metrics_df = store_table(
        _read_runs_with_metrics(spark, data_dir).drop("args"), output, "run_metrics"
    )
    if n_missing := metrics_df.filter(col("status") == "missing").count():
        logger.warning(
            "%d runs left no metrics file; their status is 'missing'", n_missing
        )
    return metrics_df


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unfinished runs, whether each can be retried, and the settings to retry it with."""
    lines_df = read_table(spark, data_dir, "run_metric_lines")
    finished_df = lines_df.filter(col("line").startswith(f"{TOTAL_SECONDS}=")).select(
        "run_id"
    )
    runs = read_table(spark, data_dir, "runs").join(
        finished_df.distinct(), "run_id", "anti"
    )
    return _validate_arguments(runs)


def cluster_speedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median runtime, speedup and efficiency by cluster size, per input and configuration."""
    values = {name: _last_value(key) for name, key in CONFIG_KEYS.items()}
    values["seconds"] = parse_decimal(_last_value(TOTAL_SECONDS))
    metrics_df = (
        _aggregate_per_run(spark, data_dir, values).dropna().filter(col("seconds") > 0)
    )
    timings_df = (
        read_table(spark, data_dir, "runs")
        .filter(col("workers") > 0)
        .join(metrics_df, "run_id")
    )

    config_window = Window.partitionBy(*CONFIG_KEYS).orderBy("workers")
    speedup = first("median").over(config_window) / col("median")
    efficiency = speedup * first("workers").over(config_window) / col("workers")
    return median_per_group(timings_df, [*CONFIG_KEYS, "workers"], "seconds").select(
        *CONFIG_KEYS,
        "workers",
        col("n_rows").alias("n_runs"),
        col("median").alias("median_seconds"),
        speedup.alias("speedup"),
        efficiency.alias("efficiency"),
    )


def best_runs_per_input(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Return the runs with the lowest test RMSE for each input and model, with their settings."""
    setting_cols = ["num_features", "max_depth", "num_trees"]
    values = {
        name: _last_value(CONFIG_KEYS[name]) for name in ("input_path", *setting_cols)
    }
    rmse_by_model = {
        model: parse_decimal(_last_value(f"{model}_rmse")) for model in REGRESSORS
    }
    candidates_df = (
        _aggregate_per_run(spark, data_dir, values | rmse_by_model)
        .unpivot(["run_id", *values], list(rmse_by_model), "model", "rmse")
        .dropna(subset=["input_path", "rmse"])
    )
    best_runs_df = top_n_per_group(
        candidates_df, ["input_path", "model"], ["rmse", "run_id"], size
    )
    return best_runs_df.select(
        "input_path", "model", "place", "run_id", "rmse", *setting_cols
    )


def retrain_best_recorded_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on the delivery with the best forest run's settings and compare old and new RMSE.

    Only complete runs with valid arguments are eligible. The new run writes to
    ``<output>/run_<id>``.
    """
    complete_df = _read_runs_with_metrics(spark, data_dir).filter(
        col("status") == "complete"
    )
    valid_df = _validate_arguments(complete_df, "dt_rmse", "rf_rmse").filter(
        col("verdict") == "retry"
    )
    best_run = valid_df.orderBy("rf_rmse", "run_id").first()
    if best_run is None:
        return create_local_dataframe(spark, [], _RETRAINED_SCHEMA)

    params = [
        best_run.num_features,
        best_run.train_fraction,
        best_run.max_depth,
        best_run.num_trees,
        best_run.seed,
    ]
    cli_args = " ".join(Settings(*params).by_key().values())
    logger.info(
        "run %d is best; give train, ladder or series: %s", best_run.run_id, cli_args
    )
    run_dir = (
        f"{resolve_output_folder(spark, output, 'retraining')}/run_{best_run.run_id}"
    )
    rows = [
        (result.model, best_run.run_id, *params, best_run[f"{result.model}_rmse"])
        + (result.reviews, result.train, result.test, result.rmse)
        for result in train_and_compare(
            spark, data_dir, run_dir, Settings(*params)
        ).collect()
    ]
    return create_local_dataframe(spark, rows, _RETRAINED_SCHEMA)


def _read_runs_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run with its metrics file ``status``, typed metric values and ``args``."""
    values = {
        "input_path": _last_value("input"),
        "reviews": parse_integer(_last_value("reviews"), "bigint", DIGITS),
        **{key: parse_decimal(_last_value(key)) for key in METRIC_KEYS},
    }
    has_nulls = greatest(*map(isnull, values))
    metrics_df = _aggregate_per_run(spark, data_dir, values).withColumn(
        "status", when(has_nulls, "incomplete").otherwise("complete")
    )
    runs = read_table(spark, data_dir, "runs").join(metrics_df, "run_id", "left")
    return runs.fillna("missing", ["status"]).select(
        "run_id", "status", *values, "args"
    )


def _validate_arguments(runs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each run's validation ``verdict`` and, if retryable, its parsed paths and settings."""
    paths = {"input_path": get("args", 0), "output_path": get("args", 1)}
    num_features, train_fraction, max_depth, num_trees, seed = (
        coalesce(get("args", position), lit(default))
        for position, default in enumerate(
            DEFAULT_SETTINGS.by_key().values(), len(paths)
        )
    )
    parsed_args = paths | {
        "num_features": parse_integer(num_features, "int"),
        "train_fraction": parse_decimal(train_fraction),
        "max_depth": parse_integer(max_depth, "int"),
        "num_trees": parse_integer(num_trees, "int"),
        "seed": parse_integer(seed, "bigint"),
    }
    is_valid = (
        forall("args", lambda arg: arg.isNotNull())
        & (col("num_features") >= 1)
        & (col("train_fraction") > 0)
        & (col("train_fraction") < 1)
        & col("max_depth").between(0, MAX_TREE_DEPTH)
        & (col("num_trees") >= 1)
        & isnotnull("seed")
    )
    verdict = (
        when(~F.size("args").between(len(paths), len(parsed_args)), "usage")
        .when(is_valid, "retry")
        .otherwise("bad_value")
    )
    retry_cols = [
        when(col("verdict") == "retry", col(name)).alias(name) for name in parsed_args
    ]
    validated_df = runs.withColumns(parsed_args).withColumn("verdict", verdict)
    return validated_df.select("run_id", "verdict", *retry_cols, *passthrough_cols)


def _aggregate_per_run(
    spark: SparkSession, data_dir: str, values: dict[str, Column]
) -> DataFrame:
    """Return one row per run that has metric lines, using :func:`_last_value` aggregates."""
    lines_df = read_table(spark, data_dir, "run_metric_lines")
    return lines_df.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in values.items())
    )


def _last_value(key: str) -> Column:
    """Aggregate to the value of the last ``key=`` line, since a retry overrides earlier attempts."""
    prefix = f"{key}="
    position = when(startswith("line", lit(prefix)), col("line_pos"))
    return substr(max_by("line", position), lit(len(prefix) + 1))
