"""Run the training job across multiple configurations or input sizes."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stargrove.jobs.subsets import DEFAULT_SUBSET_SIZES, plan_subsets, write_subset
from stargrove.jobs.training import TOTAL_SECONDS, run_training
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.settings import (
    DEFAULT_SETTINGS,
    LARGE_SETTINGS,
    LEARNER_KEY,
    SETTING_KEYS,
    Settings,
)
from stargrove.sources.reports import read_metrics, write_metrics

logger = logging.getLogger(__name__)

STANDARD_SERIES = {"small": DEFAULT_SETTINGS, "large": LARGE_SETTINGS}

# Maps each summary column to its data type and its key in the metrics file.
_SUMMARY_COLUMNS = {
    "reviews": ("bigint", "reviews"),
    "num_features": ("int", "numFeatures"),
    "num_trees": ("int", "numTrees"),
    "train": ("bigint", "train"),
    "test": ("bigint", "test"),
    "dt_rmse": ("double", "dt_rmse"),
    "rf_rmse": ("double", "rf_rmse"),
}


def run_series(
    spark: SparkSession,
    input_path: str,
    output: str,
    runs: Mapping[str, Settings] = STANDARD_SERIES,
    only: str | None = None,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Execute the named runs in order, or ``only`` one, and summarize their metrics files.

    Each run writes to ``<output>/runs/<name>``, and its metrics are copied to
    ``<output>/results/<name>``. A run that already completed with the same input and settings is
    skipped and marked ``reused``. A failed run does not block the others; errors are raised
    together at the end.
    """
    if only is not None and only not in runs:
        raise ValueError(f"no run is called {only!r}; choose from {', '.join(runs)}")
    results, failures = [], []
    for name in [only] if only else runs:
        folder = f"{output}/runs/{name}"
        run_metrics = _read_completed_metrics(spark, folder, input_path, runs[name])
        reused = run_metrics is not None
        if not reused:
            try:
                run_training(
                    spark, input_path, folder, runs[name], stop_words=stop_words
                )
            except Exception as failure:
                failures.append(failure)
            run_metrics = _read_completed_metrics(spark, folder, input_path, runs[name])
        if run_metrics is None:
            logger.warning("run %s left no metrics in %s", name, folder)
        else:
            write_metrics(spark, run_metrics, f"{output}/results/{name}")
        results.append((name, run_metrics, reused))
    if failures:
        raise ExceptionGroup("some runs of the series failed", failures)

    results_df = create_local_dataframe(
        spark, results, "run_name string, file map<string,string>, reused boolean"
    )
    summary_cols = [
        col("file")[key].try_cast(data_type).alias(name)
        for name, (data_type, key) in _SUMMARY_COLUMNS.items()
    ]
    return results_df.select("run_name", *summary_cols, "reused")


def run_ladder(
    lines: DataFrame,
    output: str,
    settings: Settings = LARGE_SETTINGS,
    sizes: Sequence[int] = DEFAULT_SUBSET_SIZES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Train on subsets of increasing size and return one row per size and model.

    Stops after the first subset that covers the whole input. Subsets are written to
    ``<output>/subsets`` and the results for each size to a subdirectory of ``<output>/runs``.
    """
    spark = lines.sparkSession
    total_lines = lines.count()
    reports = []
    for subset in plan_subsets(lines, sizes):
        path = write_subset(lines, subset, f"{output}/subsets")
        folder = f"{output}/runs/{subset.name}"
        report = run_training(spark, path, folder, settings, stop_words=stop_words)
        n_lines = lit(min(subset.size, total_lines)).cast("bigint")
        size_cols = {"subset_size": lit(subset.size), "n_lines": n_lines}
        reports.append(report.to_frame(spark).withColumns(size_cols))
        if subset.size >= total_lines:
            break
    return reduce(DataFrame.union, reports)


def _read_completed_metrics(
    spark: SparkSession, folder: str, input_path: str, settings: Settings
) -> dict[str, str] | None:
    run_metrics = read_metrics(spark, folder)
    keys = ("input", *SETTING_KEYS, LEARNER_KEY)
    recorded_config = {key: run_metrics[key] for key in keys if key in run_metrics}
    requested_config = {"input": input_path, **settings.by_key()}
    return (
        run_metrics
        if run_metrics.get(TOTAL_SECONDS) and recorded_config == requested_config
        else None
    )
