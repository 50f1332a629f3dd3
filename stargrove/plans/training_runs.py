"""Run training jobs and experiment series on the raw review lines in a data folder."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, when

from stargrove.functions.metrics import METRICS
from stargrove.jobs.series import STANDARD_SERIES, run_ladder, run_series
from stargrove.jobs.subsets import DEFAULT_SUBSET_SIZES, plan_subsets, write_subset
from stargrove.jobs.training import (
    BY_POSITION,
    HASHED,
    VOCABULARY,
    Variant,
    run_training,
)
from stargrove.runtime.storage import resolve_output_folder
from stargrove.runtime.threads import map_concurrently
from stargrove.settings import DEFAULT_SETTINGS, LARGE_SETTINGS, MLLIB, Settings
from stargrove.sources.review_lines import stage_lines
from stargrove.sources.tables import read_stop_words, read_table

_ROW_COUNT_KEYS = ("reviews", "train", "test")


def train_and_compare(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a tree and a forest on hashed TF-IDF features and compare them on held-out reviews."""
    report = _train(spark, data_dir, output, settings, HASHED)
    return report.select("model", *_ROW_COUNT_KEYS, "trees", "depth", *METRICS)


def train_and_compare_mllib(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train with ``randomSplit`` and MLlib estimators to reproduce a standard pipeline's results."""
    mllib_variant = replace(HASHED, split=BY_POSITION)
    report = _train(
        spark, data_dir, output, replace(settings, learner=MLLIB), mllib_variant
    )
    return report.select("model", *_ROW_COUNT_KEYS, "trees", "depth", *METRICS)


def train_and_compare_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = LARGE_SETTINGS,
) -> DataFrame:
    """Compare both regressors and two class-weighted classifiers over a learned vocabulary."""
    report = _train(spark, data_dir, output, settings, VOCABULARY)
    return report.select("model", *_ROW_COUNT_KEYS, "trees", *METRICS)


def subset_ladder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sequence[int] = DEFAULT_SUBSET_SIZES,
) -> DataFrame:
    """Write nested subsets of the first N raw lines for each size, and return their lines."""
    lines = read_table(spark, data_dir, "review_lines")
    output = resolve_output_folder(spark, output, "subsets")
    subsets = plan_subsets(lines, sizes)
    map_concurrently(spark, lambda subset: write_subset(lines, subset, output), subsets)
    matching_sizes = array_compact(
        array(*(when(s.holds_line(), s.size) for s in subsets))
    )
    largest_subset = lines.filter(subsets[-1].holds_line())
    return largest_subset.select(
        explode(matching_sizes).alias("subset_size"), "line_no", "line"
    )


def scaling_ladder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = LARGE_SETTINGS,
    sizes: Sequence[int] = DEFAULT_SUBSET_SIZES,
) -> DataFrame:
    """Train on increasingly large subsets to measure how error and run time scale with data size."""
    lines = read_table(spark, data_dir, "review_lines")
    output = resolve_output_folder(spark, output, "ladder")
    reports = run_ladder(
        lines, output, settings, sizes, read_stop_words(spark, data_dir)
    )
    return reports.select("subset_size", "model", "n_lines", *_ROW_COUNT_KEYS, *METRICS)


def run_series_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Execute the small run as a smoke test, then run the full series, reusing that result."""
    input_path, output, stop_words = _stage_inputs(
        spark, data_dir, output, "series", reuse=True
    )
    first_run = next(iter(STANDARD_SERIES))
    run_series(spark, input_path, output, only=first_run, stop_words=stop_words)
    return run_series(spark, input_path, output, stop_words=stop_words)


def _train(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: Settings,
    variant: Variant,
) -> DataFrame:
    input_path, output, stop_words = _stage_inputs(spark, data_dir, output, "training")
    return run_training(
        spark, input_path, output, settings, variant, stop_words
    ).to_frame(spark)


def _stage_inputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    purpose: str,
    reuse: bool = False,
) -> tuple[str, str, list[str]]:
    """Stage raw lines as JSON Lines files; return their path, the output folder and stop words."""
    output = resolve_output_folder(spark, output, purpose)
    input_path = stage_lines(read_table(spark, data_dir, "review_lines"), output, reuse)
    return input_path, output, read_stop_words(spark, data_dir)
