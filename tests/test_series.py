"""Tests for input subsets and series of training runs across input sizes and settings."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stargrove.jobs import series
from stargrove.jobs.series import run_series
from stargrove.jobs.subsets import Subset
from stargrove.plans.training_runs import (
    run_series_with_restart,
    scaling_ladder,
    subset_ladder,
)
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import claim
from stargrove.settings import MLLIB, REGRESSORS, Settings
from stargrove.sources.reports import write_metrics
from stargrove.sources.review_lines import read_first_lines
from tests.helpers import (
    read_part_lines,
    read_metrics,
    list_part_files,
    to_sorted_rows,
    read_table_rows,
    write_lines,
)

STUMP_SETTINGS = Settings(num_features=64, max_depth=1, num_trees=2)
RUNS = {"first": STUMP_SETTINGS, "second": replace(STUMP_SETTINGS, seed=7)}


def read_source_lines(data_dir):
    rows = sorted(
        read_table_rows(data_dir, "review_lines"), key=lambda row: row["line_no"]
    )
    return [row["line"] for row in rows]


@pytest.fixture
def started(monkeypatch):
    """Stub the training job and record the names of started runs. Runs with seed 13 fail."""
    run_names = []

    def fake_run_training(spark, input_path, folder, settings, **_):
        run_names.append(Path(folder).name)
        if settings.seed == 13:
            raise OSError("the cluster is gone")
        write_metrics(
            spark,
            {"input": input_path, **settings.by_key(), "total_seconds": 1},
            folder,
        )

    monkeypatch.setattr(series, "run_training", fake_run_training)
    return run_names


def test_subsets_are_exact_prefixes_of_source(spark, sample, output):
    subset_ladder(spark, sample, output)
    for name, size in {"1k": 1000, "10k": 10**4, "100k": 10**5, "1m": 10**6}.items():
        assert (
            read_part_lines(f"{output}/reviews_{name}")
            == read_source_lines(sample)[:size]
        )


def test_only_incomplete_subsets_are_rewritten(spark, awkward, output):
    existing_subsets = {3: ["a", "b", "c"], 5: ["too short"], 7: []}
    for size, lines in existing_subsets.items():
        write_lines(Path(claim(spark, output, f"reviews_{size}")) / "part-0", lines)

    subset_ladder(spark, awkward, output, sizes=[*existing_subsets, 200])

    assert read_part_lines(f"{output}/reviews_3") == existing_subsets[3]
    for size in (5, 7, 200):
        assert (
            read_part_lines(f"{output}/reviews_{size}")
            == read_source_lines(awkward)[:size]
        )


def test_missing_source_raises(spark, tmp_path, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        subset_ladder(spark, str(tmp_path), output)


def test_read_first_lines_numbers_only_needed_files_in_order_across_splits(
    spark, tmp_path
):
    line_counts = {"a [1] 100%": 9, "b": 900, "c": 5}
    files = {
        name: [f"{name} {i}" for i in range(count)]
        for name, count in line_counts.items()
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }

    with session_settings(spark, small_split_conf):
        numbered_rows = to_sorted_rows(read_first_lines(spark, str(tmp_path), 100))
    assert [line for _, _, line in numbered_rows] == files["a [1] 100%"] + files["b"]


def test_scaling_runs_stop_at_first_size_covering_full_input(spark, learnable, output):
    total_lines = len(read_source_lines(learnable))
    rows = scaling_ladder(
        spark, learnable, output, STUMP_SETTINGS, sizes=[200, 1000, 5000]
    ).collect()

    assert sorted((row.subset_size, row.model, row.n_lines) for row in rows) == [
        (size, model, min(size, total_lines))
        for size in (200, 1000)
        for model in REGRESSORS
    ]
    for row in rows:
        saved_metrics = read_metrics(
            f"{output}/runs/{Subset(row.subset_size, None).name}"
        )
        assert int(saved_metrics["reviews"]) == row.reviews < row.n_lines
        assert float(saved_metrics["total_seconds"]) > 0

    largest_run_files = list_part_files(f"{output}/runs/reviews_1k")
    scaling_ladder(spark, learnable, output, STUMP_SETTINGS, sizes=[200])
    assert list_part_files(f"{output}/runs/reviews_1k") == largest_run_files


def test_restarted_series_reuses_input_and_completed_runs(spark, learnable, output):
    small_run, large_run = run_series_with_restart(spark, learnable, output).collect()

    assert (small_run.num_features, small_run.num_trees, small_run.reused) == (
        2048,
        20,
        True,
    )
    assert (large_run.num_features, large_run.num_trees, large_run.reused) == (
        8192,
        50,
        False,
    )
    for row in (small_run, large_run):
        copied_metrics = read_metrics(f"{output}/results/{row.run_name}")
        assert copied_metrics == read_metrics(f"{output}/runs/{row.run_name}")
        assert (row.train, row.rf_rmse) == (
            int(copied_metrics["train"]),
            float(copied_metrics["rf_rmse"]),
        )

    files = list_part_files(f"{output}/input") + list_part_files(f"{output}/runs")
    assert all(
        row.reused
        for row in run_series_with_restart(spark, learnable, output).collect()
    )
    assert (
        list_part_files(f"{output}/input") + list_part_files(f"{output}/runs") == files
    )


def test_incomplete_run_is_rerun(spark, output, started):
    run_series(spark, "input", output, RUNS)
    write_metrics(
        spark, {"input": "input", **STUMP_SETTINGS.by_key()}, f"{output}/runs/first"
    )
    run_series(spark, "input", output, RUNS)
    assert started == ["first", "second", "first"]


def test_run_is_not_reused_when_input_or_settings_change(spark, output, started):
    run_series(
        spark, "input", output, {"first": replace(STUMP_SETTINGS, learner=MLLIB)}
    )
    run_series(spark, "input", output, RUNS, only="first")
    run_series(spark, "other input", output, RUNS, only="first")
    assert started == ["first"] * 3


def test_failed_run_is_reported_and_does_not_block_other_runs(
    spark, output, started, caplog
):
    with pytest.raises(ExceptionGroup), caplog.at_level(logging.WARNING):
        run_series(
            spark,
            "input",
            output,
            {"unlucky": replace(STUMP_SETTINGS, seed=13), **RUNS},
        )

    assert started == ["unlucky", "first", "second"]
    assert "run unlucky left no metrics" in caplog.text
    assert read_metrics(f"{output}/results/second")["seed"] == "7"


def test_unknown_run_name_raises(spark, output):
    with pytest.raises(ValueError, match="choose from first, second"):
        run_series(spark, "input", output, RUNS, only="third")
