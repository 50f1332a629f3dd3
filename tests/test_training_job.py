"""End-to-end training job tests, from JSON Lines to output files. Inline records are synthetic."""

import logging
from dataclasses import replace
from pathlib import Path
from statistics import pstdev
from unittest.mock import Mock

import pytest
from pyspark.ml import feature, regression
from pyspark.sql.functions import concat

from stargrove.functions.metrics import METRICS
from stargrove.functions.stars import STARS
from stargrove.jobs import training
from stargrove.jobs.training import run_training
from stargrove.operators.features import hashed_counts
from stargrove.plans.ingest_sql import INGEST_REVIEW_LINES
from stargrove.plans.runs import retrain_best_recorded_run
from stargrove.plans.training_runs import (
    train_and_compare,
    train_and_compare_mllib,
    train_and_compare_vocabulary,
)
from stargrove.settings import Settings
from stargrove.sources.reports import write_metrics
from tests.awkward_tables import LINES, make_learnable_lines
from tests.brute_force import reference_metrics
from tests.helpers import (
    NEW_YEAR,
    assert_sample_fraction,
    assert_same_rows,
    read_csv_rows,
    read_part_lines,
    read_metrics,
    run_sql,
    write_lines,
)

FAST_SETTINGS = Settings(num_features=64, max_depth=2, num_trees=2)
SCORE_KEYS = [*METRICS, "train_seconds"]


def read_labels(data_dir):
    return run_sql(INGEST_REVIEW_LINES, data_dir)["label"].to_pylist()


def read_exported_predictions(output, model):
    rows = read_csv_rows(f"{output}/predictions_{model}")
    return [
        (row["review_id"], float(row["actual"]), float(row["prediction"]))
        for row in rows
    ]


def assert_files_match_report(report, output):
    metrics = read_metrics(output)
    for model, row in report.items():
        predictions = read_exported_predictions(output, model)
        assert len(predictions) == row.test == int(metrics["test"])
        for name, value in reference_metrics(row[1:] for row in predictions).items():
            assert (
                row[name] == float(metrics[f"{model}_{name}"]) == pytest.approx(value)
            )


@pytest.fixture(scope="module")
def finished(spark, sample, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("run"))
    return {
        row.model: row for row in train_and_compare(spark, sample, output).collect()
    }, output


def test_tree_and_forest_beat_mean_baseline_on_test_set(finished, sample):
    (report, _), labels = finished, read_labels(sample)
    assert [(row.model, row.trees, row.depth) for row in report.values()] == [
        ("dt", 1, 8),
        ("rf", 20, 8),
    ]
    for row in report.values():
        assert row.reviews == row.train + row.test == len(labels)
        assert_sample_fraction(row.train, row.reviews)
    assert report["dt"].rmse < 0.95 * pstdev(labels)
    assert report["rf"].rmse < 0.85 * pstdev(labels)


def test_metrics_match_exported_predictions(finished):
    assert_files_match_report(*finished)


def test_metrics_file_has_expected_entries_in_order(finished):
    metrics = read_metrics(finished[1])
    assert list(metrics) == [
        *("input", "reviews", "train", "test"),
        *(
            "numFeatures",
            "trainFraction",
            "maxDepth",
            "numTrees",
            "seed",
            "dt_depth",
            "rf_trees",
        ),
        *(f"{model}_{key}" for model in ("dt", "rf") for key in SCORE_KEYS),
        "total_seconds",
    ]
    assert list(metrics.values())[4:11] == ["2048", "0.8", "8", "20", "42", "8", "20"]
    dt_seconds, rf_seconds, total_seconds = (
        float(metrics[key]) for key in metrics if key.endswith("_seconds")
    )
    assert 0 < dt_seconds < dt_seconds + rf_seconds < total_seconds


def test_sample_lists_largest_forest_errors_first(finished):
    _, output = finished
    rows_with_id = [row for row in read_exported_predictions(output, "rf") if row[0]]
    worst_predictions = sorted(
        rows_with_id, key=lambda row: (-abs(row[1] - row[2]), row[0])
    )[:20]

    sample_rows = read_csv_rows(f"{output}/sample_predictions", "\t")
    assert [
        (row["review_id"], row["actual"], row["pred_rf"]) for row in sample_rows
    ] == [
        (review_id, f"{actual:.1f}", f"{prediction:.3f}")
        for review_id, actual, prediction in worst_predictions
    ]


def test_vocabulary_variant_models_meet_quality_thresholds(spark, sample, output):
    rows = train_and_compare_vocabulary(spark, sample, output).collect()
    report = {row.model: row for row in rows}

    assert {m: row.trees for m, row in report.items()} == dict(
        dt=1, rf=50, dt_class=1, rf_class=50
    )
    assert max(report["dt"].rmse, report["rf"].rmse) < 0.95 * pstdev(
        read_labels(sample)
    )
    assert report["dt_class"].rounded_accuracy > 0.35
    assert report["rf_class"].rounded_accuracy > 0.5
    assert {row[2] for row in read_exported_predictions(output, "rf_class")} == set(
        STARS
    )
    assert_files_match_report(report, output)


def test_mllib_variant_matches_reference_pipeline(spark, tables, output):
    lines = [
        line
        for line in make_learnable_lines(700)
        if "NaN" not in line and "I" not in line
    ]
    stop_words = feature.StopWordsRemover.loadDefaultStopWords("english")
    numbered_lines = [(line_no, "a.json", line) for line_no, line in enumerate(lines)]
    data_dir = tables(review_lines=numbered_lines, stop_words=zip(stop_words))
    train_and_compare_mllib(
        spark, data_dir, output, replace(FAST_SETTINGS, max_depth=4)
    )

    reviews_df = spark.read.json(f"{output}/input").select("review_id", "text", "stars")

    def with_term_counts(df):
        df = feature.Tokenizer(inputCol="text", outputCol="all").transform(df)
        df = feature.StopWordsRemover(inputCol="all", outputCol="kept").transform(df)
        df = feature.NGram(inputCol="kept", outputCol="pairs").transform(df)
        return hashed_counts(df.withColumn("terms", concat("kept", "pairs")), 64)

    valid_df = reviews_df.dropna(subset=["text", "stars"])
    train_df, test_df = map(with_term_counts, valid_df.randomSplit([0.8, 0.2], 42))
    idf = feature.IDF(inputCol="counts", outputCol="features").fit(train_df)
    params = {"labelCol": "stars", "maxDepth": 4, "seed": 42}
    for model, estimator in (
        ("dt", regression.DecisionTreeRegressor(**params)),
        ("rf", regression.RandomForestRegressor(numTrees=2, **params)),
    ):
        expected_df = (
            estimator.fit(idf.transform(train_df))
            .transform(idf.transform(test_df))
            .fillna("")
        )
        assert_same_rows(
            read_exported_predictions(output, model),
            expected_df.select("review_id", "stars", "prediction"),
        )
    assert read_metrics(output)["learner"] == "mllib"


def test_results_are_independent_of_file_layout_with_many_duplicates(spark, tmp_path):
    lines = [
        *LINES,
        *make_learnable_lines(800),
        *['{"text": "good soup", "stars": 4}'] * 400,
    ]
    write_lines(tmp_path / "whole" / "a.json", lines)
    for file_no in range(5):
        write_lines(
            tmp_path / "scattered" / f"{file_no}.json", reversed(lines[file_no::5])
        )

    for layout in ("whole", "scattered"):
        report = run_training(
            spark, str(tmp_path / layout), f"{tmp_path}/{layout}_output", FAST_SETTINGS
        )
        assert_sample_fraction(report.train, report.train + report.test)
    assert_same_rows(
        *(
            read_exported_predictions(f"{tmp_path}/{name}_output", "rf")
            for name in ("whole", "scattered")
        )
    )


def test_rerun_overwrites_only_job_output(spark, learnable, empty, output):
    train_and_compare(spark, learnable, output, FAST_SETTINGS)
    notes_path = write_lines(Path(output) / "notes.txt", ["mine"])

    report = train_and_compare(spark, empty, output, FAST_SETTINGS).collect()

    assert [(row.reviews, row.rmse) for row in report] == [(0, None)] * 2
    assert (
        read_exported_predictions(output, "dt")
        == read_csv_rows(f"{output}/sample_predictions", "\t")
        == []
    )
    assert len(read_part_lines(f"{output}/metrics")) == 24
    assert Path(notes_path).exists()


def test_failed_rerun_is_not_marked_complete(spark, empty, output, monkeypatch):
    write_metrics(spark, {"total_seconds": 1.0}, output)
    monkeypatch.setattr(
        training, "write_sample", Mock(side_effect=OSError("the disk is full"))
    )
    with pytest.raises(OSError):
        train_and_compare(spark, empty, output, FAST_SETTINGS)
    assert "total_seconds" not in read_metrics(output)


def test_output_dir_with_user_files_is_rejected_before_training(
    spark, empty, output, monkeypatch
):
    write_lines(Path(output) / "predictions_rf" / "mine.csv", ["mine"])
    monkeypatch.setattr(training, "fit", Mock(side_effect=AssertionError))
    with pytest.raises(FileExistsError):
        train_and_compare(spark, empty, output, FAST_SETTINGS)


def test_retrains_best_recorded_run_and_logs_progress(spark, tables, output, caplog):
    def make_metric_lines(rf_rmse):
        timing_lines = [f"{key}_seconds=1" for key in ("dt_train", "rf_train", "total")]
        return [
            "input=x",
            "reviews=9",
            "dt_rmse=1.5",
            f"rf_rmse={rf_rmse}",
            *timing_lines,
        ]

    runs = {
        1: (["in", "out", "0"], make_metric_lines(0.1)),
        2: (["in", "out"], make_metric_lines(0.2)[:-1]),
        3: (["in", "out", "64", "5e-1", "2"], make_metric_lines(0.5)),
        4: (["in", "out"], make_metric_lines(0.5)),
    }
    data_dir = tables(
        runs=[
            (run_id, NEW_YEAR, None, arguments)
            for run_id, (arguments, _) in runs.items()
        ],
        run_metric_lines=[
            (run_id, *line) for run_id in runs for line in enumerate(runs[run_id][1], 1)
        ],
        review_lines=[
            (line_no, "a.json", line)
            for line_no, line in enumerate(make_learnable_lines(300))
        ],
    )
    with caplog.at_level(logging.INFO, "stargrove"):
        dt_row, rf_row = retrain_best_recorded_run(spark, data_dir, output).collect()

    assert dt_row[:8] == ("dt", 3, 64, 0.5, 2, 20, 42, 1.5)
    assert rf_row[:9] == ("rf", *dt_row[1:7], 0.5, len(read_labels(data_dir)))
    assert_sample_fraction(rf_row.train, rf_row.reviews, 0.5)
    assert float(read_metrics(f"{output}/run_3")["rf_rmse"]) == rf_row.rmse
    assert caplog.messages[0].endswith(": 64 0.5 2 20 42")
    log_prefixes = [message.split()[0] for message in caplog.messages[1:]]
    assert log_prefixes == ["loaded", "fitting", "dt", "rf", "finished"]
