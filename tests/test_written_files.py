"""Tests for the output files that queries write in addition to returning results."""

import logging
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.metrics import METRICS
from stargrove.plans.comparison import worst_error_sample
from stargrove.plans.evaluation import export_predictions, regression_metrics
from stargrove.plans.features import tfidf_features, vocabulary_tfidf_features
from stargrove.plans.ingest import ingest_review_lines
from stargrove.plans.ingest_sql import INGEST_REJECT_REPORT
from stargrove.plans.runs import collect_run_metrics
from stargrove.plans.saved_models import (
    refresh_saved_model_nodes,
    score_with_saved_models,
)
from stargrove.plans.splits import stable_id_split
from stargrove.runtime.session import session_settings
from stargrove.trees.store import load_models
from tests.helpers import (
    NEW_YEAR,
    read_part_lines,
    list_part_files,
    rated_rows,
    run_sql,
    read_table_rows,
    write_lines,
)


def list_subdirectories(path):
    return sorted(entry.name for entry in Path(path).iterdir() if entry.is_dir())


def test_every_input_line_is_ingested_quarantined_or_blank(spark, awkward, output):
    ingested_count = ingest_review_lines(spark, awkward, output).count()
    input_counts = Counter(
        row["line"] for row in read_table_rows(awkward, "review_lines")
    )
    outcome_counts = Counter()
    for row in run_sql(INGEST_REJECT_REPORT, awkward).to_pylist():
        outcome_counts[row["outcome"]] += row["n_lines"]

    assert (
        Counter(read_part_lines(f"{output}/quarantine")).items() <= input_counts.items()
    )
    assert (
        ingested_count
        + len(read_part_lines(f"{output}/quarantine"))
        + outcome_counts["blank"]
        == input_counts.total()
    )
    for reason in ("malformed", "no_text", "no_stars", "bad_stars"):
        assert (
            len(read_part_lines(f"{output}/quarantine/outcome={reason}"))
            == outcome_counts[reason]
        )


@pytest.mark.parametrize(
    "query",
    [
        ingest_review_lines,
        stable_id_split,
        regression_metrics,
        worst_error_sample,
        export_predictions,
        score_with_saved_models,
    ],
)
def test_rerun_removes_stale_part_files(spark, tiny, empty, output, query):
    query(spark, tiny, output)
    previous_files = set(list_part_files(output))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "DYNAMIC"}
    ):
        assert query(spark, empty, output).isEmpty()
    assert previous_files
    assert previous_files.isdisjoint(list_part_files(output))


@pytest.mark.parametrize("path", ["input/mine.json", "reviews/part-0", "quarantine"])
def test_user_files_are_not_overwritten(spark, tiny, output, path):
    user_file = Path(write_lines(Path(output) / path, ["mine"]))
    with pytest.raises(FileExistsError, match="choose another output"):
        ingest_review_lines(spark, tiny, output)
    assert user_file.read_text() == "mine\n"


def test_train_and_test_reviews_are_written_to_disjoint_partitions(
    spark, awkward, output
):
    stable_id_split(spark, awkward, output)
    train_df, test_df = (
        spark.read.parquet(f"{output}/sides/side={split}") for split in (TRAIN, TEST)
    )

    assert train_df.count() + test_df.count() == len(rated_rows(awkward))
    assert train_df.select("review_id").intersect(test_df.select("review_id")).isEmpty()


@pytest.mark.parametrize("query", [tfidf_features, vocabulary_tfidf_features])
def test_writes_feature_vector_for_every_review_even_without_terms(
    spark, awkward, output, query
):
    weights_by_record = defaultdict(dict)
    for row in query(spark, awkward, output).collect():
        weights_by_record[row.record_no][row[1]] = row.weight
    feature_rows = spark.read.parquet(f"{output}/features").collect()

    assert list_subdirectories(f"{output}/features") == ["side=test", "side=train"]
    assert len(weights_by_record) < len(feature_rows) == len(rated_rows(awkward))
    assert len({row.features.size for row in feature_rows}) == 1
    for row in feature_rows:
        assert (
            dict(zip(row.features.indices, row.features.values))
            == weights_by_record[row.record_no]
        )


def test_writes_one_full_precision_metrics_file_per_run(spark, awkward, output):
    expected = defaultdict(dict)
    for row in regression_metrics(spark, awkward, output).collect():
        expected[row.run_id] |= {f"{row.model}_{name}": row[name] for name in METRICS}

    for run_id, metrics in expected.items():
        partition_dir = f"{output}/metrics/run_id={run_id}"
        pairs = (line.rsplit("=", 1) for line in read_part_lines(partition_dir))
        assert len(list_part_files(partition_dir)) == 1
        assert {key: float(value) for key, value in pairs} == metrics


def test_worst_errors_are_written_as_formatted_tsv(spark, tables, output):
    predictions = [
        (7, "dt", "near", 4.0, 3.14159, NEW_YEAR),
        (7, "rf", "near", 4.0, 4.5, NEW_YEAR),
        (7, "dt", "far", 1.0, 0.0625, NEW_YEAR),
        (7, "rf", "far", 1.0, 5.75, NEW_YEAR),
    ]
    worst_error_sample(spark, tables(predictions=predictions), output)
    assert read_part_lines(f"{output}/sample_predictions/run_id=7") == [
        "review_id\tactual\tpred_dt\tpred_rf\tpred_dt_rounded\tpred_rf_rounded",
        "far\t1.0\t0.063\t5.750\t1\t5",
        "near\t4.0\t3.142\t4.500\t3\t5",
    ]


def test_export_writes_csv_partitioned_by_run_and_model(spark, tables, output):
    predictions = [(7, "rf", ' a,"b" ', 4.0, 0.1 + 0.2, NEW_YEAR)]
    export_predictions(spark, tables(predictions=predictions), output)
    assert read_part_lines(f"{output}/predictions/run_id=7/model=rf") == [
        "review_id,actual,prediction,prediction_rounded",
        '" a,""b"" ",4.0,0.30000000000000004,1.0',
    ]


def test_small_exports_share_tasks_and_large_exports_use_separate_tasks(
    spark, tables, output
):
    small_export_rows = [
        (run_id, "dt", "a", 4.0, 3.5, NEW_YEAR) for run_id in range(100)
    ]
    large_export_rows = [
        (i % 3, "rf", f"{i:0200}", 4.0, 3.5, NEW_YEAR) for i in range(3000)
    ]
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        exported_df = export_predictions(
            spark, tables(predictions=small_export_rows + large_export_rows), output
        )
        partition_counts = exported_df.groupBy(spark_partition_id()).count().collect()

    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < 10
    )
    assert sorted(count for _, count in partition_counts) == [25] * 4 + [1000] * 3


def test_special_and_duplicate_ids_round_trip_at_any_file_size(spark, tables, output):
    # Synthetic IDs that require CSV quoting or could be parsed as null.
    review_ids = [None, "", " ", 'a,"b"', "two\nlines"]
    copies_by_group = {(1, ""): 2, (2, "rf"): 3000}
    valid_rows = [
        (*group, review_id, 4.0, 2.5)
        for group, count in copies_by_group.items()
        for review_id in review_ids * count
    ]
    invalid_rows = [(1, "dt", "a", None, 2.5), (1, "dt", "a", 4.0, float("nan"))]

    exported_df = export_predictions(
        spark, tables(predictions=valid_rows + invalid_rows), output
    )
    assert Counter(map(tuple, exported_df.collect())) == Counter(
        (*row, 3.0) for row in valid_rows
    )


def test_warns_about_runs_without_metrics_file(spark, awkward, output, caplog):
    with caplog.at_level(logging.WARNING):
        collect_run_metrics(spark, awkward, output)
    missing_df = spark.read.parquet(f"{output}/run_metrics").filter(
        col("status") == "missing"
    )
    assert f"{missing_df.count()} runs left no metrics file" in caplog.text


def test_model_refresh_writes_new_version_with_same_splits(
    spark, awkward, empty, output
):
    refresh_saved_model_nodes(spark, empty, output)
    refreshed_df = refresh_saved_model_nodes(spark, awkward, output).filter(
        "model = 'dt'"
    )
    original_tree, v0_tree, v1_tree = (
        load_models(spark, model_dir)["dt"].trees[0]
        for model_dir in (awkward, f"{output}/models/v0", f"{output}/models/v1")
    )

    assert v0_tree.value.tolist() == original_tree.value.tolist()
    assert v1_tree.value.tolist() == [
        [row.new_value] for row in sorted(refreshed_df.collect())
    ]
    assert v1_tree.slot.tolist() == original_tree.slot.tolist()
