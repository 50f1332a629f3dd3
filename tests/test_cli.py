"""Tests for the command-line interface."""

import gzip
import shutil
from unittest.mock import Mock

import pytest

from stargrove import cli
from stargrove.catalog import all_queries
from stargrove.settings import MLLIB, Settings
from tests.awkward_tables import make_learnable_lines
from tests.helpers import (
    read_part_lines,
    read_metrics,
    list_part_files,
    to_sorted_rows,
    write_lines,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    return lambda *arguments: cli.main(list(map(str, arguments)))


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "train",
        "train in",
        "train in out 64 0.8 8 20 42 extra",
        "train in out many",
        "train in out 0",
        "train in out 64 1.0",
        "train in out 64 nan",
        "train in out 64 0.8 31",
        "train in out 64 0.8 8 0",
        "train in out --learner other",
        "train-vocabulary in",
        "subsets in out --sizes 0",
        "ladder in out 64 0.8 31",
        "series in out 64 0.8 8 20 42 extra",
        "query no_such_query in out",
    ],
)
def test_invalid_arguments_print_usage_and_exit_1_without_starting_spark(
    arguments, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "get_session", Mock(side_effect=AssertionError))
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith("usage: stargrove")


@pytest.mark.parametrize(
    "arguments, settings",
    [
        ("train in out", Settings(2048, 0.8, 8, 20, 42)),
        ("train in out 8192 .5", Settings(8192, 0.5, 8, 20, 42)),
        (
            "train in out 1 0.9 0 3 -7 --learner mllib",
            Settings(1, 0.9, 0, 3, -7, MLLIB),
        ),
        ("train-vocabulary in out", Settings(65536, 0.8, 8, 20, 42)),
    ],
)
def test_omitted_settings_use_defaults(run, monkeypatch, arguments, settings):
    monkeypatch.setattr(cli, "run_training", mock_run_training := Mock())
    run(*arguments.split())
    assert mock_run_training.call_args.args[1:4] == ("in", "out", settings)


def test_ladder_and_series_forward_settings_to_every_run(run, monkeypatch):
    for name in ("read_first_lines", "run_ladder", "run_series"):
        monkeypatch.setattr(cli, name, Mock())
    run("ladder", "in", "out", 64, 0.5, 3, 7, -1, "--learner", "mllib")
    run("series", "in", "out", 64, 0.5)

    assert cli.run_ladder.call_args.args[2] == Settings(64, 0.5, 3, 7, -1, MLLIB)
    expected = {"small": Settings(64, 0.5), "large": Settings(64, 0.5, num_trees=50)}
    assert cli.run_series.call_args.args[3] == expected


def test_compact_command_compacts_upserted_tables(run, spark, tiny, output):
    run("query", "upsert_latest_predictions", tiny, output)
    run("compact", output)
    compacted_df = spark.read.parquet(f"{output}/latest_predictions/compacted/v2").drop(
        "version"
    )
    assert to_sorted_rows(compacted_df) == to_sorted_rows(
        spark.read.parquet(f"{output}/result")
    )


def test_batch_bytes_splits_backlog_into_micro_batches(
    run, tiny, tmp_path_factory, output
):
    input_dir = tmp_path_factory.mktemp("inbox")
    for name in "ab":
        shutil.copy(f"{tiny}/predictions.parquet", input_dir / f"{name}.parquet")
    run("stream", "worst-errors", input_dir, output, "--once", "--batch-bytes", 1)
    assert list_part_files(f"{output}/worst_errors/v1")


def test_train_accepts_generated_subset(run, tmp_path, output):
    lines = make_learnable_lines(300)
    run("subsets", write_lines(tmp_path / "all.json", lines), tmp_path, "--sizes", 100)
    run("train", tmp_path / "reviews_100", output, 32, 0.5, 1, 2)

    assert read_part_lines(tmp_path / "reviews_100") == lines[:100]
    assert (
        read_metrics(output).items()
        >= {"trainFraction": "0.5", "rf_trees": "2"}.items()
    )


def test_ingest_reads_compressed_files_in_partition_directories(
    run, spark, tmp_path, output
):
    # The review is synthetic, and the second line is deliberately truncated.
    partition_dir = tmp_path / "lake" / "market=north"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json.gz").write_bytes(
        gzip.compress(b'{"text": "soup", "stars": 4}\r\n{"te')
    )

    run("ingest", tmp_path / "lake", output)
    assert to_sorted_rows(spark.read.parquet(f"{output}/reviews")) == [
        (None, "soup", 4.0)
    ]
    assert read_part_lines(f"{output}/quarantine") == ['{"te']


def test_query_command_writes_result_alongside_other_outputs(run, spark, tiny, output):
    run("query", "regression_metrics", tiny, output)
    assert (
        len(read_part_lines(f"{output}/metrics"))
        == 5 * spark.read.parquet(f"{output}/result").count()
    )


@pytest.mark.parametrize(
    "job, table, result",
    [
        ("score", "reviews", "daily/v0"),
        ("idf", "reviews", "weights/v0"),
        ("retrain", "reviews", "decisions/v0"),
        ("hourly-metrics", "predictions", "hourly_metrics/v0"),
        ("worst-errors", "predictions", "worst_errors/v0"),
        ("pairs", "predictions", "pairs/v0"),
    ],
)
def test_streaming_job_processes_available_files(
    run, spark, tiny, tmp_path_factory, output, job, table, result
):
    input_dir = tmp_path_factory.mktemp("inbox")
    shutil.copy(f"{tiny}/{table}.parquet", input_dir)
    run("stream", job, input_dir, output, "--data-dir", tiny, "--once")
    assert not spark.read.parquet(f"{output}/{result}").isEmpty()


def test_scheduled_ingest_resumes_from_previous_run(run, spark, tmp_path, output):
    # These reviews are synthetic.
    first, second = (f'{{"text": "soup", "stars": {stars}}}' for stars in (1, 2))
    for name, lines in (("monday", [first]), ("tuesday", [first, second])):
        write_lines(tmp_path / "inbox" / name, lines)
        run("stream", "ingest", tmp_path / "inbox", output, "--once")
    assert to_sorted_rows(spark.read.parquet(f"{output}/reviews").select("label")) == [
        (1.0,),
        (2.0,),
    ]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
