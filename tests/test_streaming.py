"""Tests that streaming jobs process each row exactly once across failures and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from stargrove.runtime.storage import mark_complete
from stargrove.settings import Settings
from stargrove.sources import versions
from stargrove.sources.review_lines import parse_lines, select_rejected_lines
from stargrove.sources.tables import read_table, read_reviews_with_text
from stargrove.streaming import predictions_sql, reviews_sql
from stargrove.streaming.backfill import NUM_DELIVERIES
from stargrove.streaming.live import LiveSource, follow
from stargrove.streaming.predictions import (
    prediction_pairs_table,
    stream_hourly_metrics,
    stream_pair_predictions,
    stream_worst_errors,
)
from stargrove.streaming.retraining import (
    decisions_table,
    live_scores_table,
    stream_retrain_and_promote,
)
from stargrove.streaming.reviews import (
    idf_weights_table,
    daily_scores_table,
    stream_ingest_reviews,
    stream_score_reviews,
    stream_slot_idf,
)
from tests.helpers import (
    NEW_YEAR,
    assert_same_rows,
    read_part_lines,
    list_part_files,
    rated_rows,
    to_sorted_rows,
    run_sql,
    write_lines,
)

STUMP_SETTINGS = Settings(max_depth=1, num_trees=8)


def fail_once(monkeypatch, version, after_completing):
    """Inject a single failure just before or just after a version is marked complete."""

    def failing_mark_complete(spark, version_dir):
        should_fail = version_dir.endswith(version)
        if after_completing or not should_fail:
            mark_complete(spark, version_dir)
        if should_fail:
            monkeypatch.undo()
            raise OSError("power cut")

    monkeypatch.setattr(versions, "mark_complete", failing_mark_complete)


@pytest.mark.parametrize(
    "query, statement, version, after_completing",
    [
        (
            stream_hourly_metrics,
            predictions_sql.STREAM_HOURLY_METRICS,
            "metrics/v1",
            True,
        ),
        (stream_worst_errors, predictions_sql.STREAM_WORST_ERRORS, "errors/v1", False),
        (
            stream_pair_predictions,
            predictions_sql.STREAM_PAIR_PREDICTIONS,
            "pairs/v1",
            False,
        ),
        (stream_score_reviews, reviews_sql.STREAM_SCORE_REVIEWS, "daily/v0", False),
        (stream_slot_idf, reviews_sql.STREAM_SLOT_IDF, "weights/v1", True),
    ],
    ids=["hourly metrics", "worst errors", "pairs", "scores", "weights"],
)
def test_job_recovers_from_mid_batch_failure(
    spark, awkward, output, monkeypatch, query, statement, version, after_completing
):
    fail_once(monkeypatch, version, after_completing)
    with pytest.raises(StreamingQueryException, match="power cut"):
        query(spark, awkward, output)

    assert_same_rows(query(spark, awkward, output), run_sql(statement, awkward))
    assert not spark.streams.active


def test_ingest_is_idempotent_on_batch_replay(spark, awkward, output):
    stream_ingest_reviews(spark, awkward, output)
    # Delete the last batch's commit log entries to simulate a crash just before the commit.
    commit_files = list(
        Path(output).glob(f"checkpoints/*/commits/*{NUM_DELIVERIES - 1}*")
    )
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    ingested_df = stream_ingest_reviews(spark, awkward, output)
    rejected_df = select_rejected_lines(
        parse_lines(read_table(spark, awkward, "review_lines"))
    )
    assert_same_rows(ingested_df, run_sql(reviews_sql.STREAM_INGEST_REVIEWS, awkward))
    assert_same_rows(
        zip(read_part_lines(f"{output}/quarantine")), rejected_df.select("line")
    )


def test_live_job_stops_all_queries_when_one_fails(spark, tiny, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    shutil.copy(f"{tiny}/reviews.parquet", input_dir)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            follow, "score", LiveSource(spark, str(input_dir), tiny), output
        )
        while not (job.done() or daily_scores_table(spark, output).has(0)):
            time.sleep(0.1)
        assert job.running()
        # Add a corrupt Parquet file to make a query fail.
        Path(write_lines(tmp_path / "broken", ["no Parquet"])).rename(
            input_dir / "broken.parquet"
        )
        with pytest.raises(StreamingQueryException, match="broken.parquet"):
            job.result()
    assert not spark.streams.active


def test_idf_weights_are_published_after_every_batch(spark, tiny, output):
    stream_slot_idf(spark, tiny, output, width=16)
    weights = idf_weights_table(spark, output)
    snapshots = [
        to_sorted_rows(weights.latest(before=i + 1)) for i in range(weights.count())
    ]

    assert [len(rows) for rows in snapshots] == [16] * NUM_DELIVERIES
    for previous, current in pairwise(snapshots):
        assert all(old[1] < new[1] for old, new in zip(previous, current))


def test_challenger_is_promoted_only_if_rmse_improves(
    spark, learnable, output, monkeypatch
):
    fail_once(monkeypatch, "decisions/v0", after_completing=False)
    with pytest.raises(StreamingQueryException):
        stream_retrain_and_promote(spark, learnable, output, STUMP_SETTINGS)
    decisions = sorted(
        stream_retrain_and_promote(spark, learnable, output, STUMP_SETTINGS).collect()
    )

    assert [row.batch_no for row in decisions] == list(range(NUM_DELIVERIES))
    assert decisions[0].promoted
    assert [row.promoted for row in decisions] == [
        row.challenger_rmse < row.live_rmse for row in decisions
    ]
    assert [row.live_version for row in decisions] == list(
        np.cumsum([row.promoted for row in decisions])
    )
    assert decisions[-1].train + decisions[-1].test == len(rated_rows(learnable))

    scores = live_scores_table(spark, output)
    expected_df = read_reviews_with_text(spark, learnable).select("record_no")
    assert_same_rows(scores.log().select("record_no"), expected_df)
    for batch_no, live_version in enumerate(
        [0, *(row.live_version for row in decisions[:-1])]
    ):
        assert {
            row.model_version for row in scores.latest(before=batch_no + 1).collect()
        } == {live_version}


def test_live_model_is_retained_without_better_challenger(spark, tables, output):
    data_dir = tables(
        reviews=[
            (i, str(i), None, None, 4.0, 0, "soup", None, NEW_YEAR) for i in range(90)
        ],
        model_nodes=[("rf", 0, 1, None, None, 4.0)],
    )
    decisions = stream_retrain_and_promote(
        spark, data_dir, output, STUMP_SETTINGS
    ).collect()
    assert {(row.promoted, row.live_version) for row in decisions} == {(False, 0)}


def test_small_batch_triggers_retraining(spark, tables, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, record_ids in (("many", range(200)), ("few", range(200, 210))):
        data_dir = tables(
            reviews=[(i, str(i), None, None, 4.0, 0, "soup") for i in record_ids]
        )
        shutil.copy(f"{data_dir}/reviews.parquet", input_dir / f"{name}.parquet")
        follow(
            "retrain", LiveSource(spark, str(input_dir), data_dir), output, once=True
        )
    first, second = sorted(decisions_table(spark, output).log().collect())
    assert first.train < second.last_trained_on == second.train < 1.07 * first.train
    assert second.challenger_rmse is not None


def test_late_predictions_read_only_matching_dates(spark, tables, tmp_path, output):
    def ingest_predictions(model, days):
        predictions = [
            (1, model, "a", 3.0, day, NEW_YEAR + timedelta(day + 0.5)) for day in days
        ]
        shutil.copy(
            f"{tables(predictions=predictions)}/predictions.parquet",
            input_dir / f"{model}.parquet",
        )
        follow("pairs", LiveSource(spark, str(input_dir), "."), output, once=True)

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    ingest_predictions("dt", [0, 10, 20])
    # Corrupt the middle day's file so that the job fails if it is scanned.
    _, middle_file, _ = list_part_files(f"{output}/seen")
    middle_file.write_text("no Parquet")
    ingest_predictions("rf", [0, 20])
    assert to_sorted_rows(
        prediction_pairs_table(spark, output).log().select("pred_dt")
    ) == [(0.0,), (20.0,)]
