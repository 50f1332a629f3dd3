"""Tests that merges handle replayed batches, out-of-order batches and partial failures.

All reviews and input lines are synthetic, and the malformed line is intentional.
"""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from stargrove.jobs.merges import (
    initialize_review_store,
    upsert_reviews,
    merge_predictions,
    prediction_store,
    review_store,
    read_stored_reviews,
)
from stargrove.plans.evaluation_sql import UPSERT_LATEST_PREDICTIONS
from stargrove.plans.ingest import merge_review_delivery
from stargrove.plans.ingest_sql import MERGE_REVIEW_DELIVERY
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.session import session_settings
from stargrove.sources import versions
from stargrove.sources.tables import read_rated_reviews, read_table
from tests.helpers import (
    NEW_YEAR,
    assert_same_rows,
    read_part_lines,
    list_part_files,
    to_sorted_rows,
    run_sql,
)


def test_review_merge_is_idempotent(spark, awkward, output):
    first_df, second_df = (
        merge_review_delivery(spark, awkward, output) for _ in range(2)
    )
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert {row.outcome for row in second_df.collect()} == {"kept", "unchanged"}


def test_merge_quarantines_malformed_lines_and_lines_without_id(spark, tables, output):
    valid_line, *invalid_lines = (
        '{"review_id": "a", "text": "x", "stars": 5}',
        '{"text": "x", "stars": 5}',
        "{",
    )
    lines = [
        (i, "a.json", line) for i, line in enumerate([valid_line, *invalid_lines, " "])
    ]

    merged_df = merge_review_delivery(spark, tables(review_lines=lines), output)
    assert to_sorted_rows(merged_df) == [("a", "x", 5.0, "inserted")]
    assert sorted(read_part_lines(f"{output}/quarantine")) == sorted(invalid_lines)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_merge_handles_nulls_duplicates_and_empty_values_with_or_without_broadcast(
    spark, tables, output, broadcast_limit
):
    archive = [
        ("a", "a0"),
        ("a", "a1"),
        ("b", "b1"),
        ("b", None),
        ("", ""),
        (None, "n"),
    ]
    reviews = [
        {"record_no": i, "review_id": key, "text": text, "stars": 5.0}
        for i, (key, text) in enumerate(archive)
    ]

    def make_line(key, text):
        return json.dumps({"review_id": key, "text": text, "stars": 5})

    def merge_with_duplicates(*raw_lines):
        lines = [(i, "a.json", line) for i, line in enumerate(raw_lines)]
        data_dir = tables(reviews=2 * reviews, review_lines=2 * lines)
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            merged = to_sorted_rows(merge_review_delivery(spark, data_dir, output))
        return [f"{text} {outcome}" for _, text, _, outcome in merged]

    invalid_lines = [make_line(None, "n"), make_line("a", None), "{"]
    first = merge_with_duplicates(
        make_line("", ""),
        make_line("a", "a1"),
        make_line("a", "a2"),
        make_line("c", "c1"),
        *invalid_lines,
    )
    assert first == [" unchanged", "a2 updated", "b1 kept", "c1 inserted"]
    assert sorted(read_part_lines(f"{output}/quarantine")) == sorted(2 * invalid_lines)

    second = merge_with_duplicates(make_line("a", "a1"), make_line("c", "c1"), "")
    assert second == [" kept", "a1 updated", "b1 kept", "c1 unchanged"]
    assert merge_with_duplicates() == [" kept", "a1 kept", "b1 kept", "c1 kept"]
    assert read_part_lines(f"{output}/quarantine") == []


def test_interrupted_merge_leaves_table_readable(spark, awkward, output, monkeypatch):
    store = review_store(spark, output)
    initialize_review_store(store, read_rated_reviews(spark, awkward))
    before = to_sorted_rows(store.current())

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(versions, "mark_complete", Mock(side_effect=OSError("power cut")))
        merge_review_delivery(spark, awkward, output)

    assert to_sorted_rows(store.current()) == before
    merged_df = merge_review_delivery(spark, awkward, output)
    assert_same_rows(merged_df, run_sql(MERGE_REVIEW_DELIVERY, awkward))


def test_late_and_replayed_batches_do_not_overwrite_newer_predictions(
    spark, awkward, output
):
    predictions_df = read_table(spark, awkward, "predictions")
    store = prediction_store(spark, output)
    is_latest = col("scored_at") == NEW_YEAR
    for batch_filter in (is_latest, ~is_latest, ~is_latest):
        store.compact()
        merge_predictions(store, predictions_df.filter(batch_filter))
    assert_same_rows(
        store.current().drop("version"), run_sql(UPSERT_LATEST_PREDICTIONS, awkward)
    )


def test_merge_writes_incrementally_and_compaction_preserves_rows(spark, output):
    store = review_store(spark, output)
    changes_dir = f"{output}/training_table/changes"

    def upsert_batch(**texts_by_id):
        reviews = (
            {"review_id": key, "text": text, "stars": 5}
            for key, text in texts_by_id.items()
        )
        lines_df = create_local_dataframe(
            spark, enumerate(map(json.dumps, reviews)), "line_no int, line string"
        )
        upsert_reviews(store, lines_df, output)
        return [
            (text, outcome)
            for _, text, _, outcome in to_sorted_rows(read_stored_reviews(store))
        ]

    upsert_batch(a="a1", b="b1", c="c1")
    initial_files = list_part_files(f"{changes_dir}/v0")
    assert upsert_batch(b="b2") == [("a1", "kept"), ("b2", "updated"), ("c1", "kept")]
    assert list_part_files(f"{changes_dir}/v0") == initial_files
    assert spark.read.parquet(f"{changes_dir}/v1").count() == 1

    before = to_sorted_rows(read_stored_reviews(store))
    store.compact()
    assert to_sorted_rows(read_stored_reviews(store)) == before
    assert all("/compacted/" in file for file in store.current().inputFiles())
    assert upsert_batch(b="b2", c="c2") == [
        ("a1", "kept"),
        ("b2", "unchanged"),
        ("c2", "updated"),
    ]
