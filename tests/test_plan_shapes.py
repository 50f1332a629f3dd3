"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from stargrove.jobs import training
from stargrove.jobs.training import HASHED, VOCABULARY, run_training
from stargrove.operators import skew
from stargrove.operators.features import hashed_features
from stargrove.plans.error_analysis import (
    business_rating_estimates,
    terms_behind_errors,
    worst_errors_per_business,
)
from stargrove.plans.estimates import approx_distinct_terms, approx_frequent_terms
from stargrove.plans.evaluation import score_prediction_rows
from stargrove.plans.experiments import feature_set_comparison
from stargrove.plans.features import hash_collision_report, hashed_term_counts, slot_idf
from stargrove.plans.ingest import merge_review_delivery
from stargrove.plans.runs import best_runs_per_input
from stargrove.plans.saved_models import explain_forest_predictions
from stargrove.plans.splits import seeded_random_split
from stargrove.plans.terms import (
    negation_bigrams,
    remove_stop_words,
    review_terms,
    tokenize_reviews,
    top_terms_per_star,
)
from stargrove.runtime.session import session_settings
from stargrove.settings import Settings
from tests.awkward_tables import make_learnable_lines
from tests.helpers import physical_plan, write_lines


@pytest.fixture(autouse=True)
def as_if_every_scan_were_large(monkeypatch):
    monkeypatch.setattr(skew, "task_count", lambda scan: 10_000)


def steps(df):
    """Return the operator names in the physical plan, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        tokenize_reviews,
        remove_stop_words,
        review_terms,
        hashed_term_counts,
        seeded_random_split,
        score_prediction_rows,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, tiny, query):
    assert set(steps(query(spark, tiny))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


@pytest.mark.parametrize(
    "query",
    [
        review_terms,
        negation_bigrams,
        top_terms_per_star,
        slot_idf,
        hash_collision_report,
        terms_behind_errors,
        explain_forest_predictions,
        approx_distinct_terms,
        approx_frequent_terms,
    ],
)
def test_text_is_tokenized_only_once(spark, tiny, query):
    assert physical_plan(query(spark, tiny)).count("split(") == 1


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("variant", [HASHED, VOCABULARY], ids=["hashed", "vocabulary"])
def test_training_scans_parses_and_tokenizes_once_without_shuffling_text(
    spark, tmp_path, output, monkeypatch, stored_plans, variant
):
    path = write_lines(tmp_path / "a.json", make_learnable_lines(50))

    def add_row_key_and_truncate_input(*args):
        keyed_df = skew.with_row_key(*args)
        write_lines(tmp_path / "a.json", [])
        return keyed_df

    monkeypatch.setattr(training, "with_row_key", add_row_key_and_truncate_input)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = run_training(
            spark, path, output, Settings(16, max_depth=0, num_trees=1), variant
        )

    plans = "\n".join(stored_plans)
    assert report.train > 20
    assert [plans.count(op) for op in (") Scan text", "from_json(", "split(")] == [
        1,
        1,
        1,
    ]
    assert not re.search(r"\) Exchange\nInput.*(line|text|terms|counts)#", plans)


def test_feature_sets_share_one_tokenization_pass(spark, tiny, stored_plans):
    feature_set_comparison(spark, tiny, Settings(16, max_depth=0, num_trees=1))
    assert sum(plan.count("split(") for plan in stored_plans) == 1


def test_merge_parses_batch_once_and_reads_stored_text_once(
    spark, tiny, output, stored_plans
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_plan = physical_plan(merge_review_delivery(spark, tiny, output))

    *_, quarantine_plan, merge_plan = stored_plans
    assert sum("from_json(" in plan for plan in stored_plans) == 1
    assert re.search(
        r"PartitionFilters: .*outcome#\d+ IN \(kept,blank\)", quarantine_plan
    )
    assert [merge_plan.count(op) for op in (") Scan parquet", ") Exchange")] == [2, 2]
    assert len(re.findall(r"ReadSchema: .*text:string", merge_plan)) == 1
    assert len(re.findall(r"ReadSchema: .*text:string", result_plan)) == 2
    assert len(re.findall(r"\) Exchange\nInput.*text#", result_plan)) == 1


def test_merge_broadcasts_small_batch(spark, tiny, output, stored_plans):
    assert "Exchange" not in steps(merge_review_delivery(spark, tiny, output))
    assert "BroadcastHashJoin LeftSemi" in stored_plans[-1]


def test_feature_reads_use_partition_and_column_pruning(spark):
    df = spark.range(2).selectExpr(
        "'train' AS side", "id AS label", "array('a') AS terms"
    )
    plan = physical_plan(hashed_features(df, 4).train.select("label"))
    assert re.search(r"PartitionFilters: .*side#\d+ = train", plan)
    assert "ReadSchema: struct<label:bigint>" in plan


def test_top_terms_shuffles_only_term_and_per_star_counts(spark, tiny):
    plan = physical_plan(top_terms_per_star(spark, tiny))
    column_counts = re.findall(
        r"Input \[(\d+)\].*\nArguments: hashpartitioning\(term#", plan
    )
    assert column_counts == ["6"]


def test_prediction_explanations_avoid_shuffles(spark, tiny):
    assert "Exchange" not in steps(explain_forest_predictions(spark, tiny))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = physical_plan(business_rating_estimates(spark, tiny))
    assert re.search(r"PushedFilters: .*EqualTo\(model,rf\)", plan)
    assert (
        "ReadSchema: struct<record_no:bigint,review_id:string,business_id:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [worst_errors_per_business, top_terms_per_star, best_runs_per_input]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, tiny, query):
    assert "WindowGroupLimit Exchange" in " ".join(steps(query(spark, tiny)))
