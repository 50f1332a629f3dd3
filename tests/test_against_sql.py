"""Check that queries match their reference SQL, and run those without any on empty tables."""

import pyarrow as pa
import pytest

from stargrove.catalog import all_queries
from stargrove.plans import (
    calibration_sql,
    comparison_sql,
    corrections_sql,
    error_analysis_sql,
    evaluation_sql,
    features_sql,
    ingest_sql,
    model_checks_sql,
    models_sql,
    runs_sql,
    saved_models_sql,
    splits_sql,
    terms_sql,
    training_runs_sql,
)
from stargrove.streaming import predictions_sql, reviews_sql
from tests.helpers import assert_same_rows, run_sql

STATEMENTS = {
    "subset_ladder": training_runs_sql.SUBSET_LADDER,
    "collect_run_metrics": runs_sql.COLLECT_RUN_METRICS,
    "unfinished_runs": runs_sql.UNFINISHED_RUNS,
    "cluster_speedup_report": runs_sql.CLUSTER_SPEEDUP_REPORT,
    "best_runs_per_input": runs_sql.BEST_RUNS_PER_INPUT,
    "ingest_review_lines": ingest_sql.INGEST_REVIEW_LINES,
    "ingest_reject_report": ingest_sql.INGEST_REJECT_REPORT,
    "infer_review_fields": ingest_sql.INFER_REVIEW_FIELDS,
    "merge_review_delivery": ingest_sql.MERGE_REVIEW_DELIVERY,
    "review_id_audit": ingest_sql.REVIEW_ID_AUDIT,
    "rating_text_profile": ingest_sql.RATING_TEXT_PROFILE,
    "stable_id_split": splits_sql.STABLE_ID_SPLIT,
    "split_label_balance": splits_sql.SPLIT_LABEL_BALANCE,
    "tokenize_reviews": terms_sql.TOKENIZE_REVIEWS,
    "remove_stop_words": terms_sql.REMOVE_STOP_WORDS,
    "review_terms": terms_sql.REVIEW_TERMS,
    "negation_bigrams": terms_sql.NEGATION_BIGRAMS,
    "hashed_term_counts": features_sql.HASHED_TERM_COUNTS,
    "slot_idf": features_sql.SLOT_IDF,
    "tfidf_features": features_sql.TFIDF_FEATURES,
    "fit_vocabulary": features_sql.FIT_VOCABULARY,
    "vocabulary_tfidf_features": features_sql.VOCABULARY_TFIDF_FEATURES,
    "hash_collision_report": features_sql.HASH_COLLISION_REPORT,
    "vocabulary_coverage": features_sql.VOCABULARY_COVERAGE,
    "mean_baseline_metrics": splits_sql.MEAN_BASELINE_METRICS,
    "top_terms_per_star": terms_sql.TOP_TERMS_PER_STAR,
    "best_split_per_slot": features_sql.BEST_SPLIT_PER_SLOT,
    "grow_regression_tree": models_sql.GROW_REGRESSION_TREE,
    "class_weights": splits_sql.CLASS_WEIGHTS,
    "score_with_saved_models": saved_models_sql.SCORE_WITH_SAVED_MODELS,
    "forest_size_depth_curve": saved_models_sql.FOREST_SIZE_DEPTH_CURVE,
    "refresh_saved_model_nodes": saved_models_sql.REFRESH_SAVED_MODEL_NODES,
    "evaluate_delivery": model_checks_sql.EVALUATE_DELIVERY,
    "delivery_feature_drift": model_checks_sql.DELIVERY_FEATURE_DRIFT,
    "error_by_tree_spread": model_checks_sql.ERROR_BY_TREE_SPREAD,
    "score_prediction_rows": evaluation_sql.SCORE_PREDICTION_ROWS,
    "regression_metrics": evaluation_sql.REGRESSION_METRICS,
    "classifier_accuracy": evaluation_sql.CLASSIFIER_ACCURACY,
    "star_confusion_matrix": evaluation_sql.STAR_CONFUSION_MATRIX,
    "bucket_precision_recall": evaluation_sql.BUCKET_PRECISION_RECALL,
    "pair_model_predictions": comparison_sql.PAIR_MODEL_PREDICTIONS,
    "worst_error_sample": comparison_sql.WORST_ERROR_SAMPLE,
    "export_predictions": evaluation_sql.EXPORT_PREDICTIONS,
    "tree_versus_forest": comparison_sql.TREE_VERSUS_FOREST,
    "prediction_calibration": calibration_sql.PREDICTION_CALIBRATION,
    "learn_star_cut_points": calibration_sql.LEARN_STAR_CUT_POINTS,
    "worst_errors_per_business": error_analysis_sql.WORST_ERRORS_PER_BUSINESS,
    "business_rating_estimates": error_analysis_sql.BUSINESS_RATING_ESTIMATES,
    "error_by_review_length": error_analysis_sql.ERROR_BY_REVIEW_LENGTH,
    "monthly_error_drift": error_analysis_sql.MONTHLY_ERROR_DRIFT,
    "terms_behind_errors": error_analysis_sql.TERMS_BEHIND_ERRORS,
    "explain_forest_predictions": saved_models_sql.EXPLAIN_FOREST_PREDICTIONS,
    "prediction_log_audit": error_analysis_sql.PREDICTION_LOG_AUDIT,
    "run_to_run_changes": comparison_sql.RUN_TO_RUN_CHANGES,
    "upsert_latest_predictions": evaluation_sql.UPSERT_LATEST_PREDICTIONS,
    "stream_ingest_reviews": reviews_sql.STREAM_INGEST_REVIEWS,
    "stream_score_reviews": reviews_sql.STREAM_SCORE_REVIEWS,
    "stream_slot_idf": reviews_sql.STREAM_SLOT_IDF,
    "stream_hourly_metrics": predictions_sql.STREAM_HOURLY_METRICS,
    "stream_pair_predictions": predictions_sql.STREAM_PAIR_PREDICTIONS,
    "stream_worst_errors": predictions_sql.STREAM_WORST_ERRORS,
    "rating_prediction_intervals": corrections_sql.RATING_PREDICTION_INTERVALS,
}


def plain_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    query = all_queries()[name]
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(STATEMENTS[name], data_dir)

    assert actual.column_names == expected.column_names
    assert [*map(plain_type, actual.schema.types)] == [
        *map(plain_type, expected.schema.types)
    ]
    assert expected.num_rows or data == "empty"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name not in STATEMENTS]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty, name):
    for row in all_queries()[name](spark, empty).collect():
        assert row.reviews == 0
