"""Tests for held-out accuracy and test set leakage in models trained on the review archive."""

import logging
from collections import Counter, defaultdict

import numpy as np
import pytest

from stargrove.functions.stars import STARS
from stargrove.plans.features_sql import HASH_COLLISION_REPORT, HASHED_TERM_COUNTS
from stargrove.plans.models import (
    forest_feature_importance,
    forest_regressor_predictions,
    rate_unrated_reviews,
    tree_regressor_predictions,
    weighted_forest_classifier,
    weighted_tree_classifier,
)
from stargrove.plans.splits import seeded_random_split
from stargrove.settings import Settings
from stargrove.trees.store import load_models
from tests.brute_force import reference_terms, whole_stars
from tests.helpers import (
    assert_sample_fraction,
    assert_same_rows,
    rated_rows,
    to_sorted_rows,
    run_sql,
    read_stop_words,
    read_table_rows,
)

FAST_SETTINGS = Settings(num_features=64, max_depth=3, num_trees=3)


def relative_error(pdf, label_col="actual"):
    return np.sqrt(np.mean((pdf[label_col] - pdf.prediction) ** 2)) / np.std(
        pdf[label_col]
    )


def assert_one_prediction_per_record(pdf, reviews, data_dir):
    assert sorted(zip(pdf.record_no, pdf.actual)) == sorted(
        (review["record_no"], review["stars"]) for review in reviews
    )
    assert_sample_fraction(sum(pdf.side == "train"), len(pdf))

    prediction_by_record = dict(zip(pdf.record_no, pdf.prediction))
    stop_words = read_stop_words(data_dir)
    predictions_by_terms = defaultdict(set)
    for review in reviews:
        terms = tuple(reference_terms(review["text"], stop_words))
        predictions_by_terms[terms].add(prediction_by_record[review["record_no"]])
    assert all(len(predictions) == 1 for predictions in predictions_by_terms.values())


def test_random_split_ratio_holds_for_every_rating_and_year(spark, sample):
    reviews = rated_rows(sample)
    split_by_record = {
        row.record_no: row.side for row in seeded_random_split(spark, sample).collect()
    }
    counts_by_group = defaultdict(Counter)
    for review in reviews:
        for group in (
            "all",
            review["stars"],
            review["posted_at"] and review["posted_at"].year,
        ):
            counts_by_group[group][split_by_record[review["record_no"]]] += 1

    assert len(split_by_record) == len(reviews)
    for counts in counts_by_group.values():
        assert_sample_fraction(counts["train"], counts["train"] + counts["test"])


def test_tree_regressor_predicts_training_mean_of_each_leaf(spark, sample, caplog):
    with caplog.at_level(logging.INFO, "stargrove"):
        pdf = tree_regressor_predictions(spark, sample).toPandas()
    leaf_means = pdf[pdf.side == "train"].groupby("prediction").actual.mean()

    assert_one_prediction_per_record(pdf, rated_rows(sample), sample)
    assert pdf.prediction.nunique() == len(leaf_means) <= 256
    np.testing.assert_allclose(leaf_means, leaf_means.index, atol=1e-12)
    assert relative_error(pdf[pdf.side == "test"]) < 0.95
    assert "depth 8, fitted in" in caplog.text


def test_forest_regressor_generalizes_to_held_out_reviews(spark, sample):
    pdf = forest_regressor_predictions(spark, sample).toPandas()

    assert_one_prediction_per_record(pdf, rated_rows(sample), sample)
    assert pdf.prediction.between(pdf.actual.min(), pdf.actual.max()).all()
    assert list(pdf.prediction_rounded) == list(map(whole_stars, pdf.prediction))
    assert relative_error(pdf[pdf.side == "test"]) < 0.85


@pytest.mark.parametrize(
    "query, least_accuracy",
    [(weighted_tree_classifier, 0.35), (weighted_forest_classifier, 0.45)],
)
def test_classifiers_exceed_min_balanced_accuracy(
    spark, sample, caplog, query, least_accuracy
):
    with caplog.at_level(logging.INFO, "stargrove"):
        pdf = query(spark, sample).toPandas()
    test_pdf = pdf[pdf.side == "test"]
    is_correct = test_pdf.prediction == test_pdf.actual
    valid_reviews = [
        review for review in rated_rows(sample) if review["stars"] in STARS
    ]

    assert_one_prediction_per_record(pdf, valid_reviews, sample)
    assert set(pdf.prediction) <= set(STARS)
    assert is_correct.groupby(test_pdf.actual).mean().mean() > least_accuracy
    assert "class weights" in caplog.text
    assert f"test accuracy {is_correct.mean()}" in caplog.text


@pytest.mark.parametrize(
    "query", [forest_regressor_predictions, weighted_forest_classifier]
)
def test_held_out_data_does_not_leak_into_training(spark, learnable, tables, query):
    original_rows = query(spark, learnable, FAST_SETTINGS).collect()
    train_rows = [row for row in original_rows if row.side == "train"]
    test_ids = {row.record_no for row in original_rows if row.side == "test"}
    modified_reviews = [
        (
            review | {"stars": 1.0, "text": "superb new"}
            if review["record_no"] in test_ids
            else review
        )
        for review in rated_rows(learnable)
    ]
    assert_same_rows(
        query(spark, tables(reviews=modified_reviews), FAST_SETTINGS).where(
            "side = 'train'"
        ),
        train_rows,
    )


def test_missing_ratings_are_imputed_by_saved_forest(spark, sample, output):
    pdf = rate_unrated_reviews(spark, sample, output).toPandas()
    rated_pdf = pdf[pdf.rated]
    unrated_pdf = pdf[~pdf.rated]

    assert len(pdf) == sum(
        row["text"] is not None for row in read_table_rows(sample, "reviews")
    )
    assert dict(zip(rated_pdf.record_no, rated_pdf.filled_stars)) == {
        review["record_no"]: review["stars"] for review in rated_rows(sample)
    }
    assert list(unrated_pdf.filled_stars) == list(
        map(whole_stars, unrated_pdf.prediction)
    )
    assert relative_error(rated_pdf, "filled_stars") < 0.85
    assert len(load_models(spark, f"{output}/models/v0")["rf"].trees) == 20


def test_ratings_are_not_imputed_without_rated_reviews(spark, tables):
    data_dir = tables(
        reviews=[{"record_no": 1, "text": "good soup", "stars": float("nan")}]
    )
    assert to_sorted_rows(rate_unrated_reviews(spark, data_dir)) == [
        (1, False, None, None)
    ]


def test_most_important_feature_correlates_with_rating(spark, sample):
    importance_pdf = forest_feature_importance(spark, sample).toPandas()
    top_terms_sql = (
        f"SELECT slot, top_term FROM ({HASH_COLLISION_REPORT}) WHERE width = 2048"
    )
    slots_by_record = dict(
        to_sorted_rows(
            run_sql(HASHED_TERM_COUNTS, sample).select(["record_no", "slots"])
        )
    )
    reviews = rated_rows(sample)
    presence = np.array(
        [
            np.isin(importance_pdf.slot, slots_by_record[review["record_no"]])
            for review in reviews
        ]
    )
    stars = [review["stars"] for review in reviews]
    correlation = np.abs(np.corrcoef(stars, presence.T)[0, 1:])

    assert_same_rows(
        zip(importance_pdf.slot, importance_pdf.top_term),
        run_sql(top_terms_sql, sample),
    )
    assert importance_pdf.importance.min() >= 0
    assert importance_pdf.importance.sum() == pytest.approx(1)
    assert importance_pdf.importance.argmax() in np.argsort(-correlation)[:20]
