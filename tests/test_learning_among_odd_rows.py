"""Tests that models learn from synthetic reviews containing nulls, blanks and invalid ratings."""

from dataclasses import replace
from statistics import pstdev

import pytest

from stargrove.functions.stars import STARS
from stargrove.plans.experiments import (
    class_weight_effect,
    feature_set_comparison,
    grow_forest_until_stable,
    parameter_search,
)
from stargrove.plans.ingest import ingest_review_lines
from stargrove.plans.models import (
    forest_feature_importance,
    forest_regressor_predictions,
    rate_unrated_reviews,
    tree_regressor_predictions,
    weighted_forest_classifier,
    weighted_tree_classifier,
)
from stargrove.plans.splits import seeded_random_split
from stargrove.plans.training_runs import (
    train_and_compare,
    train_and_compare_vocabulary,
)
from stargrove.settings import LEARNERS, Settings
from tests.awkward_tables import SENTIMENT_WORDS
from tests.brute_force import reference_metrics
from tests.helpers import (
    assert_sample_fraction,
    rated_rows,
    to_sorted_rows,
    read_table_rows,
)

SMALL_SETTINGS = Settings(num_features=256, max_depth=4, num_trees=6)
# Random guessing over five classes gives a macro-averaged recall of 0.2.
TWICE_CHANCE = 0.4


@pytest.fixture(scope="module")
def good_rmse(learnable):
    """Return an RMSE threshold 10% below the baseline of always predicting the mean."""
    return 0.9 * pstdev(review["stars"] for review in rated_rows(learnable))


def test_random_split_contains_exactly_the_rated_reviews(spark, learnable):
    rows = to_sorted_rows(seeded_random_split(spark, learnable))
    expected = [
        (review["record_no"], review["stars"]) for review in rated_rows(learnable)
    ]
    assert [row[:2] for row in rows] == expected
    assert_sample_fraction(sum(split == "train" for _, _, split in rows), len(rows))


@pytest.mark.parametrize(
    "query", [tree_regressor_predictions, forest_regressor_predictions]
)
def test_regressors_beat_mean_baseline(spark, learnable, good_rmse, query):
    test_df = (
        query(spark, learnable, SMALL_SETTINGS)
        .where("side = 'test'")
        .select("actual", "prediction")
    )
    assert reference_metrics(test_df.collect())["rmse"] < good_rmse


@pytest.mark.parametrize("learner", LEARNERS)
@pytest.mark.parametrize(
    "query", [weighted_tree_classifier, weighted_forest_classifier]
)
def test_classifiers_beat_random_baseline(spark, learnable, query, learner):
    settings = replace(SMALL_SETTINGS, learner=learner)
    test_pdf = query(spark, learnable, settings).where("side = 'test'").toPandas()
    assert (test_pdf.prediction == test_pdf.actual).groupby(
        test_pdf.actual
    ).mean().mean() > TWICE_CHANCE


def test_only_valid_integer_ratings_are_used_as_classes(spark, learnable):
    pdf = (
        class_weight_effect(spark, learnable, SMALL_SETTINGS)
        .where("weighted")
        .toPandas()
    )
    assert pdf.class_rows.sum() == sum(
        row["stars"] in STARS for row in rated_rows(learnable)
    )
    assert pdf.recall.mean() > TWICE_CHANCE


@pytest.mark.parametrize("query", [train_and_compare, train_and_compare_vocabulary])
def test_training_job_beats_mean_baseline(spark, learnable, good_rmse, query):
    forest_metrics = (
        query(spark, learnable, settings=SMALL_SETTINGS).where("model = 'rf'").first()
    )
    assert forest_metrics.reviews == ingest_review_lines(spark, learnable).count()
    assert forest_metrics.rmse < good_rmse


def test_every_feature_set_beats_mean_baseline(spark, learnable, good_rmse):
    assert (
        feature_set_comparison(spark, learnable, SMALL_SETTINGS).toPandas().rmse.max()
        < good_rmse
    )


def test_parameter_search_rejects_underfit_forests(spark, learnable, good_rmse):
    results_df = parameter_search(
        spark, learnable, widths=[1, 256], depths=[0, 4], sizes=[6]
    )
    best = results_df.where("chosen").first()
    assert (best.num_features, best.max_depth) == (256, 4)
    assert best.rmse < good_rmse


def test_out_of_bag_error_beats_mean_baseline(spark, learnable, good_rmse):
    rows = grow_forest_until_stable(spark, learnable, settings=SMALL_SETTINGS).collect()
    assert rows[-1].oob_rmse < good_rmse


def test_most_important_term_is_a_sentiment_word(spark, learnable):
    rows = forest_feature_importance(spark, learnable, SMALL_SETTINGS).collect()
    assert (
        max(rows, key=lambda row: row.importance).top_term in SENTIMENT_WORDS.values()
    )


def test_imputed_ratings_match_review_sentiment(spark, learnable, tables):
    unrated = [
        {"record_no": -stars, "text": f"{SENTIMENT_WORDS[stars]} " * 6}
        for stars in (1, 5)
    ]
    data_dir = tables(reviews=read_table_rows(learnable, "reviews") + unrated)
    imputed_df = rate_unrated_reviews(spark, data_dir, settings=SMALL_SETTINGS).where(
        "record_no < 0"
    )
    positive_rating, negative_rating = (
        row.filled_stars for row in sorted(imputed_df.collect())
    )
    assert negative_rating <= 2 < 4 <= positive_rating
