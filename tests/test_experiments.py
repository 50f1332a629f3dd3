"""Tests for experiments that train multiple models."""

from collections import Counter
from dataclasses import replace
from itertools import pairwise, product
from statistics import fmean, pstdev
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from stargrove.functions.draws import TRAIN
from stargrove.functions.stars import STARS
from stargrove.jobs.forest_growth import grow_until_converged
from stargrove.operators.examples import build_examples
from stargrove.operators.features import hashed_features
from stargrove.plans import experiments
from stargrove.plans.experiments import (
    class_weight_effect,
    feature_set_comparison,
    grow_forest_until_stable,
    parameter_search,
)
from stargrove.plans.inputs import extract_review_terms
from stargrove.plans.validation import cross_validated_predictions, yearly_backtest
from stargrove.settings import MLLIB, Settings
from stargrove.sources.tables import read_rated_reviews
from stargrove.trees.store import load_models
from tests.brute_force import reference_metrics
from tests.helpers import (
    NEW_YEAR,
    assert_sample_fraction,
    assert_same_rows,
    list_part_files,
    rated_rows,
    to_sorted_rows,
)

FAST_SETTINGS = Settings(num_features=64, max_depth=2, num_trees=2)


def stars_stddev(data_dir):
    return pstdev(review["stars"] for review in rated_rows(data_dir))


def test_class_weights_improve_macro_recall(spark, sample):
    rows = (
        class_weight_effect(spark, sample).toPandas().set_index(["weighted", "stars"])
    )
    weighted, unweighted = (
        rows.xs(is_weighted).sort_index() for is_weighted in (True, False)
    )
    class_counts = Counter(review["stars"] for review in rated_rows(sample))

    assert (
        list(weighted.class_rows)
        == list(unweighted.class_rows)
        == [class_counts[s] for s in STARS]
    )
    assert list(weighted.test_rows) == list(unweighted.test_rows)
    assert list(rows.recall) == list(rows.hits / rows.test_rows)
    assert weighted.recall.mean() > max(0.45, unweighted.recall.mean())


def test_parameter_search_selects_lowest_rmse(spark, sample):
    rows = parameter_search(spark, sample).collect()
    (chosen,) = [row for row in rows if row.chosen]

    assert sorted(row[:3] for row in rows) == list(
        product((2048, 8192), (4, 8), (20, 50))
    )
    assert {(row.reviews, row.test) for row in rows} == {
        (len(rated_rows(sample)), chosen.test)
    }
    assert chosen.rmse == min(row.rmse for row in rows) < 0.85 * stars_stddev(sample)
    assert max(row.rmse for row in rows) < 0.95 * stars_stddev(sample)


def test_parameter_search_breaks_ties_by_smallest_forest(spark, tables):
    data_dir = tables(
        reviews=[{"record_no": i, "text": "soup", "stars": 4.0} for i in range(50)]
    )
    assert [
        row[:3] for row in parameter_search(spark, data_dir).collect() if row.chosen
    ] == [(2048, 4, 20)]


def test_feature_sets_are_evaluated_on_same_test_set(spark, sample):
    rows = feature_set_comparison(spark, sample).collect()

    assert [row.feature_set for row in rows] == [
        "hashed",
        "unigrams",
        "negations",
        "vocabulary",
    ]
    assert {(row.reviews, row.test) for row in rows} == {
        (len(rated_rows(sample)), rows[0].test)
    }
    assert len({row.rmse for row in rows}) == 4
    assert max(row.rmse for row in rows) < 0.85 * stars_stddev(sample)


def test_cross_validation_scores_every_review_and_beats_mean_baseline(spark, sample):
    rows = {
        row.record_no: row
        for row in cross_validated_predictions(spark, sample).collect()
    }
    reviews = rated_rows(sample)
    fold_assignments = {
        (r["review_id"], rows[r["record_no"]].fold) for r in reviews if r["review_id"]
    }

    assert len(rows) == len(reviews)
    assert len(fold_assignments) == len(dict(fold_assignments))
    for fold in range(5):
        assert_sample_fraction(
            sum(row.fold == fold for row in rows.values()), len(rows), 0.2
        )
    for column, max_rmse_ratio in (("pred_dt", 0.95), ("pred_rf", 0.85)):
        metrics = reference_metrics((row.actual, row[column]) for row in rows.values())
        assert metrics["rmse"] < max_rmse_ratio * stars_stddev(sample)


def test_holdout_labels_do_not_leak_into_out_of_fold_predictions(
    spark, learnable, tables
):
    def predict_first_fold(data_dir):
        predictions_df = cross_validated_predictions(
            spark, data_dir, folds=3, settings=FAST_SETTINGS
        )
        return predictions_df.where("fold = 0").drop("actual").collect()

    before = predict_first_fold(learnable)
    holdout_ids = {row.record_no for row in before}
    relabelled = [
        review | {"stars": 1.0} if review["record_no"] in holdout_ids else review
        for review in rated_rows(learnable)
    ]
    assert_same_rows(predict_first_fold(tables(reviews=relabelled)), before)


def test_backtest_beats_historical_mean_baseline(spark, sample):
    year_ratings = [
        (r["posted_at"].year, r["stars"]) for r in rated_rows(sample) if r["posted_at"]
    ]
    rows = sorted(yearly_backtest(spark, sample).collect())

    assert [row.test_year for row in rows] == sorted(dict(year_ratings))[1:]
    for row in rows:
        train_labels = [stars for year, stars in year_ratings if year < row.test_year]
        train_mean = fmean(train_labels)
        baseline_pairs = [
            (stars, train_mean) for year, stars in year_ratings if year == row.test_year
        ]
        assert (row.train, row.test) == (len(train_labels), len(baseline_pairs))
        assert row.baseline_rmse == pytest.approx(
            reference_metrics(baseline_pairs)["rmse"]
        )
        assert row.rmse < 0.9 * row.baseline_rmse


def test_future_years_do_not_leak_into_backtest(spark, learnable, tables):
    past_reviews = [
        review for review in rated_rows(learnable) if review["posted_at"] < NEW_YEAR
    ]
    full_backtest = yearly_backtest(spark, learnable, FAST_SETTINGS).collect()

    assert sorted(row.test_year for row in full_backtest) == [2024, 2025]
    assert_same_rows(
        yearly_backtest(spark, tables(reviews=past_reviews), FAST_SETTINGS),
        [min(full_backtest)],
    )


def test_backtest_counts_all_dated_reviews_in_edge_case_data(spark, awkward):
    year_counts = Counter(
        row["posted_at"].year for row in rated_rows(awkward) if row["posted_at"]
    )
    expected = [
        (y, sum(year_counts[e] for e in year_counts if e < y), year_counts[y])
        for y in sorted(year_counts)[1:]
    ]
    assert [
        row[:3]
        for row in to_sorted_rows(yearly_backtest(spark, awkward, FAST_SETTINGS))
    ] == expected


def test_forest_grows_until_oob_rmse_converges(spark, sample, output):
    rows = grow_forest_until_stable(spark, sample, output).collect()
    converged = [
        current.oob_rmse > 0.995 * previous.oob_rmse
        for previous, current in pairwise(rows)
    ]

    assert [row[:2] for row in rows] == [(i, 10 * i) for i in range(1, len(rows) + 1)]
    assert not any(converged[:-1])
    assert converged[-1] or len(rows) == 5
    assert [row.oob_rows for row in rows] == sorted(row.oob_rows for row in rows)
    assert 0.95 * len(rated_rows(sample)) < rows[0].oob_rows < rows[0].reviews
    assert rows[-1].oob_rmse < 0.85 * stars_stddev(sample)


def test_forest_growth_resumes_from_saved_trees(spark, learnable, tmp_path):
    examples_df = build_examples(
        extract_review_terms(read_rated_reviews(spark, learnable), learnable),
        lit(TRAIN),
    )
    features = hashed_features(examples_df, 64)
    stump_settings = replace(FAST_SETTINGS, max_depth=1)
    uninterrupted = grow_until_converged(
        features, stump_settings, f"{tmp_path}/unbroken", most_rounds=2
    )

    grow_until_converged(features, stump_settings, f"{tmp_path}/resumed", most_rounds=1)
    first_round_files = list_part_files(tmp_path / "resumed/forests/v0")
    resumed = grow_until_converged(
        features, stump_settings, f"{tmp_path}/resumed", most_rounds=2
    )

    assert_same_rows(resumed, uninterrupted)
    assert list_part_files(tmp_path / "resumed/forests/v0") == first_round_files
    assert len(load_models(spark, f"{tmp_path}/resumed/forests/v1")["rf"].trees) == 20


@pytest.mark.parametrize(
    "changes, complaint",
    [({}, "input"), ({"seed": 7}, "seed"), ({"learner": MLLIB}, "sparse learner")],
)
def test_resuming_forest_growth_rejects_changed_input_or_settings(
    spark, output, changes, complaint
):
    def grow_forest(label, settings):
        df = spark.range(9).selectExpr(
            "id AS row_key", "'train' AS side", "array('a') AS terms"
        )
        features = hashed_features(df.withColumn("label", lit(label)), 4)
        return grow_until_converged(features, settings, output, most_rounds=1)

    grow_forest(1.0, FAST_SETTINGS)
    with pytest.raises(ValueError, match=complaint):
        grow_forest(1.0 if changes else 2.0, replace(FAST_SETTINGS, **changes))


def test_parameter_search_fits_every_combination_with_mllib(
    spark, learnable, monkeypatch
):
    monkeypatch.setattr(
        experiments, "fit_forest", fit_spy := Mock(wraps=experiments.fit_forest)
    )
    parameter_search(
        spark, learnable, [16], [1, 2], [2, 3], replace(FAST_SETTINGS, learner=MLLIB)
    )
    fit_params = [
        (call.args[1].max_depth, call.args[1].num_trees)
        for call in fit_spy.call_args_list
    ]
    assert fit_params == list(product([1, 2], [2, 3]))
