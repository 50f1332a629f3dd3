"""Tests for boosted trees, the linear model and offsets, using exact solutions where available."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from statistics import pstdev

import numpy as np
import pytest

from stargrove.plans.alternatives import (
    boost_regression_trees,
    linear_model_predictions,
)
from stargrove.plans.corrections import (
    rating_prediction_intervals,
    user_business_offsets,
)
from stargrove.plans.features import tfidf_features
from stargrove.settings import Settings
from stargrove.trees.store import load_models
from tests.helpers import read_metrics, rated_rows, to_sorted_rows


def test_boosting_reduces_rmse_as_trees_are_added(spark, sample, output):
    rows = boost_regression_trees(spark, sample, output).collect()
    first, last = rows[0], rows[-1]

    assert [row.trees for row in rows] == list(range(1, 21))
    assert last.train + last.test == len(rated_rows(sample))
    assert all(
        current.train_rmse <= previous.train_rmse
        for previous, current in pairwise(rows)
    )
    assert last.train_rmse < 0.95 * first.train_rmse
    assert last.test_rmse < 0.8 * pstdev(
        review["stars"] for review in rated_rows(sample)
    )
    assert [row for row in rows if row.best] == [
        min(rows, key=lambda row: row.test_rmse)
    ]
    assert float(read_metrics(output)["boosted_rmse"]) == pytest.approx(last.test_rmse)
    assert spark.read.parquet(f"{output}/predictions").count() == last.test
    assert len(load_models(spark, output)["boosted"].trees) == 20


def test_holdout_labels_do_not_leak_into_boosting(spark, learnable, tables, output):
    stump_settings = Settings(num_features=64, max_depth=1, num_trees=2)
    before = boost_regression_trees(spark, learnable, output, stump_settings).collect()
    holdout_ids = {
        row.record_no for row in spark.read.parquet(f"{output}/predictions").collect()
    }
    relabelled = [
        r | {"stars": 1.0} if r["record_no"] in holdout_ids else r
        for r in rated_rows(learnable)
    ]
    after = boost_regression_trees(
        spark, tables(reviews=relabelled), settings=stump_settings
    ).collect()
    assert [row.train_rmse for row in after] == pytest.approx(
        [row.train_rmse for row in before]
    )


@pytest.mark.parametrize("data", ["sample", "tiny", "awkward"])
def test_linear_model_matches_closed_form_ridge_solution(spark, request, output, data):
    data_dir = request.getfixturevalue(data)
    predictions = (
        linear_model_predictions(spark, data_dir, output)
        .toPandas()
        .set_index("record_no")
    )
    tfidf = tfidf_features(spark, data_dir).toPandas()
    features = np.column_stack(
        [np.zeros((len(predictions), 2048)), np.ones(len(predictions))]
    )
    features[predictions.index.get_indexer(tfidf.record_no), tfidf.slot] = tfidf.weight

    x_train = features[predictions.side == "train"]
    y_train = predictions.actual[predictions.side == "train"]
    penalties = np.diag([0.1 * len(x_train)] * 2048 + [0])
    expected_coefs = np.linalg.solve(
        x_train.T @ x_train + penalties, x_train.T @ y_train
    )
    assert len(predictions) == len(rated_rows(data_dir))
    np.testing.assert_allclose(
        predictions.prediction, (features @ expected_coefs).clip(1, 5), rtol=1e-4
    )
    saved_coefs = [
        row[2] for row in to_sorted_rows(spark.read.parquet(f"{output}/model"))
    ]
    np.testing.assert_allclose(saved_coefs, expected_coefs, atol=1e-4)


def test_offsets_match_closed_form_solution_with_skewed_keys(spark, tables, output):
    rng = Random(1)

    def make_review(i):
        ids = (
            ["hot"] * 2
            if i % 3 == 0
            else rng.choices([None, "hot", "", *"abcdefgA"], k=2)
        )
        return (
            i,
            str(i),
            *ids,
            float(rng.randint(1, 3 + 2 * (ids[0] == "hot"))),
            0,
            "soup",
        )

    reviews = list(map(make_review, range(3000)))
    reviews += [(-i, f"x{i}", f"u{i}", "a", 5.0, 0, "") for i in range(1, 30)]
    result = user_business_offsets(spark, tables(reviews=reviews), output).toPandas()
    result = result.set_index("record_no").loc[[review[0] for review in reviews]]

    indicators = defaultdict(lambda: np.zeros(len(reviews)))
    for i, (_, _, *ids) in enumerate(review[:4] for review in reviews):
        for entity_key in enumerate(ids):
            indicators[entity_key][i] = entity_key[1] is not None
    design_matrix = np.column_stack(list(indicators.values()))
    is_train = result.side == "train"
    x_train = design_matrix[is_train]
    residuals = (result.actual - result.pred_rf)[is_train]
    expected_offsets = np.linalg.solve(
        x_train.T @ x_train + 10 * np.eye(len(indicators)), x_train.T @ residuals
    )
    for entity_type, column in enumerate(["user_offset", "business_offset"]):
        masked_offsets = expected_offsets * [
            entity_key[0] == entity_type for entity_key in indicators
        ]
        np.testing.assert_allclose(
            result[column], design_matrix @ masked_offsets, atol=0.0005
        )
    np.testing.assert_allclose(
        result.adjusted, result.pred_rf + design_matrix @ expected_offsets, atol=0.001
    )
    error_before, error_after = map(float, read_metrics(output).values())
    assert error_after < error_before
    assert spark.read.parquet(f"{output}/business_offsets").count() == 10


def test_prediction_intervals_cover_about_90_percent_of_test_ratings(
    spark, sample, output
):
    stars = {review["record_no"]: review["stars"] for review in rated_rows(sample)}
    test_rows = (
        rating_prediction_intervals(spark, sample, output)
        .where("role = 'test'")
        .collect()
    )
    covered = defaultdict(list)
    for row in test_rows:
        covered[row.pred_rf_rounded].append(
            row.stars_low <= stars[row.record_no] <= row.stars_high
        )

    assert sum(map(sum, covered.values())) / len(test_rows) == pytest.approx(
        0.9, abs=0.04
    )
    reported = dict(
        to_sorted_rows(spark.read.parquet(f"{output}/coverage").drop("margin").dropna())
    )
    assert reported == pytest.approx(
        {rounded: np.mean(flags) for rounded, flags in covered.items()}
    )
