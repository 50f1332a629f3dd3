"""Check the error bounds of estimates against exact results. Hand-built rows are synthetic."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from stargrove.plans.estimates import (
    approx_distinct_terms,
    approx_error_quantiles,
    approx_frequent_terms,
    bootstrap_metric_intervals,
)
from tests.brute_force import plain_bigrams, reference_terms, plain_unigrams
from tests.helpers import (
    NEW_YEAR,
    assert_same_rows,
    to_sorted_rows,
    read_stop_words,
    read_table_rows,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_reviews_with_text(data_dir):
    return [
        row for row in read_table_rows(data_dir, "reviews") if row["text"] is not None
    ]


def errors_by_run_and_model(data_dir):
    errors = defaultdict(list)
    for row in read_table_rows(data_dir, "predictions"):
        values = row["actual"], row["prediction"]
        if None not in values and all(map(math.isfinite, values)):
            errors[row["run_id"], row["model"]].append(abs(values[0] - values[1]))
    return {group: np.array(group_errors) for group, group_errors in errors.items()}


def assert_frequent_terms_are_found(spark, data_dir):
    stop_words = read_stop_words(data_dir)
    counts = Counter(
        t
        for row in read_reviews_with_text(data_dir)
        for t in reference_terms(row["text"], stop_words)
    )
    rows = approx_frequent_terms(spark, data_dir).collect()
    total = counts.total()

    assert {row.term for row in rows} >= {
        term for term, n in counts.items() if n >= total / 2000
    }
    for term, estimate, total_occurrences in rows:
        assert total_occurrences == total
        assert (
            0.0004 * total <= counts[term] <= estimate <= counts[term] + 0.0001 * total
        )


def test_distinct_terms_are_estimated_within_five_percent(spark, data_dir):
    monthly_terms = defaultdict(list)
    stop_words = read_stop_words(data_dir)
    for row in read_reviews_with_text(data_dir):
        for term_type, extract_terms in (
            ("unigram", plain_unigrams),
            ("bigram", plain_bigrams),
        ):
            if terms := extract_terms(row["text"], stop_words):
                monthly_terms[
                    term_type, row["received_at"].date().replace(day=1)
                ] += terms
    rows = to_sorted_rows(approx_distinct_terms(spark, data_dir))
    cumulative_terms = defaultdict(set)

    assert [row[:2] for row in rows] == sorted(monthly_terms)
    for term_type, month, occurrences, *estimates in rows:
        terms = monthly_terms[term_type, month]
        cumulative_terms[term_type].update(terms)
        assert occurrences == len(terms)
        assert estimates == pytest.approx(
            [len(set(terms)), len(cumulative_terms[term_type])], rel=0.05, abs=2
        )


def test_finds_all_frequent_terms(spark, data_dir):
    assert_frequent_terms_are_found(spark, data_dir)


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark, tables):
    rng = Random(6)
    texts = (
        " ".join(f"w{int(1e12 ** rng.random())}" for _ in range(900))
        for _ in range(400)
    )
    reviews = [{"record_no": i, "text": text} for i, text in enumerate(texts)]
    assert_frequent_terms_are_found(spark, tables(reviews=reviews))


def test_error_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = errors_by_run_and_model(data_dir)
    rows = to_sorted_rows(approx_error_quantiles(spark, data_dir))

    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(groups) for p in (50, 90, 99)
    ]
    for run_id, model, pct, n_rows, quantile in rows:
        errors = groups[run_id, model]
        assert n_rows == len(errors)
        assert quantile in errors
        assert (
            np.mean(errors < quantile) - 0.001
            <= pct / 100
            <= np.mean(errors <= quantile) + 0.001
        )


def test_bootstrap_intervals_are_close_to_normal_approximation(spark, data_dir):
    groups = errors_by_run_and_model(data_dir)
    rows = to_sorted_rows(bootstrap_metric_intervals(spark, data_dir))

    assert [row[:2] for row in rows] == sorted(
        key for key in groups if len(groups[key]) >= 30
    )
    for run_id, model, n_rows, rmse, low, high in rows:
        squared_errors = groups[run_id, model] ** 2
        assert (n_rows, rmse) == (
            len(squared_errors),
            pytest.approx(np.sqrt(squared_errors.mean())),
        )
        assert 0 <= low <= high
        if n_rows >= 200:
            std_error = squared_errors.std() / (2 * rmse * np.sqrt(n_rows))
            expected = [rmse - 1.96 * std_error, rmse + 1.96 * std_error]
            assert [low, high] == pytest.approx(expected, abs=std_error)


def test_bootstrap_resamples_duplicates_independently_and_ignores_row_order(
    spark, tables
):
    predictions = [
        (1, "rf", "same", 3.0, prediction, NEW_YEAR) for prediction in (3.0, 4.0)
    ] * 20_000
    intervals = bootstrap_metric_intervals(
        spark, tables(predictions=predictions)
    ).collect()
    std_error = 0.5 / (2 * math.sqrt(0.5 * len(predictions)))

    assert intervals[0].rmse_high - intervals[0].rmse_low == pytest.approx(
        3.92 * std_error, rel=0.2
    )
    assert_same_rows(
        bootstrap_metric_intervals(spark, tables(predictions=sorted(predictions))),
        intervals,
    )


def test_groups_with_identical_errors_are_resampled_independently(spark, tables):
    predictions = [
        (run_id, "rf", "a", 3.0, 3 + i / 50, NEW_YEAR)
        for run_id in (1, 2)
        for i in range(50)
    ]
    first, second = bootstrap_metric_intervals(
        spark, tables(predictions=predictions)
    ).collect()
    assert first.rmse == pytest.approx(second.rmse)
    assert first.rmse_low != pytest.approx(second.rmse_low)
