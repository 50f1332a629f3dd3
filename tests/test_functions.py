"""Unit tests for column expressions."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from math import exp, factorial, inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator

from stargrove.functions.draws import TRAIN, random_split_side, times_drawn, uniform
from stargrove.functions.json_objects import field_types
from stargrove.functions.metrics import metrics
from stargrove.functions.numbers import parse_decimal, parse_integer
from stargrove.functions.stars import rounded_stars, star_bucket
from stargrove.functions.utc import utc_day, utc_hour, utc_month, utc_year
from stargrove.runtime.bounded import create_local_dataframe
from tests.brute_force import reference_metrics
from tests.helpers import assert_sample_fraction

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | st.text(),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text(), inner, max_size=2),
    max_leaves=3,
)
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def evaluate_expression(spark, expression, values, data_type):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(expression("value")).toArrow()[0].to_pylist()


def test_rounded_stars_rounds_half_up_and_clamps_to_range(spark):
    cases = {
        -3.0: 1,
        0.2: 1,
        1.4999999999999998: 1,
        1.5: 2,
        2.5: 3,
        4.5: 5,
        5.7: 5,
        1e300: 5,
    }
    assert evaluate_expression(spark, rounded_stars, cases, "double") == list(
        cases.values()
    )


def test_rounded_stars_returns_null_for_null_or_non_finite_input(spark):
    assert (
        evaluate_expression(spark, rounded_stars, [None, nan, inf, -inf], "double")
        == [None] * 4
    )


def test_star_bucket_has_inclusive_upper_bounds_at_two_and_three(spark):
    cases = {0.0: 0, 2.0: 0, 2.5: 1, 3.0: 1, 3.5: 2, 6.0: 2, None: None}
    assert evaluate_expression(spark, star_bucket, cases, "double") == list(
        cases.values()
    )


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    valid = {"4": 4.0, "-.5": -0.5, "2.": 2.0, "+1E2": 100.0}
    invalid = [
        None,
        "",
        " 4",
        "4\n",
        "NaN",
        "Infinity",
        "1e999",
        "4d",
        "0x4",
        "1,07",
        "٤",
    ]
    assert evaluate_expression(spark, parse_decimal, valid, "string") == list(
        valid.values()
    )
    assert evaluate_expression(spark, parse_decimal, invalid, "string") == [None] * len(
        invalid
    )


def test_parse_integer_returns_null_for_overflow_or_decimal_input(spark):
    cases = {"+007": 7, "2147483647": 2**31 - 1, "2147483648": None, "1.0": None}
    actual = evaluate_expression(
        spark, lambda column: parse_integer(column, "int"), cases, "string"
    )
    assert actual == list(cases.values())


def test_metrics_match_python_reference_and_mllib_evaluator(spark):
    pairs = [
        (1.0, 0.2),
        (2.0, 2.5),
        (3.0, 3.49),
        (2.5, 3.0),
        (5.0, 3.5),
        (6.0, 7.0),
        (4.0, 1.0),
    ]
    df = create_local_dataframe(spark, pairs, "actual double, prediction double")
    result = df.agg(*metrics()).first().asDict()

    assert result == pytest.approx(reference_metrics(pairs))
    for name in ("rmse", "mae"):
        evaluator = RegressionEvaluator(labelCol="actual", metricName=name)
        assert result[name] == pytest.approx(evaluator.evaluate(df))


def test_utc_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]

    def evaluate(expression):
        return evaluate_expression(spark, expression, timestamps, "timestamp")

    assert evaluate(utc_hour) == [
        datetime(year, 12, 31, 23, tzinfo=UTC) for year in (1969, 2024)
    ]
    assert evaluate(utc_day) == [date(1969, 12, 31), date(2024, 12, 31)]
    assert evaluate(utc_month) == [date(1969, 12, 1), date(2024, 12, 1)]
    assert evaluate(utc_year) == [1969, 2024]


def test_random_split_depends_on_seed_not_partitioning(spark):
    def get_train_ids(seed, num_partitions):
        df = spark.range(5000, numPartitions=num_partitions)
        return set(df.filter(random_split_side(0.8, seed, "id") == TRAIN).collect())

    train_ids = get_train_ids(42, 1)
    assert train_ids == get_train_ids(42, 7)
    assert_sample_fraction(len(train_ids), 5000)
    assert_sample_fraction(len(train_ids & get_train_ids(43, 1)), len(train_ids))


def test_bootstrap_counts_are_poisson_distributed(spark):
    draws_df = spark.range(40_000).select(uniform(1, "id").alias("draw"))
    frequencies = Counter(
        row[0] for row in draws_df.select(times_drawn("draw")).collect()
    )
    for k in range(5):
        assert_sample_fraction(frequencies[k], 40_000, exp(-1) / factorial(k))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(st.text(), JSON_VALUES, max_size=4), min_size=20),
    st.booleans(),
)
def test_field_types_match_json_module(spark, objects, ensure_ascii):
    lines = [json.dumps(fields, ensure_ascii=ensure_ascii) for fields in objects]
    assert evaluate_expression(spark, field_types, lines, "string") == [
        [
            {"field_name": name, "json_type": JSON_TYPES[type(v)]}
            for name, v in fields.items()
        ]
        for fields in objects
    ]
