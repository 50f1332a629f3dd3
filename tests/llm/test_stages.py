"""Tests for resuming a pipeline from stage checkpoints."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from stargrove.llm.stages import INPUT_TABLES, run_with_checkpoints
from tests.helpers import to_sorted_rows


@pytest.fixture
def data_dir(spark, tmp_path):
    for name in INPUT_TABLES:
        spark.range(6).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def mock_filter_stage(condition):
    return Mock(side_effect=lambda spark, docs, data_dir: docs.filter(condition))


def test_rerun_resumes_from_failed_stage(spark, data_dir, output):
    even_stage = mock_filter_stage("id % 2 = 0")
    failing_stage = mock_filter_stage(isnull(assert_true(col("id") < 4)))
    with pytest.raises(Exception, match="is not true"):
        run_with_checkpoints(
            spark, [("even", even_stage), ("large", failing_stage)], data_dir, output
        )
    result_df = run_with_checkpoints(
        spark,
        [("even", even_stage), ("large", mock_filter_stage("id > 0"))],
        data_dir,
        output,
    )
    assert (to_sorted_rows(result_df), even_stage.call_count) == ([(2,), (4,)], 1)


def test_changed_inputs_or_upstream_stages_invalidate_checkpoints(
    spark, data_dir, output
):
    even_stage = ("even", mock_filter_stage("id % 2 = 0"))
    large_stage = ("large", mock_filter_stage("id > 3"))
    assert to_sorted_rows(
        run_with_checkpoints(spark, [even_stage, large_stage], data_dir, output)
    ) == [(4,)]
    assert to_sorted_rows(
        run_with_checkpoints(spark, [large_stage], data_dir, output)
    ) == [(4,), (5,)]
    for name in INPUT_TABLES:
        spark.range(9, 10).write.parquet(f"{data_dir}/{name}.parquet", "append")
        assert to_sorted_rows(
            run_with_checkpoints(spark, [large_stage], data_dir, output)
        ) == [(4,), (5,), (9,)]
    assert large_stage[1].call_count == 4
