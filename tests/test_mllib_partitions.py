"""Tests for sizing the partitions that MLlib estimators expand to dense features."""

from unittest.mock import Mock

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import spark_partition_id

from stargrove.settings import MLLIB, Settings
from stargrove.trees import mllib
from stargrove.trees.spec import ModelSpec


def test_partition_size_is_bounded_when_most_rows_are_duplicates(spark, monkeypatch):
    keys = [*range(100), *[7] * 300]
    records = [
        (key, key % 2 + 1.0, Vectors.sparse(4, {0: key % 2 + 1})) for key in keys
    ]
    df = spark.createDataFrame(records, ["row_key", "label", "counts"]).coalesce(1)
    spec = ModelSpec(
        np.ones(4), Settings(max_depth=1, learner=MLLIB), random_forest=False
    )
    estimator = Mock(wraps=mllib._estimator(spec))
    monkeypatch.setattr(mllib, "_estimator", lambda _: estimator)
    monkeypatch.setattr(mllib, "DENSE_BYTES_PER_TASK", 100 * 4 * 4)

    (tree,) = mllib.fit_with_mllib(df, {"tree": spec})["tree"].forest.trees
    (train_df,) = estimator.fit.call_args.args
    partition_sizes = train_df.groupBy(spark_partition_id()).count().collect()
    assert [size for _, size in partition_sizes] == [100] * 4
    assert tree.value[:, 0].tolist() == [1.875, 1.0, 2.0]
