"""Tests for the input scan count and per-tree node values in gradient boosting."""

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import udf

from stargrove.operators.features import Features
from stargrove.settings import Settings
from stargrove.trees.boosting import fit_boosted_trees


def test_input_is_scanned_once_for_all_trees(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("double")
    def compute_label(key):
        rows_read.add(1)
        return 1.0 + 4 * (key % 2)

    records = [(key, "train", Vectors.sparse(2, {0: 1 + key % 2})) for key in range(40)]
    df = spark.createDataFrame(records, ["row_key", "side", "counts"])
    features = Features(df.withColumn("label", compute_label("row_key")), np.ones(2))
    trees = fit_boosted_trees(features, Settings(max_depth=1, num_trees=3), rate=0.5)

    assert rows_read.value == len(records)
    expected = [[3, 2, 4], [0, -0.5, 0.5], [0, -0.25, 0.25]]
    np.testing.assert_allclose(
        [tree.value[:, 0] for tree in trees], expected, atol=1e-12
    )
