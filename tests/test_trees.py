"""Tests comparing the tree learners with a brute-force search on dense rows and with MLlib."""

import time
from dataclasses import replace
from itertools import combinations
from math import exp, factorial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from stargrove.functions.stars import STARS, is_whole_star
from stargrove.operators.features import with_tfidf
from stargrove.runtime.storage import materialize
from stargrove.settings import LEARNERS, MLLIB, SPARSE, Settings
from stargrove.trees import blocks, growth, mllib, packing, training
from stargrove.trees.learners import fit, fit_together
from stargrove.trees.model import LEAF
from stargrove.trees.scoring import predict_by_part, with_predictions
from stargrove.trees.spec import ModelSpec
from stargrove.trees.store import load_models, save_forest
from stargrove.trees.training import training_set
from tests.brute_force import impurity, leaf_value, decision_path
from tests.helpers import assert_sample_fraction, assert_same_rows

ROWS, WIDTH = 500, 14
WEIGHTS = np.array([0.0, *np.linspace(0.3, 2.0, WIDTH - 1)])
SETTINGS = Settings(num_features=WIDTH, max_depth=4, num_trees=3)
CLASS_WEIGHTS = {1: 2.0, 2: 1.5, 3: 1.1, 4: 0.7, 5: 0.4}
SPECS = {
    "tree": ModelSpec(WEIGHTS, SETTINGS, random_forest=False),
    "forest": ModelSpec(WEIGHTS, SETTINGS, random_forest=True),
    "class_tree": ModelSpec(
        WEIGHTS, SETTINGS, random_forest=False, class_weights=CLASS_WEIGHTS
    ),
    "class_forest": ModelSpec(
        WEIGHTS, SETTINGS, random_forest=True, class_weights=CLASS_WEIGHTS
    ),
    "two_parts": ModelSpec(WEIGHTS, SETTINGS, random_forest=False, parts=[0, 2]),
    "mean": ModelSpec(WEIGHTS, replace(SETTINGS, max_depth=0), random_forest=False),
    "small_forest": ModelSpec(
        WEIGHTS, replace(SETTINGS, max_depth=2, num_trees=2), True
    ),
}


def make_synthetic_reviews():
    rng = np.random.default_rng(7)
    counts = rng.poisson(np.linspace(1.5, 0.2, WIDTH), (ROWS, WIDTH))
    sentiment = counts[:, 0] + counts[:, 1] - counts[:, 2] - 2 * (counts[:, 5] > 1)
    labels = np.clip(np.round(2 + sentiment + rng.normal(0, 0.7, ROWS)), 1, 5)
    # Edge cases: no terms, duplicates with conflicting labels, a huge count, invalid star labels.
    counts[:20], counts[20:60], counts[60, 3] = 0, counts[20], 2**31 - 1
    labels[55:71] = [0.0, 2.5, 3.7, 6.0] * 4
    return counts, labels


COUNTS, LABELS = make_synthetic_reviews()
FEATURES, PARTS = COUNTS * WEIGHTS, np.arange(ROWS) % 3


@pytest.fixture(scope="module")
def rows(spark):
    vectors = [Vectors.sparse(WIDTH, row.nonzero()[0], row[row > 0]) for row in COUNTS]
    records = zip(range(ROWS), LABELS.tolist(), PARTS.tolist(), vectors)
    return materialize(
        spark.createDataFrame(records, ["row_key", "label", "part", "counts"])
    )


@pytest.fixture(scope="module")
def hashed_keys(rows):
    keys_df = rows.orderBy("row_key").select(xxhash64("row_key"))
    return keys_df.toArrow()[0].to_numpy().view(np.uint64)


@pytest.fixture(scope="module")
def models(rows):
    return fit_together(rows, SPECS)


def collect_predictions(rows, models):
    return with_predictions(rows, models).orderBy("row_key").toPandas()


def assert_same_forest(actual, expected):
    for tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        is_split = expected_tree.slot != LEAF
        np.testing.assert_equal(
            [tree.node_no, tree.slot], [expected_tree.node_no, expected_tree.slot]
        )
        np.testing.assert_equal(
            tree.threshold[is_split], expected_tree.threshold[is_split]
        )
        np.testing.assert_allclose(tree.value, expected_tree.value, atol=1e-9)


def split_gain(targets, weights, left_mask):
    child_impurity = impurity(targets, weights * left_mask) + impurity(
        targets, weights * ~left_mask
    )
    return impurity(targets, weights) - child_impurity


@pytest.mark.parametrize("name", SPECS)
def test_node_values_and_splits_match_brute_force(models, hashed_keys, name):
    spec, targets, row_weights = SPECS[name], LABELS[:, None], np.ones(ROWS)
    if spec.class_weights:
        targets = (targets == STARS).astype(float)
        row_weights = np.array([CLASS_WEIGHTS.get(label, 0.0) for label in LABELS])
    if spec.parts:
        row_weights = row_weights * (PARTS != 1)

    assert len(models[name].trees) == (
        spec.settings.num_trees if spec.random_forest else 1
    )
    for tree in models[name].trees:
        bootstrap_counts = (
            spec.times_drawn(tree.tree_no, hashed_keys, PARTS)
            if spec.random_forest
            else 1
        )
        paths = [decision_path(tree, row) for row in FEATURES]
        for node_idx, node_no in enumerate(tree.node_no.tolist()):
            weights = (
                row_weights * bootstrap_counts * [node_idx in path for path in paths]
            )
            depth = node_no.bit_length() - 1
            assert tree.value[node_idx] == pytest.approx(
                np.average(targets, 0, weights), abs=1e-9
            )
            if depth == spec.settings.max_depth:
                assert tree.slot[node_idx] == LEAF
                continue
            best_gain = max(
                split_gain(targets, weights, COUNTS[:, slot] <= count)
                for slot in spec.candidate_slots(tree.tree_no, node_no)
                for count in np.unique(COUNTS[:, slot])
            )
            actual_gain = split_gain(
                targets,
                weights,
                FEATURES[:, tree.slot[node_idx]] <= tree.threshold[node_idx],
            )
            assert [actual_gain, tree.gain[node_idx]] == pytest.approx(
                [best_gain, best_gain], abs=1e-9, rel=1e-6
            )


def test_forest_prediction_averages_trees(rows, models):
    predictions = collect_predictions(rows, models)
    for name, forest in models.items():
        values = np.mean(
            [[leaf_value(tree, row) for row in FEATURES] for tree in forest.trees], 0
        )
        expected = (
            values.argmax(axis=1) + 1 if SPECS[name].class_weights else values[:, 0]
        )
        np.testing.assert_allclose(predictions[name], expected)


def test_each_node_independently_samples_one_third_or_sqrt_of_features():
    regressor = ModelSpec(np.ones(900), SETTINGS, random_forest=True)
    subsets = [
        set(regressor.candidate_slots(tree_no, node_no))
        for tree_no in (0, 1)
        for node_no in range(1, 16)
    ]

    assert {len(subset) for subset in subsets} == {300}
    for first, second in combinations(subsets, 2):
        assert_sample_fraction(len(first & second), 300, 1 / 3)
    assert (
        len(replace(regressor, class_weights=CLASS_WEIGHTS).candidate_slots(0, 0)) == 30
    )
    assert len(replace(regressor, random_forest=False).candidate_slots(0, 0)) == 900


def test_each_tree_has_independent_bootstrap_sample():
    keys = np.random.default_rng(1).integers(2**64, size=40_000, dtype=np.uint64)
    samples = [
        SPECS["forest"].times_drawn(tree_no, keys, None) for tree_no in range(50)
    ]

    for count in range(5):
        assert_sample_fraction(
            np.sum(samples[0] == count), len(keys), exp(-1) / factorial(count)
        )
    assert np.abs(np.corrcoef(samples) - np.eye(50)).max() < 0.03


def test_models_are_independent_of_partitioning_and_batch_sizes(
    rows, models, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 16)
    monkeypatch.setattr(packing, "BLOCK_ROWS", 16)
    monkeypatch.setattr(growth, "NODES_PER_FRONTIER", 3)
    monkeypatch.setattr(training, "CELLS_PER_PASS", 700)
    for name, forest in fit_together(rows.repartition(3, "label"), SPECS).items():
        assert_same_forest(forest, models[name])


def test_reducer_count_scales_with_shuffle_size_without_changing_model(
    rows, models, monkeypatch
):
    with training_set(rows) as dataset:
        large_dataset = replace(dataset, tasks=50_000)
        assert (
            large_dataset.reducers(100)
            == rows.sparkSession.sparkContext.defaultParallelism
        )
        assert 7000 < large_dataset.reducers(training.CELLS_PER_PASS) < 8000
        monkeypatch.setattr(training, "BYTES_PER_REDUCER", 400 * dataset.tasks)
        assert_same_forest(
            dataset.fit({"alone": SPECS["tree"]})["alone"], models["tree"]
        )


@pytest.mark.parametrize("nodes_per_frontier, cells_per_pass", [(64, 10**6), (4, 700)])
def test_histogram_subtraction_does_not_change_models(
    rows, models, monkeypatch, nodes_per_frontier, cells_per_pass
):
    original_find_splits = training.TrainingSet._find_splits
    models_using_subtraction = set()

    def spy_find_splits(dataset, frontiers, *levels):
        models_using_subtraction.update(
            frontier.model for frontier in frontiers if frontier.parents is not None
        )
        return original_find_splits(dataset, frontiers, *levels)

    monkeypatch.setattr(training.TrainingSet, "_find_splits", spy_find_splits)
    monkeypatch.setattr(training, "KEEP_FROM_VISITS", 0)
    monkeypatch.setattr(training, "KEEP_FROM_ENTRIES_PER_SLOT", 0)
    monkeypatch.setattr(growth, "NODES_PER_FRONTIER", nodes_per_frontier)
    monkeypatch.setattr(training, "CELLS_PER_PASS", cells_per_pass)
    for name, forest in fit_together(rows, SPECS).items():
        assert_same_forest(forest, models[name])
    assert models_using_subtraction == SPECS.keys() - {"mean", "class_forest"}


def test_band_count_scales_with_histogram_density_without_changing_model(
    rows, models, monkeypatch
):
    wide_spec = ModelSpec(np.ones(8192), SETTINGS, random_forest=True)
    roots = growth.ForestBuilder({"wide": wide_spec}).take_frontiers()
    deep_frontiers = [root._replace(node_no=np.arange(128, 256)) for root in roots]
    with training_set(rows) as dataset:
        assert dataset.bands(deep_frontiers, reducers=3) == 1
        assert (
            replace(dataset, entries_per_task=10**7).bands(deep_frontiers, reducers=3)
            == 6
        )
        monkeypatch.setattr(training, "CELLS_PER_BAND", 25)
        monkeypatch.setattr(training, "KEEP_FROM_VISITS", 0)
        monkeypatch.setattr(training, "KEEP_FROM_ENTRIES_PER_SLOT", 0)
        assert_same_forest(
            dataset.fit({"alone": SPECS["forest"]})["alone"], models["forest"]
        )


def test_skewed_blocks_are_repartitioned_across_all_cores(spark, rows, monkeypatch):
    copies = explode(sequence(lit(1), lit(400)))
    skewed_df = rows.coalesce(1).withColumn("copy", copies)
    stump_specs = {
        "stump": replace(SPECS["tree"], settings=replace(SETTINGS, max_depth=1))
    }
    monkeypatch.setattr(training, "UNEVEN_FROM_ENTRIES", 0)
    with training_set(skewed_df) as dataset:
        partition_counts_df = dataset.blocks.groupBy(spark_partition_id()).count()
        assert [row["count"] for row in partition_counts_df.collect()] == [1] * 4
        assert dataset.blocks.storageLevel.useMemory
        actual = dataset.fit(stump_specs)
    assert not dataset.blocks.storageLevel.useMemory
    assert_same_forest(actual["stump"], fit_together(rows, stump_specs)["stump"])


def test_training_recovers_from_cache_eviction(spark, rows, models):
    with training_set(rows) as dataset:
        spark.catalog.clearCache()
        assert_same_forest(
            dataset.fit({"alone": SPECS["tree"]})["alone"], models["tree"]
        )


def test_training_time_is_measured_per_model(rows, monkeypatch):
    clock = Mock(monotonic=lambda: time.monotonic() + delay)
    delay, build_forest = 0, growth.ForestBuilder.forest

    def build_forest_with_delay(builder, model):
        nonlocal delay
        delay += 1000 * (model == "slow")
        return build_forest(builder, model)

    monkeypatch.setattr(training, "time", clock)
    monkeypatch.setattr(growth.ForestBuilder, "forest", build_forest_with_delay)
    fitted = fit(rows, dict.fromkeys(["before", "slow", "after"], SPECS["mean"]))
    assert [model.seconds // 1000 for model in fitted.values()] == [0, 1, 0]


def test_predict_by_part_evaluates_only_matching_model(rows, models):
    invalid_model = replace(models["tree"], weights=None)
    models_by_part = {
        0: {"own": models["tree"]},
        1: {"own": models["forest"]},
        7: {"own": invalid_model},
    }
    actual_df = rows.select("row_key", predict_by_part(models_by_part, ["own"])["own"])
    predictions = collect_predictions(rows, models)
    expected = [
        (predictions.tree[i], predictions.forest[i], None)[part]
        for i, part in enumerate(PARTS)
    ]
    assert_same_rows(actual_df, enumerate(expected))


def test_pruned_forest_matches_training_with_smaller_settings(models):
    assert_same_forest(
        models["forest"].pruned(num_trees=2, max_depth=2), models["small_forest"]
    )


def test_out_of_bag_predictions_exclude_in_bag_trees(rows, models, hashed_keys):
    spec, forest = SPECS["forest"], models["forest"]
    values = [[leaf_value(tree, row)[0] for row in FEATURES] for tree in forest.trees]
    in_bag = [
        spec.times_drawn(tree.tree_no, hashed_keys, PARTS) > 0 for tree in forest.trees
    ]
    expected = np.ma.array(values, mask=in_bag).mean(axis=0).tolist()

    with training_set(rows) as dataset:
        assert_same_rows(
            dataset.out_of_bag(spec, forest), zip(LABELS.tolist(), expected)
        )


def test_feature_importances_are_normalized_gains(models):
    (tree,) = models["tree"].trees
    split_slots = set(tree.slot.tolist()) - {LEAF}
    expected = {
        slot: tree.gain[tree.slot == slot].sum() / tree.gain.sum()
        for slot in split_slots
    }
    assert models["tree"].importances() == pytest.approx(expected)
    assert models["mean"].importances() == {}


def test_constant_labels_produce_no_splits(rows):
    fitted = fit(rows.withColumn("label", lit(3.7)), {"tree": SPECS["tree"]})
    assert fitted["tree"].forest.depth == 0


@pytest.mark.parametrize("learner", LEARNERS)
def test_empty_training_set_produces_no_trees_and_null_predictions(rows, learner):
    spec = replace(
        SPECS["forest"], settings=replace(SETTINGS, learner=learner), parts=[9]
    )
    fitted = fit_together(rows, {"empty": spec})
    assert fitted["empty"].trees == []
    assert collect_predictions(rows, fitted)["empty"].isna().all()


@pytest.mark.parametrize("learner, module", [(SPARSE, growth), (MLLIB, mllib)])
def test_rejects_models_too_large_to_broadcast(rows, monkeypatch, learner, module):
    # NOTE: This string must match the name under which the module imports model.MOST_NODES.
    monkeypatch.setattr(module, "MOST_NODES", 5)
    with pytest.raises(ValueError, match="lower maxDepth"):
        fit(
            rows,
            {
                "forest": replace(
                    SPECS["forest"], settings=replace(SETTINGS, learner=learner)
                )
            },
        )


@pytest.mark.parametrize("name", ["tree", "class_tree"])
def test_sparse_and_mllib_tree_predictions_match(rows, models, name):
    spec = replace(SPECS[name], settings=replace(SETTINGS, learner=MLLIB))
    predictions = collect_predictions(
        rows, {SPARSE: models[name], **fit_together(rows, {MLLIB: spec})}
    )
    np.testing.assert_allclose(predictions[SPARSE], predictions[MLLIB])


def test_converted_forest_matches_mllib_predictions(rows):
    equal_weights = dict.fromkeys(STARS, 1.0)
    spec = ModelSpec(WEIGHTS, replace(SETTINGS, learner=MLLIB), True, equal_weights)
    features_df = with_tfidf(rows, WEIGHTS).withColumn("class_no", col("label") - 1)
    estimator = RandomForestClassifier(
        labelCol="class_no", maxDepth=4, numTrees=3, seed=42
    )
    mllib_scored_df = estimator.fit(
        features_df.where(is_whole_star("label"))
    ).transform(features_df)

    predictions = collect_predictions(
        mllib_scored_df, fit_together(rows, {"taken_over": spec})
    )
    assert list(predictions["taken_over"]) == list(predictions["prediction"] + 1)


def test_forest_save_load_round_trip(spark, models, output):
    save_forest(spark, output, "rf", models["forest"])
    loaded = load_models(spark, output)["rf"]
    assert_same_forest(loaded, models["forest"])
    np.testing.assert_equal(loaded.weights, WEIGHTS)


@pytest.mark.parametrize(
    "damage",
    [
        {"model_nodes": [("rf", 0, 1, 5, 0.5, 3.0), ("rf", 0, 2, None, None, 2.0)]},
        {"model_nodes": [("rf", 0, 2, None, None, 2.0)]},
        {"model_slots": [(0, 1.0)]},
        {"model_slots": [(1, 1.0)]},
    ],
    ids=["no child", "no root", "unknown slot", "gap in slots"],
)
def test_load_rejects_corrupt_model(spark, tables, damage):
    with pytest.raises(ValueError, match="slot"):
        load_models(spark, tables(**damage))
