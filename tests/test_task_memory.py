"""What one task of the sparse learner holds at a time."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from stargrove.settings import Settings
from stargrove.trees import histograms
from stargrove.trees.blocks import CountBlock, pieces
from stargrove.trees.growth import ForestBuilder
from stargrove.trees.model import Node, Tree
from stargrove.trees.packing import pack_blocks, unpack_blocks, replace_block_labels
from stargrove.trees.spec import ModelSpec

WIDTH, FILLED, MIB = 2000, 50, 2**20


def make_synthetic_batch(num_rows, seed):
    rng = np.random.default_rng(seed)
    step = WIDTH // FILLED
    offsets = np.arange(num_rows + 1, dtype=np.int32) * FILLED
    slots = (
        np.arange(0, WIDTH, step) + rng.integers(step, size=(num_rows, FILLED))
    ).ravel()
    counts = rng.integers(1, 4, len(slots)).astype(float)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (slots.astype(np.int32), counts)
    ]
    return pa.record_batch(
        {
            "counts": pa.StructArray.from_arrays(list_arrays, ["indices", "values"]),
            "row_keys": rng.integers(2**63, size=num_rows),
            "labels": rng.integers(1, 6, num_rows).astype(float),
            "parts": np.zeros(num_rows, np.int32),
        }
    )


def make_root_frontiers(num_trees):
    spec = ModelSpec(
        np.ones(WIDTH), Settings(num_trees=num_trees), random_forest=num_trees > 1
    )
    return ForestBuilder({"model": spec}).take_frontiers()


def make_second_level_frontiers(num_trees):
    """Build second-level frontiers for trees whose roots send a row right if slot 0 is nonzero."""
    builder = ForestBuilder(
        {"model": ModelSpec(np.ones(WIDTH), Settings(num_trees=num_trees), True)}
    )
    split_fields = {
        "value": [3.0],
        "left": [2.0],
        "right": [4.0],
        "right_is_larger": True,
    }
    split = SimpleNamespace(
        node_no=1, weight=1.0, slot=0, threshold=0.5, gain=1.0, **split_fields
    )
    for root in builder.take_frontiers():
        builder.apply(root, split)
    return [
        frontier._replace(every_slot=True, parents=np.array([1]))
        for frontier in builder.take_frontiers()
    ]


def collect_with_peak_memory(items):
    tracemalloc.start()
    try:
        return list(items), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_full_block_indexing_and_aggregation_use_bounded_memory():
    batches = [make_synthetic_batch(5000, seed) for seed in range(13)]
    (block,), indexing_peak = collect_with_peak_memory(
        unpack_blocks(pack_blocks(iter(batches)))
    )
    assert indexing_peak < 48 * MIB
    np.testing.assert_equal(
        block.counts, CountBlock.of(pa.concat_batches(batches)["counts"])
    )

    ((_, histogram),), aggregation_peak = collect_with_peak_memory(
        histograms.compute_partial_histograms([block], make_root_frontiers(1))
    )
    assert aggregation_peak < 16 * MIB
    assert histogram.sums.sum(axis=1).tolist() == [
        65_000 * FILLED,
        block.labels.sum() * FILLED,
    ]


def test_partial_histograms_are_flushed_at_memory_limit():
    blocks = list(unpack_blocks(pack_blocks([make_synthetic_batch(500, 0)]))) * 6
    frontiers = make_root_frontiers(100)
    frontier_ids = (
        frontier_id
        for frontier_id, _ in histograms.compute_partial_histograms(
            blocks, frontiers, MIB
        )
    )
    assert collect_with_peak_memory(frontier_ids)[1] < 3 * MIB

    partials = list(histograms.compute_partial_histograms(blocks, frontiers, MIB))
    for frontier_id, expected in histograms.compute_partial_histograms(
        blocks, frontiers
    ):
        np.testing.assert_equal(
            histograms.merge([h for i, h in partials if i == frontier_id]), expected
        )


def test_forest_classifier_scans_only_candidate_slots(monkeypatch):
    (block,) = unpack_blocks(pack_blocks([make_synthetic_batch(2000, 0)]))
    spec = ModelSpec(
        np.ones(WIDTH), Settings(num_trees=1), True, dict.fromkeys(range(1, 6), 1.0)
    )
    original_sections = CountBlock.sections
    scan_sizes = []

    def spy_sections(counts):
        scan_sizes.append(len(counts.rows))
        return original_sections(counts)

    monkeypatch.setattr(CountBlock, "sections", spy_sections)
    list(
        histograms.compute_partial_histograms(
            [block], ForestBuilder({"model": spec}).take_frontiers()
        )
    )
    assert scan_sizes == [len(block.counts.select(spec.candidate_slots(0, 1))[2])]


def test_large_child_node_aggregation_uses_bounded_memory():
    (block,) = unpack_blocks(
        pack_blocks(make_synthetic_batch(5000, seed) for seed in range(13))
    )
    frontiers = make_second_level_frontiers(5)
    partials, peak = collect_with_peak_memory(
        histograms.compute_partial_histograms([block], frontiers)
    )
    assert peak < 32 * MIB
    for frontier_id, actual in partials:
        ((_, expected),) = histograms.compute_partial_histograms(
            [block], [frontiers[frontier_id]]
        )
        np.testing.assert_equal(actual, expected)


def test_index_memory_does_not_grow_with_block_count():
    (block,) = unpack_blocks(
        pack_blocks(make_synthetic_batch(5000, seed) for seed in range(13))
    )
    frontiers = [
        frontier._replace(larger=~frontier.larger)
        for frontier in make_second_level_frontiers(5)
    ]
    one_block_peak, three_block_peak = (
        collect_with_peak_memory(
            histograms.compute_partial_histograms([block] * n, frontiers)
        )[1]
        for n in (1, 3)
    )
    assert three_block_peak < one_block_peak + 3 * MIB


def test_block_serialization_is_zero_copy():
    (block,) = unpack_blocks(pack_blocks([make_synthetic_batch(100, 0)]))
    (relabeled,) = unpack_blocks([replace_block_labels(block, block.labels[::-1])])
    assert np.shares_memory(relabeled.counts.rows, block.counts.rows)
    np.testing.assert_equal(relabeled, block._replace(labels=block.labels[::-1]))


@pytest.mark.parametrize(
    "labels", [[1, 2.5, 0], [128], [-128, 0.25], [3.7, 1], [2**40, 1]]
)
def test_combined_row_count_and_label_sum_is_exact(labels, monkeypatch):
    (block,) = unpack_blocks(pack_blocks([make_synthetic_batch(3000, 0)]))
    blocks = [block._replace(labels=np.resize(np.array(labels, float), 3000))]
    all_slot_roots = [root._replace(every_slot=True) for root in make_root_frontiers(6)]
    frontiers = [
        *make_root_frontiers(2),
        *all_slot_roots,
        *make_second_level_frontiers(5),
    ]
    actual = list(histograms.compute_partial_histograms(blocks, frontiers))
    monkeypatch.setattr(histograms, "_tallied", lambda labels: None)
    np.testing.assert_equal(
        actual, list(histograms.compute_partial_histograms(blocks, frontiers))
    )


def test_root_frontiers_share_block_scans(monkeypatch):
    (block,) = unpack_blocks(pack_blocks([make_synthetic_batch(2000, 0)]))
    original_sections, scans = CountBlock.sections, []
    monkeypatch.setattr(
        CountBlock,
        "sections",
        lambda counts: scans.append(counts) or original_sections(counts),
    )
    frontiers = [root._replace(every_slot=True) for root in make_root_frontiers(20)]
    assert len(list(histograms.compute_partial_histograms([block], frontiers))) == 20
    assert len(scans) == 5


def test_batch_with_many_nonzeros_is_chunked_for_scoring():
    batch = make_synthetic_batch(50_000, 0)
    chunks = list(pieces(batch))
    assert max(len(chunk) for chunk in chunks) * FILLED <= 2**20
    assert pa.concat_batches(chunks) == batch
    assert list(pieces(batch["counts"])) == [chunk["counts"] for chunk in chunks]


def test_batch_indexing_has_low_memory_overhead():
    vectors = make_synthetic_batch(10_000, 0)["counts"]
    assert (
        collect_with_peak_memory(map(CountBlock.of, [vectors]))[1]
        < 1.5 * vectors.nbytes
    )


@pytest.mark.parametrize("seed", range(5))
def test_leaf_assignment_avoids_level_by_level_traversal(seed, monkeypatch):
    rng = np.random.default_rng(seed)
    thresholds = [-2.0, -0.5, 0.0, 0.5, 1.0, 2.0, 9.0, np.nan]
    splits = [
        Node(node_no, [0.0], rng.integers(9), rng.choice(thresholds))
        for node_no in range(1, 200)
    ]
    tree = Tree.of(0, [*splits, *(Node(node_no, [0.0]) for node_no in range(200, 400))])
    block = CountBlock.of(make_synthetic_batch(3000, seed)["counts"])
    weights = np.arange(-2, 7) / 2
    *_, last_move = tree.moves(block, weights)
    monkeypatch.delattr(Tree, "moves")
    np.testing.assert_equal(tree.leaves(block, weights), last_move.after)
