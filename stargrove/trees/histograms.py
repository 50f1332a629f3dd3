"""Per-task histogram aggregation and best-split search for one level of tree training."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np

from stargrove.trees.blocks import (
    CountBlock,
    RowIndex,
    decode_counts,
    find_run_starts,
    decode_slots,
)
from stargrove.trees.model import LEAF, Tree
from stargrove.trees.spec import ModelSpec, SlotSamplingParams

# Smaller gains are floating-point noise in a node whose labels are all equal.
_MIN_GAIN = 1e-12
# A task flushes partial histograms to the shuffle rather than buffer more than this.
MAX_BUFFER_BYTES = 64 * 2**20
# A row index pays off once this many frontiers each need only a few of a block's rows.
_FRONTIERS_PER_ROW_INDEX = 5
# Number of roots whose per-row statistics are fetched in a single memory access.
_ROOT_BATCH_SIZE = 4
# A block's sample has fewer than 2**21 rows. If its labels are multiples of 0.25 with magnitude at
# most 2**7, they sum to less than half the _TALLY offset, so the row count and the label sum can be
# packed exactly into one double.
_TALLY = 2.0**29
_LARGEST_TALLIED = 2.0**7
_TALLIED_STEP = 0.25


class TrainingBlock(NamedTuple):
    """A block of reviews with their hashed row keys, labels and part assignments."""

    counts: CountBlock
    row_keys: np.ndarray
    labels: np.ndarray
    parts: np.ndarray


class Frontier(NamedTuple):
    """Leaves at the deepest level of a partial tree that are candidates for splitting.

    ``larger`` marks the sibling with the greater weight in each pair. With ``every_slot``, all
    slots are aggregated, including those a node did not sample. If the previous level, ``parents``,
    was aggregated that way, the larger siblings' terms are not scanned: see
    :func:`add_siblings_by_subtraction`.
    """

    model: str
    spec: ModelSpec
    tree: Tree
    node_no: np.ndarray
    draws: SlotSamplingParams
    larger: np.ndarray
    every_slot: bool = False
    parents: np.ndarray | None = None

    @property
    def tree_key(self) -> tuple[str, int]:
        """The (model name, tree number) pair that identifies the tree."""
        return self.model, self.tree.tree_no


class Histogram(NamedTuple):
    """Aggregated statistics: one ``totals`` column per frontier node, one ``sums`` column per cell.

    A cell is a (bin, node) pair encoded as ``bin * num_nodes + node_idx``. Only non-empty cells are
    stored. Rows with a zero count for a slot are never scanned for it: their statistics are the
    node's total minus the slot's cells.
    """

    totals: np.ndarray
    cells: np.ndarray
    sums: np.ndarray


class HistogramAccumulator:
    """Buffers a frontier's partial histograms, merging when new ones outgrow the running total."""

    def __init__(self) -> None:
        self._parts: list[Histogram] = []
        self.nbytes = 0

    def add(self, histogram: Histogram) -> None:
        """Add a partial histogram."""
        self._parts.append(histogram)
        self.nbytes += _nbytes(histogram)
        if self.nbytes > 3 * _nbytes(self._parts[0]):
            self._parts = [self.total()]
            self.nbytes = _nbytes(self._parts[0])

    def total(self) -> Histogram:
        """Return the sum of all histograms added so far."""
        return merge(self._parts)


def compute_partial_histograms(
    blocks: Iterable[TrainingBlock],
    frontiers: Sequence[Frontier],
    max_buffer_bytes: int = MAX_BUFFER_BYTES,
) -> Iterator[tuple[int, Histogram]]:
    """Yield (frontier index, partial histogram) pairs.

    A frontier can appear more than once if the buffered histograms exceed ``max_buffer_bytes``.
    """
    accumulators, buffered_bytes = {}, 0
    for block in blocks:
        for frontier_idx, histogram in enumerate(
            _iter_block_histograms(block, frontiers)
        ):
            accumulator = accumulators.setdefault(frontier_idx, HistogramAccumulator())
            buffered_bytes -= accumulator.nbytes
            accumulator.add(histogram)
            if buffered_bytes + accumulator.nbytes > max_buffer_bytes:
                yield frontier_idx, accumulators.pop(frontier_idx).total()
            else:
                buffered_bytes += accumulator.nbytes
    for frontier_idx in list(accumulators):
        yield frontier_idx, accumulators.pop(frontier_idx).total()


def _iter_block_histograms(
    block: TrainingBlock, frontiers: Sequence[Frontier]
) -> Iterator[Histogram]:
    """Yield a block's histogram for each frontier. Shared arrays are freed before the next block."""
    num_with_parents = sum(frontier.parents is not None for frontier in frontiers)
    row_index = (
        RowIndex.of(block.counts)
        if num_with_parents >= _FRONTIERS_PER_ROW_INDEX
        else None
    )
    packed_labels = _tallied(block.labels)
    for are_roots, group in groupby(frontiers, _is_regression_root_with_all_slots):
        if are_roots and packed_labels is not None:
            for roots in batched(group, _ROOT_BATCH_SIZE):
                yield from _compute_root_histograms(block, roots, packed_labels)
        else:
            yield from (
                compute_histogram(block, frontier, row_index, packed_labels)
                for frontier in group
            )


def _is_regression_root_with_all_slots(frontier: Frontier) -> bool:
    return (
        frontier.every_slot
        and frontier.tree.depth == 0
        and frontier.spec.class_weights is None
    )


def _compute_root_histograms(
    block: TrainingBlock, roots: Sequence[Frontier], packed_labels: np.ndarray
) -> Iterator[Histogram]:
    """Compute the root histograms of several trees in one pass over the block's nonzero entries."""
    sample_counts = (
        root.spec.times_drawn(root.tree.tree_no, block.row_keys, block.parts)
        for root in roots
    )
    stats_by_root = [root_counts * packed_labels for root_counts in sample_counts]
    stats_by_row = np.stack(stats_by_root, axis=1)
    bin_sums = [
        np.add.reduceat(stats_by_row.take(section.rows, axis=0), section.starts[:-1])
        for section in block.counts.sections()
    ]
    for root_stats, sums in zip(stats_by_root, np.concatenate(bin_sums).T):
        totals = _unpack_counts_and_sums(np.array([[root_stats.sum()]]))
        nonzero = np.flatnonzero(sums)
        yield Histogram(
            totals,
            block.counts.bins[nonzero],
            _unpack_counts_and_sums(sums[None, nonzero]),
        )


def compute_histogram(
    block: TrainingBlock,
    frontier: Frontier,
    row_index: RowIndex | None,
    packed_labels: np.ndarray | None,
) -> Histogram:
    """Aggregate the block's rows that reach the frontier and are in the tree's sample."""
    spec = frontier.spec
    tree = frontier.tree
    node_no = frontier.node_no
    frontier_positions = np.full(len(tree.node_no), -1)
    frontier_positions[np.searchsorted(tree.node_no, node_no)] = np.arange(len(node_no))
    node_idx = frontier_positions.take(tree.leaves(block.counts, spec.weights))
    sample_counts = spec.times_drawn(tree.tree_no, block.row_keys, block.parts) * (
        node_idx >= 0
    )
    if packed_labels is None or spec.class_weights is not None:
        statistics = spec.statistics(block.labels) * sample_counts
        return _aggregate_histogram(
            block.counts, frontier, row_index, node_idx, sample_counts > 0, statistics
        )
    packed = _aggregate_histogram(
        block.counts,
        frontier,
        row_index,
        node_idx,
        sample_counts > 0,
        (packed_labels * sample_counts)[None],
    )
    return Histogram(
        _unpack_counts_and_sums(packed.totals),
        packed.cells,
        _unpack_counts_and_sums(packed.sums),
    )


def _tallied(labels: np.ndarray) -> np.ndarray | None:
    """Offset labels by ``_TALLY`` so that a single sum also encodes the row count.

    Return None if the packed values would lose precision.
    """
    if (np.abs(labels) <= _LARGEST_TALLIED).all() and not (
        labels % _TALLIED_STEP
    ).any():
        return labels + _TALLY
    return None


def _unpack_counts_and_sums(packed_sums: np.ndarray) -> np.ndarray:
    row_counts = np.rint(packed_sums / _TALLY)
    return np.concatenate([row_counts, packed_sums - row_counts * _TALLY])


def _aggregate_histogram(
    counts: CountBlock,
    frontier: Frontier,
    row_index: RowIndex | None,
    node_idx: np.ndarray,
    row_mask: np.ndarray,
    statistics: np.ndarray,
) -> Histogram:
    num_nodes = len(frontier.node_no)
    totals = _sum_by(np.maximum(node_idx, 0), statistics, num_nodes)
    if frontier.parents is not None:
        row_mask = row_mask & ~frontier.larger.take(node_idx)
        if row_index is not None:
            cells_and_sums = _sum_nodes(
                counts.bins, row_index, num_nodes, node_idx, row_mask, statistics
            )
            return Histogram(totals, *cells_and_sums)
    cells, sums = zip(*_sum_sections(counts, frontier, node_idx, row_mask, statistics))
    return Histogram(totals, np.concatenate(cells), np.hstack(sums))


def _sum_nodes(
    bins: np.ndarray,
    row_index: RowIndex,
    num_nodes: int,
    node_idx: np.ndarray,
    row_mask: np.ndarray,
    statistics: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells and sums of the selected rows, processing each node's rows in sections."""
    rows = np.flatnonzero(row_mask)
    rows = rows.take(
        np.argsort(
            node_idx.take(rows).astype(np.min_scalar_type(num_nodes)), kind="stable"
        )
    )
    cells = [np.empty(0, np.int64)]
    sums = [np.empty((len(statistics), 0))]
    for first, end in pairwise(
        [*find_run_starts(node_idx.take(rows)).tolist(), len(rows)]
    ):
        bin_sums = np.zeros((len(statistics), len(bins)))
        for section, sizes, bin_idx in row_index.sections(rows[first:end]):
            for stat_sums, stat in zip(bin_sums, statistics):
                np.add.at(stat_sums, bin_idx, stat.take(section).repeat(sizes))
        nonzero = np.flatnonzero((bin_sums != 0).any(axis=0))
        cells.append(bins.take(nonzero) * num_nodes + node_idx[rows[first]])
        sums.append(bin_sums.take(nonzero, axis=1))
    cells = np.concatenate(cells)
    order = np.argsort(cells, kind="stable")
    return cells.take(order), np.hstack(sums).take(order, axis=1)


def _sum_sections(
    counts: CountBlock,
    frontier: Frontier,
    node_idx: np.ndarray,
    row_mask: np.ndarray,
    statistics: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cells and sums of the selected rows for each section of a block."""
    spec = frontier.spec
    sampling_params = frontier.draws
    num_nodes = len(frontier.node_no)
    if not frontier.every_slot:
        multipliers = sampling_params.multiplier.take(node_idx) * row_mask
        cutoffs = sampling_params.bar.take(node_idx)
        if spec.random_forest and num_nodes * spec.slots_per_split() < len(
            spec.weights
        ):
            sampled_slots = [
                np.flatnonzero(multiplier * spec.slot_keys >= cutoff)
                for multiplier, cutoff in zip(*sampling_params)
            ]
            counts = counts.only(np.concatenate(sampled_slots))
    for _, bins, starts, rows in counts.sections():
        rows = rows.astype(np.intp)
        if frontier.every_slot and num_nodes == 1:
            sums = np.stack(
                [np.add.reduceat(stat.take(rows), starts[:-1]) for stat in statistics]
            )
            nonzero = sums.any(axis=0)
            yield bins[nonzero], sums[:, nonzero]
            continue
        if frontier.every_slot:
            entry_idx = np.flatnonzero(row_mask.take(rows))
        else:
            slot_keys = np.repeat(spec.slot_keys[decode_slots(bins)], np.diff(starts))
            entry_idx = np.flatnonzero(
                multipliers.take(rows) * slot_keys >= cutoffs.take(rows)
            )
        rows, sizes = rows.take(entry_idx), np.diff(np.searchsorted(entry_idx, starts))
        flat_idx = np.repeat(np.arange(len(bins)) * num_nodes, sizes) + node_idx.take(
            rows
        )
        yield _sum_cells(
            bins, num_nodes, flat_idx, (stat.take(rows) for stat in statistics)
        )


def _sum_cells(
    bins: np.ndarray,
    num_nodes: int,
    flat_idx: np.ndarray,
    statistics: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and their summed statistics.

    ``flat_idx`` is encoded like a cell, but with an index into ``bins`` in place of the bin.
    """
    unique_flat_idx, cell_idx = _factorize(flat_idx, len(bins) * num_nodes)
    bin_idx = unique_flat_idx // num_nodes
    return unique_flat_idx + (bins.take(bin_idx) - bin_idx) * num_nodes, _sum_by(
        cell_idx, statistics, len(unique_flat_idx)
    )


def add_siblings_by_subtraction(
    smaller_hist: Histogram, parent_hist: Histogram, frontier: Frontier
) -> Histogram:
    """Add each larger sibling's cells by subtracting the smaller sibling's from the parent's.

    A split on a term usually separates only a few rows, so this saves most of a level's work.
    """
    num_nodes = len(frontier.node_no)
    larger_idx = np.flatnonzero(frontier.larger)
    larger_child_by_parent = np.full(len(frontier.parents), -1)
    larger_child_by_parent[
        np.searchsorted(frontier.parents, frontier.node_no[larger_idx] // 2)
    ] = larger_idx
    bins, parent_idx = np.divmod(parent_hist.cells, len(larger_child_by_parent))
    child_idx = larger_child_by_parent.take(parent_idx)
    zero_totals = np.zeros_like(smaller_hist.totals)
    inherited_hist = _filter_cells(
        Histogram(zero_totals, bins * num_nodes + child_idx, parent_hist.sums),
        child_idx >= 0,
    )
    # Siblings are adjacent, so their cells differ only in the lowest bit.
    merged = merge(
        [
            smaller_hist,
            inherited_hist,
            Histogram(zero_totals, smaller_hist.cells ^ 1, -smaller_hist.sums),
        ]
    )
    return _filter_cells(merged, frontier.spec.estimate(merged.sums)[0] > 0)


def filter_sampled_cells(histogram: Histogram, frontier: Frontier) -> Histogram:
    """Keep only the cells whose slot was sampled as a split candidate for their node."""
    bins, node_idx = np.divmod(histogram.cells, len(frontier.node_no))
    multipliers, cutoffs = (param.take(node_idx) for param in frontier.draws)
    return _filter_cells(
        histogram,
        multipliers * frontier.spec.slot_keys.take(decode_slots(bins)) >= cutoffs,
    )


def merge(parts: Sequence[Histogram]) -> Histogram:
    """Sum partial histograms of the same frontier."""
    if len(parts) == 1:
        return parts[0]
    totals, cells, sums = zip(*parts)
    cells = np.concatenate(cells)
    # Unlike the sort in ``np.unique``, a stable sort benefits from each part being presorted.
    order = np.argsort(cells, kind="stable")
    is_run_start = np.diff(cells[order], prepend=-1) != 0
    cell_idx = np.empty_like(order)
    cell_idx[order] = np.cumsum(is_run_start) - 1
    unique_cells = cells[order[is_run_start]]
    return Histogram(
        sum(totals), unique_cells, _sum_by(cell_idx, np.hstack(sums), len(unique_cells))
    )


def find_best_splits(histogram: Histogram, spec: ModelSpec) -> dict[str, np.ndarray]:
    """Return each node's ``weight``, ``value`` and best split, including both child values.

    Every observed count is tried as the minimum count of the right child. The gain is the reduction
    in squared error or weighted Gini impurity. Gains are compared in single precision so that
    summation order does not affect ties, which are broken by the lowest slot and count.
    """
    bins, node_idx = np.divmod(histogram.cells, histogram.totals.shape[1])
    order = np.argsort(
        node_idx.astype(np.min_scalar_type(histogram.totals.shape[1])), kind="stable"
    )
    bins, node_idx = bins[order], node_idx[order]
    slots = decode_slots(bins)
    sums = histogram.sums.take(order, axis=1)
    right_sums, max_left_count = _compute_right_child_sums(
        node_idx * len(spec.weights) + slots, bins, sums
    )
    left_weight, left_value = spec.estimate(
        histogram.totals.take(node_idx, axis=1) - right_sums
    )
    right_weight, right_value = spec.estimate(right_sums)
    weight, value = spec.estimate(histogram.totals)
    weight_factor = (
        left_weight * right_weight / np.where(weight > 0, weight, 1.0)[node_idx]
    )
    gain = (weight_factor * np.square(left_value - right_value).sum(axis=0)).astype(
        np.float32
    )

    best_gain = np.zeros(len(weight), np.float32)
    np.maximum.at(best_gain, node_idx, gain)
    best_idx = np.flatnonzero((gain == best_gain[node_idx]) & (gain > _MIN_GAIN))
    best_idx = best_idx[find_run_starts(node_idx[best_idx])]
    threshold = (max_left_count[best_idx] + 0.5) * spec.weights[slots[best_idx]]

    def scatter_to_nodes(split_values: np.ndarray, fill_value: float) -> np.ndarray:
        node_values = np.full(
            (len(weight), *split_values.shape[1:]), fill_value, split_values.dtype
        )
        node_values[node_idx[best_idx]] = split_values
        return node_values

    return {
        "weight": weight,
        "value": value.T,
        "gain": best_gain,
        "slot": scatter_to_nodes(slots[best_idx], LEAF),
        "threshold": scatter_to_nodes(threshold, np.nan),
        "left": scatter_to_nodes(left_value[:, best_idx].T, np.nan),
        "right": scatter_to_nodes(right_value[:, best_idx].T, np.nan),
        "right_is_larger": scatter_to_nodes(
            (right_weight > left_weight)[best_idx], False
        ),
    }


def _compute_right_child_sums(
    node_slots: np.ndarray, bins: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's inclusive suffix sums and next lower count within its node and slot."""
    starts = find_run_starts(node_slots)
    sizes = np.diff(starts, append=len(bins))
    prefix_sums = np.cumsum(sums, axis=1)
    higher_count_sums = (
        np.repeat(prefix_sums[:, starts + sizes - 1], sizes, axis=1) - prefix_sums
    )
    next_lower_count = np.roll(decode_counts(bins), 1)
    next_lower_count[starts] = 0
    return sums + higher_count_sums, next_lower_count


def _filter_cells(histogram: Histogram, mask: np.ndarray) -> Histogram:
    return Histogram(
        histogram.totals, histogram.cells[mask], histogram.sums.compress(mask, axis=1)
    )


def _nbytes(histogram: Histogram) -> int:
    return sum(array.nbytes for array in histogram)


def _factorize(values: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(values, return_inverse=True)`` without sorting."""
    is_present = np.zeros(upper_bound, bool)
    is_present[values] = True
    unique_values = np.flatnonzero(is_present)
    codes = np.empty(upper_bound, np.int32)
    codes[unique_values] = np.arange(len(unique_values))
    return unique_values, codes.take(values).astype(np.intp)


def _sum_by(
    group_idx: np.ndarray, statistics: Iterable[np.ndarray], num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_idx, stat, num_groups) for stat in statistics], dtype=float
    )
