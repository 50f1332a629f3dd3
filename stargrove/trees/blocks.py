"""Task-local inverted index over a batch of sparse count vectors, keyed by feature slot.

A review has about fifty nonzero slots out of thousands. The index lets trees look up the reviews
that contain a slot without scanning the rest.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Term array lengths fit in 31 bits, so term counts do too.
_COUNT_BITS, _ROW_BITS = 31, 16

BLOCK_ROWS = 2**_ROW_BITS
# Approximate number of nonzero entries processed at a time within a block.
ENTRIES_PER_SECTION = 2**17
# Maximum number of nonzero entries indexed at a time, unless a single vector exceeds it.
ENTRIES_PER_CHUNK = 2**20


class CountBlock(NamedTuple):
    """Inverted index from bins to rows.

    ``rows[starts[i]:starts[i + 1]]`` are the rows in ``bins[i]``; see :func:`encode_bins`.
    """

    size: int
    bins: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "CountBlock":
        """Index at most ``BLOCK_ROWS`` sparse vectors."""
        keys, counts = (
            vectors.field(name).flatten().to_numpy().astype(np.int64)
            for name in ("indices", "values")
        )
        nnz_per_row = vectors.field("indices").value_lengths().to_numpy()
        # Dictionary-encode the few distinct counts so slot, count and row fit in one sort key.
        if (max_count := counts.max(initial=0)) < 2**_ROW_BITS:
            count_values = np.arange(max_count + 1)
        else:
            count_values, counts = np.unique(counts, return_inverse=True)
        # Convert slots to keys in place, since each copy would cost eight bytes per nonzero entry.
        keys *= len(count_values)
        keys += counts
        del counts
        keys <<= _ROW_BITS
        keys |= np.arange(len(vectors), dtype=np.uint16).repeat(nnz_per_row)
        keys.sort()
        rows = keys.astype(np.uint16)
        keys >>= _ROW_BITS
        starts = find_run_starts(keys)
        slots, count_idx = np.divmod(keys[starts], len(count_values))
        bins = encode_bins(slots, count_values[count_idx])
        return cls(len(vectors), bins, np.append(starts, len(keys)), rows)

    @classmethod
    def joined(cls, blocks: Sequence["CountBlock"]) -> "CountBlock":
        """Concatenate blocks in order. They must have at most ``BLOCK_ROWS`` rows in total."""
        bins = np.unique(np.concatenate([block.bins for block in blocks]))
        bin_idx_by_block = [np.searchsorted(bins, block.bins) for block in blocks]
        starts = np.zeros(len(bins) + 1, np.int64)
        for block, bin_idx in zip(blocks, bin_idx_by_block):
            starts[bin_idx + 1] += np.diff(block.starts)
        starts = np.cumsum(starts)
        rows = np.empty(starts[-1], np.uint16)
        write_offsets = starts.copy()
        num_rows = 0
        for block, bin_idx in zip(blocks, bin_idx_by_block):
            first = write_offsets[bin_idx]
            write_offsets[bin_idx] += np.diff(block.starts)
            rows[_concat_ranges(first, write_offsets[bin_idx])] = block.rows + np.int32(
                num_rows
            )
            num_rows += block.size
        return cls(num_rows, bins, starts, rows)

    def sections(self) -> Iterator["CountBlock"]:
        """Split the block at bin boundaries to keep intermediate arrays small."""
        boundaries = find_run_starts(self.starts[:-1] // ENTRIES_PER_SECTION).tolist()
        for first, end in pairwise([0, *boundaries[1:], len(self.bins)]):
            starts = self.starts[first : end + 1]
            rows = self.rows[starts[0] : starts[-1]]
            yield CountBlock(self.size, self.bins[first:end], starts - starts[0], rows)

    def only(self, slots: np.ndarray) -> "CountBlock":
        """Return the index filtered to the given slots."""
        first, end = np.searchsorted(
            self.bins, [encode_bins(slots, 0), encode_bins(slots + 1, 0)]
        )
        bin_mask = np.zeros(len(self.bins), bool)
        sizes = np.diff(self.starts)
        bin_mask[_concat_ranges(first, end)] = True
        starts = np.append(0, np.cumsum(sizes[bin_mask]))
        rows = self.rows[np.repeat(bin_mask, sizes)]
        return CountBlock(self.size, self.bins[bin_mask], starts, rows)

    def bins_of(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Locate the bins of the given slots.

        Return each bin's index into ``slots`` and into ``bins``, and each slot's end offset in
        ``bins``.
        """
        first, end = np.searchsorted(
            self.bins, [encode_bins(slots, 0), encode_bins(slots + 1, 0)]
        )
        return (
            np.repeat(np.arange(len(slots)), end - first),
            _concat_ranges(first, end),
            end,
        )

    def select(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the given slots' bins, the row count per bin, and the rows ordered by bin."""
        first, end = np.searchsorted(
            self.bins, [encode_bins(slots, 0), encode_bins(slots + 1, 0)]
        )
        bin_idx = _concat_ranges(first, end)
        rows = self.rows.take(
            _concat_ranges(self.starts[first], self.starts[end])
        ).astype(np.intp)
        return self.bins[bin_idx], self.starts[bin_idx + 1] - self.starts[bin_idx], rows


class RowIndex(NamedTuple):
    """Row-major (CSR) block index: row ``i`` has bin indices ``bin_no[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    bin_no: np.ndarray

    @classmethod
    def of(cls, block: CountBlock) -> "RowIndex":
        """Index a block by row."""
        bin_dtype, key_dtype = (
            (np.uint16, np.uint32)
            if len(block.bins) < 2**16
            else (np.uint32, np.uint64)
        )
        bin_bits = np.iinfo(bin_dtype).bits
        keys = np.left_shift(block.rows, bin_bits, dtype=key_dtype)
        sizes = np.diff(block.starts)
        for section in _slice_by_size(sizes):
            section_bin_idx = np.arange(
                section.start, section.stop, dtype=bin_dtype
            ).repeat(sizes[section])
            keys[
                block.starts[section.start] : block.starts[section.stop]
            ] |= section_bin_idx
        keys.sort()
        starts = np.searchsorted(
            keys, np.arange(block.size, dtype=key_dtype) << bin_bits
        )
        # Compact each key's low half into the front of the same buffer to avoid a second array.
        bin_idx = keys.view(bin_dtype)[: len(keys)]
        for i in range(0, len(keys), ENTRIES_PER_SECTION):
            bin_idx[i : i + ENTRIES_PER_SECTION] = keys[
                i : i + ENTRIES_PER_SECTION
            ].astype(bin_dtype)
        return cls(np.append(starts, len(keys)), bin_idx)

    def sections(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of the given rows, with their per-row bin counts and bin indices."""
        first = self.starts.take(rows)
        end = self.starts.take(rows + 1)
        sizes = end - first
        for section in _slice_by_size(sizes):
            bin_idx = self.bin_no.take(_concat_ranges(first[section], end[section]))
            yield rows[section], sizes[section], bin_idx.astype(np.intp)


def encode_bins(slots: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Pack (slot, count) pairs into integer bins that sort by slot and then by count."""
    return slots << _COUNT_BITS | counts


def decode_slots(bins: np.ndarray) -> np.ndarray:
    """Extract the slots from bins packed by :func:`encode_bins`."""
    return bins >> _COUNT_BITS


def decode_counts(bins: np.ndarray) -> np.ndarray:
    """Extract the counts from bins packed by :func:`encode_bins`."""
    return bins & 2**_COUNT_BITS - 1


def pieces(
    batch: pa.RecordBatch | pa.StructArray,
) -> Iterator[pa.RecordBatch | pa.StructArray]:
    """Split vectors, or a record batch with a ``counts`` column, using :func:`iter_chunk_slices`."""
    vectors = batch["counts"] if isinstance(batch, pa.RecordBatch) else batch
    return (batch[chunk] for chunk in iter_chunk_slices(vectors))


def iter_chunk_slices(vectors: pa.StructArray) -> Iterator[slice]:
    """Yield slices that fit in a block and limit indexing memory, even for long reviews."""
    for chunk in _slice_by_size(
        vectors.field("indices").value_lengths().to_numpy(), ENTRIES_PER_CHUNK
    ):
        for start in range(chunk.start, chunk.stop, BLOCK_ROWS):
            yield slice(start, min(start + BLOCK_ROWS, chunk.stop))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def _slice_by_size(
    sizes: np.ndarray, max_size: int = ENTRIES_PER_SECTION
) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``max_size``; an oversized item gets its own slice."""
    cumulative_sizes, first = sizes.cumsum(), 0
    while first < len(sizes):
        candidate_end = int(
            cumulative_sizes.searchsorted(
                cumulative_sizes[first] - sizes[first] + max_size, "right"
            )
        )
        end = max(candidate_end, first + 1)
        yield slice(first, end)
        first = end


def _concat_ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    sizes = end - first
    indices = (end - sizes.cumsum()).repeat(sizes)
    indices += np.arange(len(indices))
    return indices
