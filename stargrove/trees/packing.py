"""Serialize blocks and histograms to and from DataFrame rows.

Arrays are stored as binary values, which Spark copies without conversion.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from stargrove.trees.blocks import (
    BLOCK_ROWS,
    CountBlock,
    decode_counts,
    pieces,
    find_run_starts,
    decode_slots,
    encode_bins,
)
from stargrove.trees.histograms import Frontier, Histogram, TrainingBlock

_BLOCK_TYPES = {
    "bins": np.int64,
    "starts": np.int64,
    "rows": np.uint16,
    "row_keys": np.uint64,
    "labels": np.float64,
    "parts": np.int32,
}
HISTOGRAM_PARTS = ("totals", "slot_steps", "counts", "sizes", "nodes", "sums")
_NARROW_TYPES = (np.uint8, np.uint16, np.float32, np.float64)
_BLOCK_ENTRIES = 2**22
_PER_ROW_FIELDS = ("row_keys", "labels", "parts")

BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_TYPES)
HISTOGRAM_SCHEMA = ", ".join(
    ["frontier bigint", "band bigint", *(f"{name} binary" for name in HISTOGRAM_PARTS)]
)
# Size of one entry in a block's ``rows``, which has one per nonzero slot of each review.
BYTES_PER_ENTRY = np.dtype(_BLOCK_TYPES["rows"]).itemsize


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack reviews with ``counts``, ``row_keys``, ``labels`` and ``parts`` into one row per block."""
    buffer, num_rows, num_entries = [], 0, 0
    for chunk in (chunk for batch in batches for chunk in pieces(batch)):
        if num_rows + len(chunk) > BLOCK_ROWS or num_entries > _BLOCK_ENTRIES:
            yield _block_to_record_batch(buffer)
            buffer, num_rows, num_entries = [], 0, 0
        # Index each chunk immediately, since the index takes a sixth of the vectors' memory.
        counts = CountBlock.of(chunk["counts"])
        buffer.append(
            TrainingBlock(
                counts, *(chunk[name].to_numpy().copy() for name in _PER_ROW_FIELDS)
            )
        )
        num_rows = num_rows + counts.size
        num_entries = num_entries + len(counts.rows)
    if buffer:
        yield _block_to_record_batch(buffer)


def replace_block_labels(block: TrainingBlock, labels: np.ndarray) -> pa.RecordBatch:
    """Serialize a block with new labels, leaving its index unchanged."""
    _, bins, starts, rows = block.counts
    row_fields = dict(zip(_PER_ROW_FIELDS, (block.row_keys, labels, block.parts)))
    return _single_row_batch(bins=bins, starts=starts, rows=rows, **row_fields)


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TrainingBlock]:
    """Deserialize blocks from the rows produced by :func:`pack_blocks`."""
    for bins, starts, rows, row_keys, labels, parts in _iter_row_arrays(
        batches, _BLOCK_TYPES
    ):
        yield TrainingBlock(
            CountBlock(len(labels), bins, starts, rows), row_keys, labels, parts
        )


def pack_histogram_bands(
    frontier_no: int, frontier: Frontier, histogram: Histogram, num_bands: int
) -> Iterator[pa.RecordBatch]:
    """Pack a histogram as one row per slot band, so even a single root can be reduced in parallel."""
    for band in range(num_bands):
        band_histogram = slice_histogram_band(
            histogram, len(frontier.spec.weights), band, num_bands
        )
        yield _single_row_batch(
            frontier=frontier_no, band=band, **pack_histogram(band_histogram)
        )


def slice_histogram_band(
    histogram: Histogram, width: int, band: int, num_bands: int
) -> Histogram:
    """Return the cells in one of ``num_bands`` equal slot ranges, keeping the full totals."""
    slot_bounds = np.array([band, band + 1]) * width // num_bands
    start, end = np.searchsorted(
        histogram.cells, encode_bins(slot_bounds, 0) * histogram.totals.shape[1]
    )
    return Histogram(
        histogram.totals, histogram.cells[start:end], histogram.sums[:, start:end]
    )


def pack_histogram(histogram: Histogram) -> dict[str, bytes]:
    """Serialize a histogram to binary columns, run-length encoding each bin with its node count."""
    bins, nodes = np.divmod(histogram.cells, histogram.totals.shape[1])
    run_starts = find_run_starts(bins)
    bins, run_lengths = bins[run_starts], np.diff(run_starts, append=len(bins))
    slot_deltas = np.diff(decode_slots(bins), prepend=0)
    arrays = (
        histogram.totals,
        slot_deltas,
        decode_counts(bins),
        run_lengths,
        nodes,
        histogram.sums,
    )
    return dict(zip(HISTOGRAM_PARTS, map(_pack_downcast, arrays)))


def unpack_histogram_bands(
    batches: Iterable[pa.RecordBatch], num_nodes: int
) -> Iterator[Histogram]:
    """Deserialize rows from :func:`pack_histogram_bands` into histograms of ``num_nodes`` nodes."""
    for totals, *cell_fields, sums in _iter_row_arrays(
        batches, dict.fromkeys(HISTOGRAM_PARTS, np.uint8)
    ):
        slot_deltas, counts, run_lengths, nodes = (
            _unpack_upcast(field, np.int64) for field in cell_fields
        )
        cells = (
            np.repeat(
                encode_bins(np.cumsum(slot_deltas), counts) * num_nodes, run_lengths
            )
            + nodes
        )
        totals = _unpack_upcast(totals, np.float64).reshape(-1, num_nodes)
        yield Histogram(
            totals,
            cells,
            _unpack_upcast(sums, np.float64).reshape(len(totals), len(cells)),
        )


def _pack_downcast(values: np.ndarray) -> bytes:
    """Serialize values in the narrowest lossless dtype, followed by its one-character type code."""
    with np.errstate(invalid="ignore", over="ignore"):
        casts = (values.astype(dtype) for dtype in _NARROW_TYPES)
        downcast = next(
            (cast for cast in casts if np.array_equal(cast, values)), values
        )
    return downcast.tobytes() + downcast.dtype.char.encode()


def _unpack_upcast(packed: np.ndarray, dtype: type) -> np.ndarray:
    return packed[:-1].view(chr(packed[-1])).astype(dtype)


def _block_to_record_batch(blocks: Sequence[TrainingBlock]) -> pa.RecordBatch:
    counts, *row_fields = zip(*blocks)
    _, bins, starts, rows = CountBlock.joined(counts)
    row_fields = dict(zip(_PER_ROW_FIELDS, map(np.concatenate, row_fields)))
    return _single_row_batch(bins=bins, starts=starts, rows=rows, **row_fields)


def _single_row_batch(**values: np.ndarray | bytes | int) -> pa.RecordBatch:
    """Build a one-row batch, storing arrays as binary so Spark copies them without conversion."""
    return pa.RecordBatch.from_arrays(
        list(map(_single_value_array, values.values())), list(values)
    )


def _single_value_array(value: np.ndarray | bytes | int) -> pa.Array:
    """Build a one-element Arrow array. Binary values share memory with the input."""
    if isinstance(value, int):
        return pa.array([value], pa.int64())
    data = pa.py_buffer(
        value if isinstance(value, bytes) else np.ascontiguousarray(value)
    )
    offsets = pa.py_buffer(np.array([0, data.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])


def _iter_row_arrays(
    batches: Iterator[pa.RecordBatch], dtypes: Mapping[str, type]
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield [
                np.frombuffer(_binary_value_view(batch[name], row), t)
                for name, t in dtypes.items()
            ]


def _binary_value_view(column: pa.Array, row: int) -> memoryview:
    """Return a zero-copy view of one binary value; ``column[row]`` would copy it."""
    _, offsets, data = column.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    start, end = np.frombuffer(offsets, offset_type, column.offset + row + 2)[-2:]
    return memoryview(data or b"")[start:end]
