"""Helpers for processing Arrow text batches in bounded-size chunks within a task."""

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2**19


def text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Split a binary array into lists of about ``chunk_bytes`` bytes. Nulls are not supported."""
    chunk, size = [], 0
    for scalar in texts:
        chunk.append(scalar.as_py())
        size += len(chunk[-1]) + 1
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def build_normalization_table(separators: Iterable[int] = ()) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = ord(" ")
    table[ord("A") : ord("Z") + 1] = string.ascii_lowercase.encode()
    return bytes(table)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
