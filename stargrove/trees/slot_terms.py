"""Naming hashed slots by a row's own terms, inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of MurmurHash3 (x86, 32 bits), and the seed that MLlib's HashingTF gives it.
_SCRAMBLE = (0xCC9E2D51, 0x1B873593)
_STEP = 0xE6546B64
_FINISH = (0x85EBCA6B, 0xC2B2AE35)
_HASH_SEED = 42


def hash_terms_to_slots(terms: pa.StringArray, width: int) -> np.ndarray:
    """The slots that ``HashingTF`` gives the terms. No SQL function computes them."""
    sizes = pc.binary_length(terms).to_numpy()
    # Zeros after each term let its last, partial block be read like the others.
    padded = bytes(4).join([*terms.cast(pa.binary()).to_pylist(), bytes(4)])
    blocks = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    starts = np.cumsum(sizes + 4) - sizes - 4
    whole_bytes = sizes // 4 * 4

    def scrambled(at: np.ndarray) -> np.ndarray:
        return _rotate_left(blocks[at] * _SCRAMBLE[0], 15) * _SCRAMBLE[1]

    state = np.full(len(terms), _HASH_SEED, np.uint32)
    unfinished = np.arange(len(terms))
    for done in range(0, whole_bytes.max(initial=0), 4):
        unfinished = unfinished[whole_bytes[unfinished] > done]
        mixed = state[unfinished] ^ scrambled(starts[unfinished] + done)
        state[unfinished] = _rotate_left(mixed, 13) * 5 + _STEP
    state ^= scrambled(starts + whole_bytes) ^ sizes.astype(np.uint32)
    for shift, factor in zip((16, 13), _FINISH):
        state = (state ^ state >> shift) * factor
    return (state ^ state >> 16).view(np.int32) % width


def most_frequent_terms(
    terms: pa.ListArray, rows: np.ndarray, slots: np.ndarray, width: int
) -> pa.StringArray:
    """For each row with one of its filled slots, its commonest term there; ties by code point."""
    occurrences = pc.dictionary_encode(terms.flatten())
    row_of = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    cell = (
        row_of * width
        + hash_terms_to_slots(occurrences.dictionary, width)[occurrences.indices]
    )
    wanted = rows * width + slots
    counted = (
        pa.table({"cell": cell, "term": terms.flatten()})
        .filter(np.isin(cell, wanted))
        .group_by(["cell", "term"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by(
            [("cell", "ascending"), ("count_all", "descending"), ("term", "ascending")]
        )
    )
    first_of_cell = np.searchsorted(counted["cell"].to_numpy(), wanted)
    return counted["term"].combine_chunks().take(first_of_cell)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 32 - bits
