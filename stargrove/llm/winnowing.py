"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each sliding window of words selects its k-gram with the minimum hash. The selection depends only
on the words in the window, so two texts that share a window also share a fingerprint within it.
"""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from stargrove.llm.batches import build_normalization_table, lengths_to_offsets

# Each entry in ``marks`` holds a fingerprint, its k-gram, its position, and the context words on
# each side (nearest first), as far as a window containing the k-gram can extend.
WINNOWED_TYPE = (
    "struct<n_words: bigint, marks: array<struct<fingerprint: bigint, window_words: int, "
    "gram: array<binary>, position: bigint, before: array<binary>, after: array<binary>>>>"
)
_WORD_LIST_TYPE = pa.list_(pa.binary())
_MARK_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "window_words": pa.int32(),
        "gram": _WORD_LIST_TYPE,
        "position": pa.int64(),
        "before": _WORD_LIST_TYPE,
        "after": _WORD_LIST_TYPE,
    }
)
_WINNOWED_ARROW_TYPE = pa.struct({"n_words": pa.int64(), "marks": pa.list_(_MARK_TYPE)})

# All non-alphanumeric ASCII characters are word delimiters.
_NORMALIZATION_TABLE = build_normalization_table(
    code for code in range(128) if not chr(code).isalnum()
)
# The odd 64-bit constant derived from the golden ratio, a common multiplier for hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def window_minima(gram_hashes: np.ndarray, grams_per_window: int) -> np.ndarray:
    """Return the index of each window's minimum hash by upper 32 bits, leftmost on ties."""
    sort_keys = gram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    minima = sort_keys[: max(len(sort_keys) - grams_per_window + 1, 0)].copy()
    for offset in range(1, grams_per_window):
        np.minimum(minima, sort_keys[offset : offset + len(minima)], out=minima)
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)


def winnow(
    texts: Sequence[bytes],
    window_sizes: Sequence[int],
    gram_size: int,
    fingerprint_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.StructArray:
    """Return each text's word count and fingerprint entries (``marks``) for all window sizes.

    ``fingerprint_filter`` takes an array of fingerprints and returns a mask of those to keep.
    """
    tokenized = list(map(words_of, texts))
    words = list(chain.from_iterable(tokenized))
    counts = list(map(len, tokenized))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    text_ids = np.repeat(np.arange(len(texts)), counts)
    offsets = lengths_to_offsets(counts)

    marks = [[] for _ in texts]
    for window_size in (size for size in window_sizes if 0 < size <= len(words)):
        k = min(gram_size, window_size)
        context = window_size - k
        hashes = _gram_hashes(word_hashes, k)
        is_within_text = (
            text_ids[: len(words) - window_size + 1] == text_ids[window_size - 1 :]
        )
        minima = window_minima(hashes, context + 1)[is_within_text]
        minima = minima[np.diff(minima, prepend=-1) > 0]
        if fingerprint_filter is not None:
            minima = minima[fingerprint_filter(hashes[minima].view(np.int64))]
        columns = (
            hashes[minima].view(np.int64),
            text_ids[minima],
            minima - offsets[text_ids[minima]],
        )
        for fingerprint, text_id, pos in zip(*(column.tolist() for column in columns)):
            tokens, end = tokenized[text_id], pos + k
            before = tokens[max(pos - context, 0) : pos][::-1]
            after = tokens[end : end + context]
            marks[text_id].append(
                (fingerprint, window_size, tokens[pos:end], pos, before, after)
            )
    return pa.array(list(zip(counts, marks)), _WINNOWED_ARROW_TYPE)


def words_of(text: bytes) -> list[bytes]:
    """Tokenize text into runs of ASCII alphanumeric and non-ASCII bytes, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def _gram_hashes(word_hashes: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = np.zeros(len(word_hashes) - gram_size + 1, np.uint64)
    for offset in range(gram_size):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes
