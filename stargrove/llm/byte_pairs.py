"""Byte-level BPE: load vocabulary rank files and encode individual words."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limit the file size because the vocabulary is broadcast.
MAX_RANK_FILE_BYTES = 64 * 2**20


def read_ranks(path: str) -> dict[bytes, int]:
    """Load token ranks from a local ``.tiktoken`` file (one Base64 token and rank per line)."""
    file = Path(path)
    if file.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"a rank file holds at most {MAX_RANK_FILE_BYTES:,} bytes")
    fields = file.read_bytes().split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks some single bytes, so it cannot encode every text"
        )
    return ranks


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token as token ids by merging adjacent pairs, lowest rank first.

    Ties go to the leftmost pair. A heap of candidate merges keeps this fast even for long words.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Linked list indexed by token start: its end (0 once merged) and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
