"""Exact cosine similarity search between two blocks of vectors within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stargrove.llm.batches import lengths_to_offsets

_VALUES_PER_BATCH = 2**20
# Rounding error in a matrix product varies by position but stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """A block of double-precision vectors with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        """Build zero-padded vectors from ``vec_id`` and a finite, non-zero ``embedding``."""
        embeddings = pa.chunked_array(table["embedding"]).combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        values = np.zeros((len(embeddings), dimensions))
        values[np.arange(dimensions) < lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        # Scale by a power of two to avoid overflow when squaring. Cosine similarity is unaffected.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            table["vec_id"].to_numpy(), values, np.sqrt(np.square(values).sum(axis=1))
        )

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors at the given indices."""
        return Vectors(*(field[indices] for field in self))

    def units(self) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        return self.values / self.norms[:, None]


class Matches(NamedTuple):
    """Pairs of query and candidate ids with their cosine similarity."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def best_of(cls, batches: Iterable["Matches"], k: int) -> "Matches":
        """Return the top ``k`` matches per query across all batches; ties go to the smaller id."""
        empty = cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        matches = cls(*map(np.concatenate, zip(empty, *batches)))
        sort_indices = np.lexsort([matches.vec_id, -matches.score, matches.query_id])
        top_indices = sort_indices[_rank_within_key(matches.query_id[sort_indices]) < k]
        return cls(*(column[top_indices] for column in matches))

    def to_arrow(self) -> pa.Table:
        """Return the matches as an Arrow table."""
        return pa.table(self._asdict())


def find_top_k(queries: Vectors, candidates: Vectors, k: int) -> Iterator[Matches]:
    """Yield each query's ``k`` nearest neighbours in batches, excluding the query's own id."""
    candidates = _limit_duplicate_vectors(candidates, k + 1)
    unit_vectors = candidates.units().T
    batch_size = max(_VALUES_PER_BATCH // len(candidates.ids), 1)
    for start in range(0, len(queries.ids), batch_size):
        batch = queries.take(slice(start, start + batch_size))
        ids_differ = batch.ids[:, None] != candidates.ids
        approx_scores = np.where(ids_differ, batch.units() @ unit_vectors, -np.inf)
        kth_index = max(len(candidates.ids) - k, 0)
        threshold = (
            np.partition(approx_scores, kth_index, axis=1)[:, [kth_index]]
            - _ROUNDING_TOLERANCE
        )
        pair_indices = np.nonzero(ids_differ & (approx_scores >= threshold))
        yield Matches.best_of(_score_pairs(batch, candidates, *pair_indices), k)


def _score_pairs(
    queries: Vectors,
    candidates: Vectors,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
) -> Iterator[Matches]:
    """Compute each pair's cosine similarity; identical vectors score the same at any position."""
    batch_size = max(_VALUES_PER_BATCH // candidates.values.shape[1], 1)
    for i in range(0, len(candidate_indices), batch_size):
        left = queries.take(query_indices[i : i + batch_size])
        right = candidates.take(candidate_indices[i : i + batch_size])
        dot_products = (left.values * right.values).sum(axis=1)
        yield Matches(left.ids, right.ids, dot_products / (left.norms * right.norms))


def _limit_duplicate_vectors(vectors: Vectors, max_copies: int) -> Vectors:
    """Keep the ``max_copies`` smallest distinct ids per vector, as the rest lose any tie-break."""
    vector_bytes = vectors.values.view(f"V{vectors.values[0].nbytes}").ravel()
    _, group_ids = np.unique(vector_bytes, return_inverse=True)
    pairs, first_indices = np.unique(
        np.column_stack([group_ids, vectors.ids]), axis=0, return_index=True
    )
    return vectors.take(first_indices[_rank_within_key(pairs[:, 0]) < max_copies])


def _rank_within_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based row number within its key."""
    group_sizes = np.unique(sorted_keys, return_counts=True)[1]
    return np.arange(len(sorted_keys)) - np.repeat(
        lengths_to_offsets(group_sizes)[:-1], group_sizes
    )
