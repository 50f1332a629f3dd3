"""Hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """The centroid and child ids of every node. Node 0 is the root; a leaf has no children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        branching: int,
        leaf_rows: int,
        seed: int,
        max_nodes: float = math.inf,
    ) -> "KMeansTree":
        """Recursively cluster the sample until each node is small enough or its rows are identical.

        The tree is built breadth-first, with at most ``max_nodes`` nodes below the root.
        """
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        child_counts = []
        queue = deque([sample])
        while queue:
            vectors = queue.popleft()
            remaining_nodes = max_nodes + 1 - len(centroids)
            k = min(branching, math.ceil(len(vectors) / leaf_rows), remaining_nodes)
            clusters = _k_means(vectors, int(k), rng)
            child_counts.append(len(clusters))
            centroids.extend(centroid for centroid, _ in clusters)
            queue.extend(members for _, members in clusters)
        return cls.from_levels(np.array(centroids), child_counts)

    @classmethod
    def from_levels(
        cls, centroids: np.ndarray, child_counts: Sequence[int]
    ) -> "KMeansTree":
        """Build a tree from node centroids and child counts listed in breadth-first order."""
        offsets = list(accumulate(child_counts, initial=1))
        return cls(centroids, list(map(range, offsets, offsets[1:])))

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a new tree in which each given leaf becomes the root of its subtree."""
        centroids = [self.centres]
        children = list(self.children)
        for leaf in sorted(subtrees):
            subtree, offset = subtrees[leaf], len(children) - 1
            reindexed = [
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            ]
            children[leaf] = reindexed[0]
            children.extend(reindexed[1:])
            centroids.append(subtree.centres[1:])
        return KMeansTree(np.vstack(centroids), children)

    @property
    def leaf_count(self) -> int:
        """The number of leaf nodes."""
        return sum(not child_ids for child_ids in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if child_ids := self.children[node]:
                nearest = (
                    vectors[indices] @ self.centres[child_ids.start : child_ids.stop].T
                ).argmax(axis=1)
                stack.extend(
                    (child_ids[child], indices[nearest == child])
                    for child in set(nearest)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed
        by distance. The next descent starts from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                distances = (
                    -self.centres[child_ids.start : child_ids.stop] @ query
                ).tolist()
                (_, node), *siblings = sorted(zip(distances, child_ids))
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run spherical k-means and return the unit centroid and members of up to k clusters.

    Return an empty list if the vectors cannot be split.
    """
    if k < 2:
        return []
    centroids = vectors[[rng.integers(len(vectors))]]
    # Distance-weighted seeding, as in k-means++, picks a heavily duplicated vector at most once.
    while (
        len(centroids) < k
        and (distances := 1 - (vectors @ centroids.T).max(axis=1)).max() > 1e-9
    ):
        probabilities = distances.clip(0) / distances.clip(0).sum()
        centroids = np.vstack(
            [centroids, vectors[rng.choice(len(vectors), p=probabilities)]]
        )
    for _ in range(_LLOYD_STEPS):
        sums = (
            np.eye(len(centroids))[(vectors @ centroids.T).argmax(axis=1)].T @ vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    labels = (vectors @ centroids.T).argmax(axis=1)
    clusters = [
        (centroids[label], vectors[labels == label]) for label in np.unique(labels)
    ]
    return clusters if len(clusters) > 1 else []
