"""A hierarchical spherical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10
_MAX_DEPTH = 32


@dataclass(frozen=True)
class _InternalNode:
    """A node with unit-length ``centres`` and one child (subtree or leaf ID) per centre."""

    centres: np.ndarray
    children: tuple[_InternalNode | int, ...]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with leaves numbered left to right, so nearby IDs are close in space."""

    root: _InternalNode | int
    leaves: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> KMeansTree:
        """Split unit vectors ``branching`` ways until each leaf has at most ``leaf_size``."""
        rng = np.random.default_rng(seed)
        leaf_ids = itertools.count()

        def build_subtree(points: np.ndarray, depth: int) -> _InternalNode | int:
            if len(points) <= leaf_size or depth == _MAX_DEPTH:
                return next(leaf_ids)
            centres = _spherical_kmeans(points, branching, rng)
            if len(centres) == 1:
                return next(leaf_ids)
            labels = (points @ centres.T).argmax(axis=1)
            clusters = (points[labels == child] for child in range(len(centres)))
            return _InternalNode(
                centres,
                tuple(build_subtree(cluster, depth + 1) for cluster in clusters),
            )

        return cls(build_subtree(sample, 0), next(leaf_ids))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, following the nearest centre at every level."""
        leaf_ids = np.empty(len(vectors), dtype=np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            else:
                labels = (vectors[indices] @ node.centres.T).argmax(axis=1)
                stack += [
                    (node.children[c], indices[labels == c]) for c in np.unique(labels)
                ]
        return leaf_ids

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order.

        Each descent pushes its unexplored branches onto a priority queue, and the next descent
        starts from the branch whose centre is nearest to the query.
        """
        tiebreaker = itertools.count()
        queue = [(0.0, next(tiebreaker), self.root)]
        while queue:
            node = heapq.heappop(queue)[2]
            while not isinstance(node, int):
                distances = (-(node.centres @ query)).tolist()
                nearest, *unexplored = sorted(zip(distances, tiebreaker, node.children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
                node = nearest[2]
            yield node


def _spherical_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``k`` unit-length cluster centres, dropping empty clusters."""
    centres = rng.choice(points, min(k, len(points)), replace=False)
    for _ in range(_ITERATIONS):
        labels = (points @ centres.T).argmax(axis=1)
        sums = (labels == np.unique(labels)[:, None]) @ points
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres
