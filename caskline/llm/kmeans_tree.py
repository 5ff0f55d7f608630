"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014) for maximum inner product search."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

from caskline.llm.vectors import fit_centres, nearest_centres


class KMeansTree:
    """Recursively partitions a sample with k-means until each leaf has at most ``leaf_size`` points or cannot be split.

    Leaf IDs are assigned from 0 in depth-first order, so nearby IDs correspond to nearby regions. Internal nodes have
    negative IDs: the children of node ``~i`` are ``_children[i]``.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        self.leaf_count = 0
        self._children: list[list[int]] = []
        self._centres: list[np.ndarray] = []
        self._promises: list[np.ndarray] = []
        rng = np.random.default_rng(seed)
        root_ids: list[int] = []
        stack = [(root_ids, sample)]
        while stack:
            siblings, points = stack.pop()
            clusters = _split(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            if len(clusters) == 1:
                siblings.append(self.leaf_count)
                self.leaf_count += 1
                continue
            siblings.append(~len(self._children))
            self._children.append([])
            self._centres.append(
                np.array([cluster.mean(axis=0) for cluster in clusters])
            )
            self._promises.append(
                np.array([_expected_max_projection(cluster) for cluster in clusters])
            )
            stack += [(self._children[-1], cluster) for cluster in reversed(clusters)]
        self._root = root_ids[0]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each point, found by descending to the nearest centroid at each level."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node >= 0:
                leaves[indices] = node
            elif len(indices):
                nearest = nearest_centres(points[indices], self._centres[~node])
                stack += [
                    (child, indices[nearest == i])
                    for i, child in enumerate(self._children[~node])
                ]
        return leaves

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf IDs, always expanding the node with the highest expected maximum inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, self._root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node >= 0:
                yield node
                continue
            scores = self._centres[~node] @ query + query_norm * self._promises[~node]
            for entry in zip((-scores).tolist(), self._children[~node]):
                heapq.heappush(queue, entry)


def _split(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if num_clusters == 1:
        return [points]
    labels = nearest_centres(points, fit_centres(points, num_clusters, rng))
    return [points[labels == label] for label in np.unique(labels)]


def _expected_max_projection(points: np.ndarray) -> float:
    """Estimate the maximum projection of the points onto an arbitrary direction, relative to their centroid."""
    return math.sqrt(points.var(axis=0).mean() * 2 * math.log(len(points)))
