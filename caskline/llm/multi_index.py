"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Vectors are split into two subvectors, each with its own codebook, and a cell is a pair of codewords, one from each.
The squared distance to a cell is the sum of the squared distances to its two codewords, so cells can be enumerated
nearest first without scanning the whole grid.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from caskline.llm.vectors import fit_centres, nearest_centres, squared_distances

_NUM_SYNTHETIC_PAIRS = 8192
_NUM_CALIBRATION_QUERIES = 2048
_VECTOR_BATCH_SIZE = 128


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a search radius, ``reach``: the extra squared distance allowed beyond a query's nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_codewords: int,
        min_cosine: float,
        target_recall: float,
        seed: int,
    ) -> MultiIndex:
        """Train the codebooks and calibrate the smallest ``reach`` that achieves ``target_recall`` on matching pairs.

        The target must be met on two sets of pairs: those found in the sample by brute force, and synthetic pairs at
        exactly ``min_cosine``. The latter are the hardest to find, and are available however sparse the sample is.
        """
        rng = np.random.default_rng(seed)
        index = cls(
            tuple(
                fit_centres(subvectors, num_codewords, rng)
                for subvectors in _split_subvectors(sample)
            )
        )
        calibration_sets = _generate_synthetic_pairs(
            sample, min_cosine, rng
        ), _find_farthest_matches(sample, min_cosine)
        return replace(
            index,
            reach=max(
                index._reach_for(*pairs, target_recall) for pairs in calibration_sets
            ),
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        rows, columns = map(nearest_centres, _split_subvectors(vectors), self.codebooks)
        return rows * len(self.codebooks[1]) + columns

    def cells_near(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """Yield the cells within ``reach`` of each vector, nearest first, starting with the vector's own cell."""
        num_columns = len(self.codebooks[1])
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            subvectors = _split_subvectors(vectors[start : start + _VECTOR_BATCH_SIZE])
            for (rows, row_costs), (columns, column_costs) in zip(
                *map(self._codewords_near, subvectors, self.codebooks)
            ):
                yield [
                    rows[i] * num_columns + columns[j]
                    for i, j in multi_sequence(row_costs, column_costs, self.reach)
                ]

    def _codewords_near(
        self, subvectors: np.ndarray, codebook: np.ndarray
    ) -> Iterator[tuple[list[int], list[float]]]:
        costs = squared_distances(subvectors, codebook)
        costs -= costs.min(axis=1, keepdims=True)
        order = np.argsort(costs, axis=1, kind="stable")[
            :, : (costs <= self.reach).sum(axis=1).max()
        ]
        return zip(order.tolist(), np.take_along_axis(costs, order, axis=1).tolist())

    def _reach_for(self, left: np.ndarray, right: np.ndarray, recall: float) -> float:
        """Return the search radius needed for ``recall``. In each pair, the vector with the lower cell id is the query."""
        if not len(left):
            return 0.0
        cells = np.stack([self.cells_of(left), self.cells_of(right)])
        queries = np.where((cells[0] <= cells[1])[:, None], left, right)
        required_radii = self._distances(queries, cells.max(axis=0)) - self._distances(
            queries, cells.min(axis=0)
        )
        return (
            max(0.0, float(np.quantile(required_radii, recall, method="higher")))
            + 1e-12
        )

    def _distances(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        rows, columns = np.divmod(cells, len(self.codebooks[1]))
        return (
            (vectors - np.hstack([self.codebooks[0][rows], self.codebooks[1][columns]]))
            ** 2
        ).sum(axis=1)


def multi_sequence(
    first: list[float], second: list[float], limit: float
) -> Iterator[tuple[int, int]]:
    """Yield index pairs into two ascending lists, ordered by the sum of their values, up to a sum of ``limit``."""
    heap = [(first[0] + second[0], 0, 0)]
    while heap and heap[0][0] <= limit:
        _, i, j = heapq.heappop(heap)
        yield i, j
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalise non-zero vectors to unit length in double precision, rescaling first to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _generate_synthetic_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to a similarity of ``cosine``, roughly towards another sampled vector."""
    anchors, directions = sample[
        rng.integers(len(sample), size=(2, _NUM_SYNTHETIC_PAIRS))
    ]
    directions = directions + rng.normal(scale=1e-3, size=directions.shape)
    orthogonal = l2_normalize(
        directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _find_farthest_matches(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of the first sampled vectors with its least similar match in the sample, skipping those with none."""
    query_indices, match_indices = [], []
    for start in range(
        0, min(len(sample), _NUM_CALIBRATION_QUERIES), _VECTOR_BATCH_SIZE
    ):
        cosines = sample[start : start + _VECTOR_BATCH_SIZE] @ sample.T
        np.fill_diagonal(cosines[:, start:], -np.inf)
        matched_rows = np.flatnonzero(cosines.max(axis=1) >= min_cosine)
        query_indices += (start + matched_rows).tolist()
        match_indices += (
            np.where(cosines[matched_rows] >= min_cosine, cosines[matched_rows], np.inf)
            .argmin(axis=1)
            .tolist()
        )
    return sample[query_indices], sample[match_indices]
