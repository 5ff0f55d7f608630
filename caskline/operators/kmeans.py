"""K-means over all rows of a table of standardized points.

Segmentation must start from given centres, fit many cluster counts at once, and give the same result
however its input is partitioned. MLlib's estimator supports none of these, so initialization and Lloyd's algorithm
are implemented here as a series of passes over all points. Each pass advances every candidate clustering, and each
task returns only one row of partial sums and samples.

Centres are arrays with one row per cluster. An empty cluster's row is infinite, so no point is assigned to it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_INITS = 10
TOLERANCE = 1e-4
# Up to this many points (about 2 MB) are collected to the driver to avoid a Spark job per pass. The algorithm is the same.
FETCHED_POINTS = 2**16

# Each new centre is the best of this many sampled candidates.
_NUM_CANDIDATES = 4
# Lloyd's algorithm always converges. This limit only guards against oscillation caused by rounding.
_MAX_ITERATIONS = 10_000
# Values are rounded to multiples of this before summing. The sums are independent of row order while they stay
# below two million, and beyond that vary only in their last digit.
_QUANTIZATION_STEP = 2.0**-32
# Column indices of the per-cluster statistics summed in a pass. The coordinate sums come last.
_SIZE, _MOVED, _ERROR, _SEPARATION, _COORDINATES = range(5)

# Coordinates of distinct points, with one row per dimension, and the occurrence count of each point.
_Block = tuple[np.ndarray, np.ndarray]
_PartitionFunc = Callable[[Iterable[_Block]], np.ndarray]
# Applies a function to every partition of the points and returns one flattened result row per partition.
_PassRunner = Callable[[_PartitionFunc], np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Clustering(NamedTuple):
    """Cluster centres and the statistics from assigning every point to its nearest centre."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float
    """The sum of squared distances from each point to its centre."""
    silhouette: float
    """Simplified silhouette score from 0 to 1, comparing each point's distances to its two nearest centres."""


class _IterationCentres(NamedTuple):
    """The centres for the current iteration, and the previous centres used to count reassigned points."""

    centres: np.ndarray
    earlier: np.ndarray | None


def fit_kmeans(
    points: DataFrame, counts: Sequence[int], seed: int, tolerance: float = TOLERANCE
) -> list[Clustering]:
    """Fit one clustering per cluster count in ``counts``, or return an empty list if there are no points.

    Several runs are initialized and iterated to convergence on all points, and the one with the lowest inertia is
    kept. A clustering has fewer clusters than requested only if there are fewer distinct points.
    """
    with _open_pass_runner(points) as run_pass:
        initial_centres = _init_centres(
            run_pass, len(points.columns), max(counts), seed
        )
        if not initial_centres.size:
            return []
        starts = [
            run_centres[:count] for count in counts for run_centres in initial_centres
        ]
        clusterings = _run_until_converged(
            run_pass, starts, tolerance, spares=np.concatenate(initial_centres)
        )
    runs_by_count = (
        clusterings[offset : offset + NUM_INITS]
        for offset in range(0, len(clusterings), NUM_INITS)
    )
    return [min(runs, key=lambda run: run.inertia) for runs in runs_by_count]


def refine_clusters(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    tolerance: float = 0.0,
    spares: np.ndarray | None = None,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres in ``starts``.

    A clustering has converged when the fraction of points reassigned in a pass is at most ``tolerance``.
    An empty cluster stays empty unless ``spares`` provides candidate centres to reseed it.
    """
    with _open_pass_runner(points) as run_pass:
        return _run_until_converged(run_pass, starts, tolerance, spares)


def compute_cluster_means(
    points: DataFrame, cluster_col: str, count: int
) -> np.ndarray:
    """Return the mean of each cluster. ``cluster_col`` holds zero-based labels; all other columns are coordinates."""
    feature_cols = [name for name in points.columns if name != cluster_col]
    mean_exprs = [
        f"sum(rint({name} / {_QUANTIZATION_STEP!r}D) * {_QUANTIZATION_STEP!r}D) / count(*)"
        for name in feature_cols
    ]
    centres = np.full((count, len(feature_cols)), np.inf)
    for label, *centre in (
        points.groupBy(cluster_col).agg(*map(F.expr, mean_exprs)).head(count)
    ):
        centres[label] = centre
    return centres


def find_nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of each row's nearest centre, or null if there are no centres. Ties go to the lowest index."""
    if not len(centres):
        return F.lit(None).cast("int")
    distance_exprs = [
        " + ".join(
            f"({name} - double('{coord}')) * ({name} - double('{coord}'))"
            for name, coord in zip(feature_cols, centre)
        )
        for centre in centres.tolist()
    ]
    distances = F.expr(f"array({', '.join(distance_exprs)})")
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


@contextmanager
def _open_pass_runner(points: DataFrame) -> Iterator[_PassRunner]:
    collected = points.limit(FETCHED_POINTS + 1).toArrow()
    if len(collected) <= FETCHED_POINTS:
        coords, weights = np.unique(
            np.column_stack(collected.columns) + 0.0, axis=0, return_counts=True
        )
        blocks = [(coords.T.copy(), weights.astype(float))] if len(coords) else []
        yield lambda task: task(blocks).reshape(1, -1)
        return
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    distinct_df = points.groupBy(*points.columns).count().coalesce(num_cores).persist()
    try:
        yield lambda task: np.concatenate(
            distinct_df.mapInArrow(
                partial(_run_partition_func, task), "_ array<double>"
            ).collect()
        )
    finally:
        distinct_df.unpersist()


def _run_partition_func(
    task: _PartitionFunc, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrays = (
        np.stack([column.to_numpy() for column in batch.columns])
        for batch in batches
        if len(batch)
    )
    yield pa.RecordBatch.from_pydict(
        {"_": [task((array[:-1], array[-1]) for array in arrays).ravel()]}
    )


def _init_centres(
    run_pass: _PassRunner, num_dims: int, count: int, seed: int
) -> np.ndarray:
    """Select up to ``count`` initial centres per run using greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each pass computes the inertia that each candidate for the next centre would give, and also samples the
    candidates that would follow it, so each centre needs only one pass.
    """
    chosen = np.empty((NUM_INITS, 0, num_dims))
    candidates = np.full((NUM_INITS, 1, num_dims), np.inf)
    run_indices = np.arange(NUM_INITS)
    for iteration in range(count + 1):
        salts = np.random.default_rng([seed, iteration]).integers(
            2**64, size=(NUM_INITS, _NUM_CANDIDATES, 1), dtype=np.uint64
        )
        results = run_pass(
            partial(_sample_candidates, chosen=chosen, options=candidates, salts=salts)
        )
        results = results.reshape(
            -1, *candidates.shape[:2], _NUM_CANDIDATES, 2 + num_dims
        )
        best_indices = results[..., 0, 0].sum(axis=0).argmin(axis=1)
        if iteration:
            chosen = np.concatenate(
                [chosen, candidates[run_indices, best_indices, None]], axis=1
            )
        partition_samples = results[:, run_indices, best_indices]
        (samples,) = np.take_along_axis(
            partition_samples,
            partition_samples[..., 1:2].argmin(axis=0, keepdims=True),
            axis=0,
        )
        if np.isinf(samples[..., 1]).any():
            break
        candidates = samples[..., 2:]
    return chosen


def _sample_candidates(
    blocks: Iterable[_Block], chosen: np.ndarray, options: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """For each run, candidate and sample, return the candidate's inertia and the sampled point's key and coordinates.

    This is weighted sampling: each point gets an exponentially distributed key whose rate is its weighted squared
    distance to the nearest centre, and the smallest key is selected. The randomness comes from a hash of the
    point's coordinates, so the sample does not depend on partitioning.
    """
    results = np.zeros((*options.shape[:2], _NUM_CANDIDATES, 2 + options.shape[2]))
    results[..., 1] = np.inf
    for coords, weights in blocks:
        for run_results, centres, candidates, salt in zip(
            results, chosen, options, salts
        ):
            exponentials = _hash_to_exponentials(coords, salt)
            min_distances = _compute_squared_distances(coords, centres).min(
                axis=0, initial=np.inf
            )
            for samples, distances in zip(
                run_results,
                np.minimum(
                    min_distances, _compute_squared_distances(coords, candidates)
                ),
            ):
                rates = weights * np.where(np.isinf(distances), 1, distances)
                sampling_keys = np.divide(
                    exponentials,
                    rates,
                    out=np.full_like(exponentials, np.inf),
                    where=rates > 0,
                )
                block_samples = np.column_stack(
                    [sampling_keys.min(axis=1), coords.T[sampling_keys.argmin(axis=1)]]
                )
                samples[:, 0] += _quantize(rates).sum()
                samples[:, 1:] = np.where(
                    block_samples[:, :1] < samples[:, 1:2],
                    block_samples,
                    samples[:, 1:],
                )
    return results


def _hash_to_exponentials(places: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a standard exponential variate for each salt and point, using the SplitMix64 mixing function."""
    state = salts
    for coord_bits in places.view(np.uint64):
        state = state + coord_bits
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return -np.log(((state >> np.uint64(12)) + 0.5) / 2**52)


def _run_until_converged(
    run_pass: _PassRunner,
    starts: Sequence[np.ndarray],
    tolerance: float,
    spares: np.ndarray | None,
) -> list[Clustering]:
    active_runs = {
        index: _IterationCentres(centres, None) for index, centres in enumerate(starts)
    }
    clusterings: dict[int, Clustering] = {}
    for _ in range(_MAX_ITERATIONS):
        end_offsets = np.cumsum([len(run.centres) for run in active_runs.values()])
        totals = (
            run_pass(partial(_sum_cluster_stats, steps=list(active_runs.values())))
            .sum(axis=0)
            .reshape(end_offsets[-1], -1)
        )
        for index, sums in zip(list(active_runs), np.split(totals, end_offsets[:-1])):
            clustering = clusterings[index] = _build_clustering(
                active_runs.pop(index).centres, sums
            )
            needs_reseed = spares is not None and not clustering.sizes.all()
            if (
                needs_reseed
                or sums[:, _MOVED].sum() > tolerance * clustering.sizes.sum()
            ):
                centres = (
                    _reseed_empty_clusters(clustering.means, spares)
                    if needs_reseed
                    else clustering.means
                )
                active_runs[index] = _IterationCentres(centres, clustering.centres)
        if not active_runs:
            break
    return list(clusterings.values())


def _sum_cluster_stats(
    blocks: Iterable[_Block], steps: list[_IterationCentres]
) -> np.ndarray:
    sums = [
        np.zeros((len(centres), _COORDINATES + centres.shape[1]))
        for centres, _ in steps
    ]
    for coords, weights in blocks:
        weighted_coords = _quantize(coords) * weights
        point_indices = np.arange(len(weights))
        for acc, (centres, previous_centres) in zip(sums, steps):
            distances = _compute_squared_distances(coords, centres)
            labels, min_distances = distances.argmin(axis=0), distances.min(axis=0)
            reassigned = labels != (
                -1
                if previous_centres is None
                else _compute_squared_distances(coords, previous_centres).argmin(axis=0)
            )
            distances[labels, point_indices] = (
                np.inf if len(centres) > 1 else min_distances
            )
            second_min_distances = distances.min(axis=0)
            silhouette = 1 - np.sqrt(
                np.divide(
                    min_distances,
                    second_min_distances,
                    out=np.ones_like(min_distances),
                    where=second_min_distances > 0,
                )
            )
            stats = [
                weights,
                reassigned * weights,
                _quantize(min_distances) * weights,
                _quantize(silhouette) * weights,
                *weighted_coords,
            ]
            acc += np.column_stack(
                [np.bincount(labels, stat, len(centres)) for stat in stats]
            )
    return np.concatenate(sums)


def _build_clustering(centres: np.ndarray, sums: np.ndarray) -> Clustering:
    sizes = sums[:, _SIZE]
    return Clustering(
        centres=centres,
        means=_compute_means(sums[:, _COORDINATES:], sizes),
        sizes=sizes.astype(int),
        inertia=float(sums[:, _ERROR].sum()),
        silhouette=float(sums[:, _SEPARATION].sum() / max(sizes.sum(), 1)),
    )


def _reseed_empty_clusters(centres: np.ndarray, spares: np.ndarray) -> np.ndarray:
    """Move each empty cluster's centre to the point in ``spares`` that is farthest from its nearest centre."""
    centres = centres.copy()
    for empty_index in np.flatnonzero(np.isinf(centres[:, 0])):
        centres[empty_index] = spares[
            _compute_squared_distances(spares.T, centres).min(axis=0).argmax()
        ]
    return centres


def _compute_squared_distances(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return sum(
        (point_coords - centre_coords[:, None]) ** 2
        for point_coords, centre_coords in zip(places, centres.T)
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _compute_means(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.divide(
        sums, sizes[:, None], out=np.full_like(sums, np.inf), where=sizes[:, None] > 0
    )
