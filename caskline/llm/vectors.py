"""Shared helpers for the vector indexes: vector validation, training set sampling and k-means."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.llm.tiles import to_matrix

_LLOYD_ITERATIONS = 12
_DISTANCE_BATCH_SIZE = 2**22


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.coalesce(is_finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))


def pad_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Zero-pad the ``vector`` column to length ``dimension``."""
    zeros = F.array_repeat(F.lit(0).cast("float"), dimension - F.size("vector"))
    return df.withColumn("vector", F.concat("vector", zeros))


def to_float64_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return to_matrix(vectors).astype(np.float64)


def draw_sample(
    df: DataFrame, key_cols: Sequence[str], row_count: int, size: int
) -> pa.RecordBatch:
    """Sample between one and ``size`` of the ``row_count`` rows by hashing the unique key ``key_cols``."""
    # Prefilter so that each task does not send its own top ``size`` rows.
    candidates = df.filter(
        F.pmod(F.xxhash64(*key_cols), F.lit(row_count)) < 2 * size + 64
    )
    return (
        candidates.orderBy(F.xxhash64(*key_cols))
        .limit(size)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centre distances, omitting the point's squared norm, which does not affect ranking."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, 1 + len(points) * len(centres) // _DISTANCE_BATCH_SIZE
    )
    return np.concatenate(
        [squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def fit_centres(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``num_clusters`` k-means centres to a sample. Empty clusters are dropped."""
    centres = sample[
        rng.choice(len(sample), min(num_clusters, len(sample)), replace=False)
    ]
    for _ in range(_LLOYD_ITERATIONS):
        labels = nearest_centres(sample, centres)
        order = np.argsort(labels, kind="stable")
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centres = np.add.reduceat(sample[order], starts) / sizes[:, None]
    return centres
