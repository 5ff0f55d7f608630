"""Near-duplicate detection for embeddings, using an inverted multi-index.

Identical vectors are deduplicated into one weighted point. Each point is assigned to its own index cell and probes
nearby cells, where exact cosine similarities are computed tile by tile. Each tile emits only per-point link counts
and a spanning forest, so pairs are never materialized, even for very large groups of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns
from caskline.llm.batches import Batches, map_batches
from caskline.llm.components import connected_components, with_component_min
from caskline.llm.multi_index import MultiIndex, l2_normalize
from caskline.llm.storage import stored
from caskline.llm.tiles import ColumnArrays, compare_tiles, assign_tiles
from caskline.llm.vectors import (
    to_float64_matrix,
    draw_sample,
    is_valid_vector,
    pad_vectors,
)

_SAMPLES_PER_CODEWORD = 16


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    *,
    target_recall: float = 0.995,
    sample_size: int = 2**15,
    cell_size: int = 64,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors that have the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``component_id`` is the minimum ``vec_id`` in the
    connected component, and that vector is kept. Every link is verified exactly, and recall on the hardest pairs is
    about ``target_recall``. The index targets ``cell_size`` points per cell. It is fitted on at most ``sample_size``
    points, which allows up to ``(sample_size / 16) ** 2`` cells, and then indexes all points.

    A row has no links if its label is null, or its ``embedding`` is null, zero or has a null or non-finite element.
    Shorter vectors are zero-padded. Each row counts as a separate vector, so duplicate rows link to each other. A
    ``component_id`` is null only if every ``vec_id`` in the component is null. Empty input returns no rows. Other
    columns are ignored.
    """
    is_valid = is_valid_vector("embedding") & F.col("label").isNotNull()
    valid_rows = embeddings.filter(is_valid).selectExpr(
        "bigint(vec_id)", "string(label)", "embedding AS vector"
    )
    points = valid_rows.groupBy("label", "vector").agg(
        *alias_columns(weight="count(*)", first="min(vec_id)")
    )
    points = stored(
        points.withColumn("node", F.monotonically_increasing_id()), "points"
    )
    invalid_rows = embeddings.filter(~is_valid).selectExpr(
        "bigint(vec_id)", "0L AS n_links"
    )
    invalid_rows = invalid_rows.withColumn("component_id", F.col("vec_id"))
    num_points, max_dim = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not num_points:
        return _with_kept_flag(invalid_rows)

    vectors = pad_vectors(points.drop("first"), max(2, max_dim))
    sample = l2_normalize(
        to_float64_matrix(
            draw_sample(vectors, ["label", "vector"], num_points, sample_size)["vector"]
        )
    )
    num_codewords = max(
        1,
        min(
            round(math.sqrt(num_points / cell_size)),
            len(sample) // _SAMPLES_PER_CODEWORD,
        ),
    )
    index = MultiIndex.fit(sample, num_codewords, min_cosine, target_recall, seed)

    tiled = assign_tiles(
        _visits(vectors, index),
        ["label", "cell"],
        F.col("at_home"),
        F.lit(True),
        tile_size,
    )
    verify = partial(_verify_tile, min_cosine=min_cosine)
    edges = compare_tiles(
        tiled,
        ["label", "cell"],
        verify,
        "one long, other long, links long",
        matrix="vector",
    )
    edges = stored(edges, "links")

    degrees = edges.groupBy(F.col("one").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = with_component_min(
        points.select("node", "first"),
        connected_components(edges),
        "first",
        "component_id",
    )
    results = points.join(components, "node").join(degrees, "node", "left")
    results = results.selectExpr(
        "label", "vector", "weight - 1 + zeroifnull(links) AS n_links", "component_id"
    )
    return _with_kept_flag(
        valid_rows.join(stored(results, "judged"), ["label", "vector"])
        .select(*invalid_rows.columns)
        .union(invalid_rows)
    )


def _with_kept_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("kept", F.expr("vec_id <=> component_id"))


def _visits(points: DataFrame, index: MultiIndex) -> DataFrame:
    """Replicate each point to its own cell and to nearby cells with higher IDs, so each pair is compared only once."""
    broadcast_index = points.sparkSession.sparkContext.broadcast(index)

    def assign_cells(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            cells = broadcast_index.value.cells_near(
                l2_normalize(to_float64_matrix(batch["vector"]))
            )
            yield batch.append_column(
                "cells", pa.array(list(cells), pa.list_(pa.int64()))
            )

    with_cells = stored(
        map_batches(
            points, assign_cells, f"{points.schema.toDDL()}, cells array<long>"
        ),
        "routes",
    )
    assignments = with_cells.select("*", F.explode("cells").alias("cell")).filter(
        "cell >= cells[0]"
    )
    return assignments.select(
        *points.columns, "cell", *alias_columns(at_home="cell = cells[0]", load="1")
    )


def _verify_tile(
    members: ColumnArrays, probes: ColumnArrays, min_cosine: float
) -> Iterator[tuple[int, int, int]]:
    """Yield (node, component root within the tile, number of linked rows) for each point with links in this tile."""
    adjacency = (
        l2_normalize(probes["vector"]) @ l2_normalize(members["vector"]).T >= min_cosine
    )
    adjacency &= ~probes["at_home"][:, None] | (
        probes["node"][:, None] < members["node"]
    )
    if not adjacency.any():
        return
    nodes = np.concatenate([probes["node"], members["node"]])
    degrees = np.concatenate(
        [adjacency @ members["weight"], probes["weight"] @ adjacency]
    )
    probe_indices, member_indices = np.nonzero(adjacency)
    roots = _find_roots(len(nodes), probe_indices, member_indices + len(adjacency))
    yield from zip(
        *(column[degrees > 0].tolist() for column in (nodes, nodes[roots], degrees))
    )


def _find_roots(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum vertex of each vertex's connected component, using hooking and pointer jumping."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
