"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

Each vector is assigned to a leaf of the tree, and consecutive leaves are grouped into shards. A query traverses the
tree in best-bin-first order and is routed once to each shard that holds any of its leaves. The number of leaves to
probe is calibrated: a sample of queries is answered by brute force over all vectors, and the number is increased
until recall against those exact results meets the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.llm.batches import Batches, map_batches, segment_positions, slice_by_size
from caskline.llm.kmeans_tree import KMeansTree
from caskline.llm.storage import ship_package, stored
from caskline.llm.tiles import ColumnArrays, compare_tiles, assign_tiles
from caskline.llm.vectors import (
    to_float64_matrix,
    draw_sample,
    is_valid_vector,
    pad_vectors,
)
from caskline.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double, leaf long"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class TreeSearchConfig:
    """Settings for building and searching the k-means tree.

    The tree is fitted on at most ``sample_size`` vectors, with up to ``leaf_size`` of them per leaf, so a larger
    sample gives a finer index. At most ``calibration_queries`` queries are answered by brute force.
    """

    target_recall: float = 0.96
    branching: int = 16
    leaf_size: int = 64
    sample_size: int = 2**16
    calibration_queries: int = 256
    tile_size: int = 8192
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    method: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` ``vectors`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames must have ``vec_id`` and ``embedding``, and a query never matches its own id. The score is the
    exact inner product in double precision; ties are broken by the smaller id. A query gets fewer than ``k`` results
    only if there are not enough vectors.

    A row is skipped if its id is null, or its vector is null, zero or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded. If either
    input is empty, the result is empty. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    # Among identical vectors, only the k + 1 lowest ids can appear in a result. Spark also applies this limit pre-shuffle.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("node"))
    points = stored(
        _prepare_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy"),
        "points",
    )
    queries = stored(_prepare_vectors(queries), "queries")
    (num_points, max_point_dim), (num_queries, max_query_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (points, queries)
    )
    if not num_points or not num_queries:
        return _rank_hits(spark.createDataFrame([], _HITS_SCHEMA), k).drop("leaf")
    points, queries = (
        pad_vectors(df, max(max_point_dim, max_query_dim)) for df in (points, queries)
    )

    sample = to_float64_matrix(
        draw_sample(points, ["node"], num_points, method.sample_size)["vector"]
    )
    tree = KMeansTree(sample, method.branching, method.leaf_size, method.seed)
    indexed_points = stored(_assign_leaves(points, tree), "leaves")
    query_sample = draw_sample(
        queries, ["node"], num_queries, method.calibration_queries
    )
    num_probes = _calibrate_num_probes(
        tree, indexed_points, query_sample, k, method.target_recall
    )

    sharded_rows = _assign_shards(
        indexed_points,
        queries,
        _ShardRouter(
            tree, _leaf_sizes(indexed_points, tree), num_probes, k, method.tile_size
        ),
    )
    tile_rows = assign_tiles(
        sharded_rows,
        ["shard"],
        F.col("leaves").isNull(),
        F.col("leaves").isNotNull(),
        method.tile_size,
    )
    return _rank_hits(
        compare_tiles(
            tile_rows,
            ["shard"],
            partial(_search_shard, k=k),
            _HITS_SCHEMA,
            matrix="vector",
        ),
        k,
    ).drop("leaf")


class _ShardRouter:
    """Routes a query to the shards that contain the leaves it probes."""

    def __init__(
        self,
        tree: KMeansTree,
        leaf_sizes: np.ndarray,
        num_probes: int,
        k: int,
        shard_size: int,
    ):
        self._tree = tree
        self._leaf_sizes = leaf_sizes.tolist()
        self._visits = num_probes
        self._k = k
        self.shard_of = np.zeros(len(leaf_sizes), np.int64)
        for shard, leaves in enumerate(slice_by_size(leaf_sizes, shard_size)):
            self.shard_of[leaves] = shard

    def route(self, query: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Return the leaves to probe by shard, exceeding the calibrated count if needed to fill ``k`` results."""
        leaves, num_candidates = [], 0
        for leaf in self._tree.best_first(query):
            leaves.append(leaf)
            num_candidates += self._leaf_sizes[leaf]
            if len(leaves) >= self._visits and num_candidates > self._k:
                break
        return _group_by_key(self.shard_of[leaves], np.array(leaves))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(is_valid_vector("embedding") & F.col("vec_id").isNotNull())
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("node")).agg(
        F.min("embedding").alias("vector")
    )


def _assign_leaves(points: DataFrame, tree: KMeansTree) -> DataFrame:
    broadcast_tree = points.sparkSession.sparkContext.broadcast(tree)

    def add_leaf_column(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield batch.append_column(
                "leaf",
                pa.array(
                    broadcast_tree.value.leaves_of(to_float64_matrix(batch["vector"]))
                ),
            )

    return map_batches(points, add_leaf_column, f"{points.schema.toDDL()}, leaf long")


def _leaf_sizes(indexed_points: DataFrame, tree: KMeansTree) -> np.ndarray:
    leaf_counts = indexed_points.groupBy("leaf").count().toArrow()
    sizes = np.zeros(tree.leaf_count, np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return sizes


def _calibrate_num_probes(
    tree: KMeansTree,
    indexed_points: DataFrame,
    query_sample: pa.RecordBatch,
    k: int,
    target: float,
) -> int:
    query_ids = query_sample["node"].to_numpy()
    query_vectors = to_float64_matrix(query_sample["vector"])

    def search_brute_force(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            members = {name: batch[name].to_numpy() for name in ("node", "leaf")} | {
                "vector": to_float64_matrix(batch["vector"])
            }
            hits = _top_k_hits(
                members,
                query_ids,
                query_vectors,
                [(np.arange(len(query_ids)), np.arange(len(batch)))],
                k,
            )
            yield pa.record_batch(hits, ["query_id", "vec_id", "score", "leaf"])

    ground_truth = _rank_hits(
        map_batches(indexed_points, search_brute_force, _HITS_SCHEMA), k
    ).toArrow()
    leaves_by_query = dict(
        _group_by_key(
            ground_truth["query_id"].to_numpy(), ground_truth["leaf"].to_numpy()
        )
    )
    if not leaves_by_query:
        return tree.leaf_count
    leaf_ranks_per_query = (
        np.argsort(list(tree.best_first(vector))) for vector in query_vectors
    )
    hit_leaf_ranks = np.concatenate(
        [
            leaf_ranks[leaves_by_query.get(query_id, [])]
            for query_id, leaf_ranks in zip(query_ids, leaf_ranks_per_query)
        ]
    )
    num_probes = 1
    while (recall := (hit_leaf_ranks < num_probes).mean()) < min(target, 1):
        num_probes = math.ceil(1.1 * num_probes)
    _log.info(
        "Visiting %d of %d leaves finds %.3f of the exact answers",
        num_probes,
        tree.leaf_count,
        recall,
    )
    return num_probes


def _assign_shards(
    indexed_points: DataFrame, queries: DataFrame, router: _ShardRouter
) -> DataFrame:
    """Return one row per vector with its ``shard`` and ``leaf``, and one per query and shard with the ``leaves`` to probe."""
    broadcast_router = indexed_points.sparkSession.sparkContext.broadcast(router)

    def add_shard_column(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "shard",
                pa.array(broadcast_router.value.shard_of[batch["leaf"].to_numpy()]),
            )

    def route_queries(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                routes = map(
                    broadcast_router.value.route,
                    to_float64_matrix(
                        batch["vector"][start : start + _QUERY_BATCH_SIZE]
                    ),
                )
                rows, shards, leaves = zip(
                    *(
                        (row, *route)
                        for row, query_routes in enumerate(routes, start)
                        for route in query_routes
                    )
                )
                routed_batch = batch.take(list(rows)).append_column(
                    "shard", pa.array(shards)
                )
                yield routed_batch.append_column("leaves", pa.array(leaves))

    members = map_batches(
        indexed_points, add_shard_column, f"{indexed_points.schema.toDDL()}, shard long"
    )
    repartitioned_queries = queries.repartition(get_shuffle_partitions(queries), "node")
    probes = stored(
        map_batches(
            repartitioned_queries,
            route_queries,
            f"{queries.schema.toDDL()}, shard long, leaves array<long>",
        ),
        "routes",
    )
    sharded_rows = members.unionByName(
        probes.withColumn("leaf", F.lit(-1)), allowMissingColumns=True
    )
    return sharded_rows.withColumn("load", F.lit(1))


def _search_shard(
    members: ColumnArrays, probes: ColumnArrays, k: int
) -> Iterator[tuple]:
    members = members | {"vector": members["vector"].astype(np.float64)}
    rows_by_leaf = dict(_group_by_key(members["leaf"], np.arange(len(members["leaf"]))))
    for start in range(0, len(probes["node"]), _QUERY_BATCH_SIZE):
        query_ids, query_vectors, leaves = (
            probes[name][start : start + _QUERY_BATCH_SIZE]
            for name in ("node", "vector", "leaves")
        )
        queries_by_leaf = _group_by_key(
            np.concatenate(leaves),
            np.repeat(np.arange(len(query_ids)), list(map(len, leaves))),
        )
        blocks = [
            (query_rows, rows_by_leaf[leaf])
            for leaf, query_rows in queries_by_leaf
            if leaf in rows_by_leaf
        ]
        if blocks:
            yield from zip(
                *(
                    column.tolist()
                    for column in _top_k_hits(
                        members, query_ids, query_vectors.astype(np.float64), blocks, k
                    )
                )
            )


def _top_k_hits(
    members: ColumnArrays,
    query_ids: np.ndarray,
    queries: np.ndarray,
    blocks: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> list[np.ndarray]:
    """Return each query's top ``k`` hits across ``blocks``, each a pair of query and member row indices to compare.

    Rounding in matrix products depends on position, so they are only used to select candidates, with a tolerance.
    Final scores are summed in a fixed order, so identical vectors tie regardless of their position.
    """
    nodes = members["node"]
    vectors = members["vector"]
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    top_scores = np.full((len(queries), k), -np.inf)
    candidates = []
    for query_rows, member_rows in blocks:
        scores = np.where(
            query_ids[query_rows, None] == nodes[member_rows],
            -np.inf,
            queries[query_rows] @ vectors[member_rows].T,
        )
        top_scores[query_rows] = np.partition(
            np.hstack([top_scores[query_rows], scores]), -k, axis=1
        )[:, -k:]
        i, j = np.nonzero(
            (scores >= (top_scores[query_rows, 0] - tolerance[query_rows])[:, None])
            & (scores > -np.inf)
        )
        candidates.append((query_rows[i], member_rows[j], scores[i, j]))
    query_idx, member_idx, approx_scores = map(np.concatenate, zip(*candidates))
    is_candidate = approx_scores >= (top_scores[:, 0] - tolerance)[query_idx]
    query_idx = query_idx[is_candidate]
    member_idx = member_idx[is_candidate]

    exact_scores = np.zeros(len(query_idx))
    for query_column, member_column in zip(queries.T, vectors.T):
        exact_scores += query_column[query_idx] * member_column[member_idx]
    top_k = np.lexsort((nodes[member_idx], -exact_scores, query_idx))[
        segment_positions(np.bincount(query_idx)) < k
    ]
    return [
        query_ids[query_idx[top_k]],
        nodes[member_idx[top_k]],
        exact_scores[top_k],
        members["leaf"][member_idx[top_k]],
    ]


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(F.col("rank") <= k)
