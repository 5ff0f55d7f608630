"""Near-duplicate document detection using an inverted index over MinHash signature coordinates.

1. Documents with the same word sequence are collapsed into one node with one signature.
2. Each node is added to the posting list of each (coordinate, value) pair. Two nodes are candidates if they collide
   in enough lists; the threshold misses a true match with probability at most ``miss_rate``.
3. Prefix filtering: with each node's posting lists sorted by length, candidates must collide in one of the first
   few. Longer lists, such as those from boilerplate, are skipped, as are lists with a single entry.
4. The remaining lists are joined in tiles. The join skips entries that are already connected to the probe, and
   gets the full collision count from a sketch of one byte per coordinate stored with each entry. A pair is
   emitted only by the first list in which it collides.
5. Candidates are verified against their full shingle sets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from caskline.functions.columns import alias_columns
from caskline.llm.batches import (
    Batches,
    build_binary_array,
    map_batches,
    split_batches,
    encode_utf8,
)
from caskline.llm.components import cluster_buckets, with_component_min
from caskline.llm.rows import (
    with_passthrough_columns,
    select_one_row_per_document,
    restore_columns,
)
from caskline.llm.storage import stored
from caskline.llm.tiles import ColumnArrays, compare_tiles, assign_tiles

_SIGNATURE_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, n_shingles long, n_bytes long, "
    "digest binary, signature array<long>, sketch binary"
)
_TILE_POSTINGS = 512
# Approximate bytes of text per verification batch (``shelf``), and the fixed overhead added per node.
_SHELF_BYTES, _NODE_BYTES = 2 * 2**20, 2**11
_SHINGLE_BATCH_SIZE = 2048
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and signature settings for near-duplicate detection."""

    min_similarity: float = 0.85
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that meets ``miss_rate`` at ``min_similarity``, from the binomial CDF."""
        n, p = self.coordinates, self.min_similarity
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def shingles(self, text: bytes) -> frozenset[bytes]:
        words = text.lower().split()
        return frozenset(
            map(
                b" ".join,
                zip(
                    *(
                        words[start:]
                        for start in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )


def find_near_duplicates(
    documents: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with too few words for a full shingle forms a single
    shingle. Documents match if their Jaccard similarity is at least ``min_similarity``. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and the document with that id is kept.

    Text that is null or has no words matches nothing. Rows are matched on text only: duplicate rows each get the
    same result, and ``component_id`` is null only if every ``doc_id`` in the component is null. Empty input returns
    no rows. Other columns are ignored.
    """
    texts = documents.select(
        _document_key().alias("document"), encode_utf8("text").alias("text")
    )
    signatures = map_batches(
        texts, partial(_compute_signatures, method=method), _SIGNATURE_SCHEMA
    )
    signatures = stored(
        signatures.withColumn("row", F.monotonically_increasing_id()), "signatures"
    )
    nodes = stored(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node")),
        "nodes",
    )

    postings, indexed_nodes = _build_prefix_postings(
        signatures.withColumnRenamed("row", "node"), nodes.select("node"), method
    )
    indexed_texts = (
        texts.join(indexed_nodes.hint("shuffle_hash"), "document")
        .select("node", "text")
        .distinct()
    )
    components = cluster_buckets(
        postings,
        partial(_find_edges, texts=stored(indexed_texts, "texts"), method=method),
    )

    rows = signatures.join(nodes, "digest", "left").selectExpr(
        "document.*", "n_shingles", "coalesce(node, row) AS node"
    )
    return with_component_min(rows, components, "doc_id", "component_id").selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated by id and text."""
    kept_groups = (
        find_near_duplicates(documents, method)
        .filter("kept")
        .groupBy(F.struct("doc_id", "text_hash").alias("document"))
    )
    rows = with_passthrough_columns(documents, document=_document_key())
    return restore_columns(
        select_one_row_per_document(
            rows, stored(kept_groups.agg(F.count("*").alias("rows")), "kept")
        ),
        documents,
    )


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_signatures(batches: Batches, method: MinHashConfig) -> Batches:
    multipliers = (
        np.random.default_rng(method.seed).integers(
            2**32, size=(method.coordinates, 1), dtype=np.uint32
        )
        | 1
    )
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        shingle_counts = []
        digests = []
        signatures = np.zeros((len(texts), method.coordinates), np.uint64)
        for row, text in enumerate(texts):
            words = text.lower().split()
            hashes = _shingle_hashes(words, method.shingle_words)
            shingle_counts.append(len(hashes))
            digests.append(xxh3_128_digest(b" ".join(words)))
            if words:
                signatures[row] = _min_hashes(hashes, multipliers)
        offsets = np.arange(len(texts) + 1) * method.coordinates
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_shingles": shingle_counts,
                "n_bytes": list(map(len, texts)),
                "digest": digests,
                "signature": pa.ListArray.from_arrays(
                    offsets, signatures.ravel().view(np.int64)
                ),
                "sketch": build_binary_array(
                    signatures.ravel().astype(np.uint8), offsets
                ),
            }
        )


def _shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    hashes = word_hashes[: len(words) - width + 1]
    for start in range(1, width):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER + word_hashes[
            start : start + len(hashes)
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _min_hashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier, return the hash that minimises its upper 32 bits times the multiplier, modulo 2^32."""

    def permuted_argmin(candidates: np.ndarray) -> np.ndarray:
        return (multipliers * (candidates >> np.uint64(32)).astype(np.uint32)).argmin(
            axis=1
        )

    chunks = [
        hashes[start : start + _SHINGLE_BATCH_SIZE]
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    ]
    chunk_minima = np.stack([chunk[permuted_argmin(chunk)] for chunk in chunks], axis=1)
    return chunk_minima[np.arange(len(chunk_minima)), permuted_argmin(chunk_minima)]


def _build_prefix_postings(
    signatures: DataFrame, nodes: DataFrame, method: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Index each node by its shortest posting lists. Return the postings and the ``document`` of each indexed node.

    A node's ``weight`` is the total length of its posting lists, which is highest for the original in a cluster of
    near-duplicates. Its ``shelf`` is a size-bounded batch of texts with the same ``home``. That locality key is the
    smallest bucket id among the node's lists that are at least half its median list length, so nearly all nodes in
    a cluster share it. Each posting also carries the ``earlier`` buckets in the node's prefix.
    """
    entries = signatures.join(nodes.hint("shuffle_hash"), "node").select(
        "node", F.posexplode("signature")
    )
    entries = entries.select("node", F.xxhash64("pos", "col").alias("bucket"))
    bucket_sizes = stored(
        entries.groupBy("bucket").count().filter("count > 1"), "list-lengths"
    )
    prefixes = (
        entries.join(bucket_sizes.hint("shuffle_hash"), "bucket")
        .groupBy("node")
        .agg(
            *alias_columns(
                lists="sort_array(collect_list(struct(count, bucket)))",
                weight="sum(count)",
            )
        )
        .filter(F.size("lists") >= method.min_collisions)
        .selectExpr(
            "node",
            "weight",
            f"slice(lists.bucket, 1, size(lists) - {method.min_collisions} + 1) AS buckets",
            "array_min(filter(lists, list -> 2 * list.count >= lists[int(size(lists) / 2)].count).bucket) AS home",
        )
    )
    node_metadata = signatures.select("node", "document", "sketch", "n_bytes")
    indexed_nodes = stored(prefixes.join(node_metadata, "node"), "posted-nodes")
    batch_counts = indexed_nodes.groupBy("home").agg(
        F.ceil(F.sum(F.col("n_bytes") + _NODE_BYTES) / _SHELF_BYTES).alias("shelves")
    )
    postings = (
        indexed_nodes.join(stored(batch_counts, "shelves"), "home")
        .selectExpr(
            "*",
            "posexplode(buckets) AS (place, bucket)",
            "xxhash64(home, pmod(hash(node), shelves)) AS shelf",
        )
        .selectExpr(
            "bucket",
            "node",
            "weight",
            "sketch",
            "shelf",
            "slice(buckets, 1, place) AS earlier",
        )
    )
    return stored(postings, "postings"), indexed_nodes.select("node", "document")


def _find_edges(
    postings: DataFrame, texts: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Find candidate pairs and verify them in batches, shuffling each text once per ``shelf`` rather than per pair."""
    postings = postings.select(
        "bucket",
        "node",
        "group",
        "probing",
        "sketch",
        "shelf",
        "earlier",
        *alias_columns(load="1"),
    )
    candidates = compare_tiles(
        assign_tiles(
            postings, ["bucket"], F.lit(True), F.col("probing"), _TILE_POSTINGS
        ),
        ["bucket"],
        partial(_find_tile_candidates, min_collisions=method.min_collisions),
        "node long, lane long, band long, others array<long>",
        matrix="sketch",
    )
    distinct_candidates = F.expr("array_distinct(flatten(collect_list(others)))").alias(
        "others"
    )
    probes = stored(
        candidates.groupBy("node", "lane", "band").agg(distinct_candidates),
        "candidates",
    )
    members = (
        probes.groupBy("lane", "band")
        .agg(distinct_candidates)
        .select(F.explode("others").alias("node"), "lane", "band")
    )
    tile_rows = probes.unionByName(members, allowMissingColumns=True).withColumn(
        "is_probe", F.col("others").isNotNull()
    )
    return compare_tiles(
        tile_rows.join(texts, "node"),
        [],
        partial(_verify_candidates, method=method),
        "one long, other long",
    )


def _find_tile_candidates(
    members: ColumnArrays, probes: ColumnArrays, min_collisions: int
) -> Iterator[tuple]:
    """Yield each probe's candidates in a tile, grouped by ``shelf``.

    Non-probing members sort first and the rest by group, so one binary search skips all the members that a probe
    does not need to be compared with.
    """
    sort_keys = np.where(members["probing"], members["group"], -1)
    order = np.argsort(sort_keys)
    nodes = members["node"].tolist()
    batch_ids = members["shelf"].tolist()
    sketches = members["sketch"][order]
    earlier_buckets = [buckets.tolist() for buckets in members["earlier"]]
    for probe, stop in enumerate(np.searchsorted(sort_keys[order], probes["group"])):
        collisions = (sketches[:stop] == probes["sketch"][probe]).sum(axis=1)
        probe_earlier_buckets = set(probes["earlier"][probe].tolist())
        candidates_by_batch = defaultdict(list)
        for member in order[:stop][collisions >= min_collisions].tolist():
            if probe_earlier_buckets.isdisjoint(earlier_buckets[member]):
                candidates_by_batch[batch_ids[member]].append(nodes[member])
        for batch_id, candidates in candidates_by_batch.items():
            yield probes["node"].item(probe), probes["shelf"].item(
                probe
            ), batch_id, candidates


def _verify_candidates(
    members: ColumnArrays, probes: ColumnArrays, method: MinHashConfig
) -> list[tuple[int, int]]:
    """Return the candidate pairs that meet the Jaccard threshold, skipping pairs already connected within this tile."""
    threshold = Fraction(str(method.min_similarity))
    shingles_by_node = dict(
        zip(members["node"].tolist(), map(method.shingles, members["text"]))
    )
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    edges = []
    for probe, text, candidates in zip(
        probes["node"].tolist(), probes["text"], probes["others"]
    ):
        probe_shingles = method.shingles(text)
        for candidate in candidates.tolist():
            if find_root(probe) != find_root(candidate):
                overlap = len(probe_shingles & shingles_by_node[candidate])
                if (
                    overlap * threshold.denominator
                    >= (
                        len(probe_shingles) + len(shingles_by_node[candidate]) - overlap
                    )
                    * threshold.numerator
                ):
                    parents[find_root(probe)] = find_root(candidate)
                    edges.append((probe, candidate))
    return edges
