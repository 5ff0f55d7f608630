"""Pack documents into training sequences with minimal padding, using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins are closed. The others move up a merge tree as single items and are packed again with the open bins of
neighbouring groups. Packing uses only item ids and lengths; the tokens are joined back once, at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.llm.batches import (
    Batches,
    build_binary_array,
    map_batches,
    sizes_to_offsets,
    segment_positions,
    split_batches,
    encode_utf8,
)
from caskline.llm.encoding import get_encoder, read_tokenizer_json
from caskline.llm.rows import with_passthrough_columns, restore_columns
from caskline.llm.storage import ship_package, stored


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id`` and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Returns ``doc_id``, the zero-based chunk index ``piece``, its
    ``start`` in the document, ``length`` and binary ``ids``. Null or empty text yields one chunk with only the EOS
    token. Rows are processed independently, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def chunk_batches(batches: Batches) -> Batches:
        encoder = get_encoder(tokenizer_json.value)
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"], eos_token_id)
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_index = segment_positions(chunk_counts)
            stop = (
                doc_lengths[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": build_binary_array(ids, sizes_to_offsets(length)),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    min_fill_ratio: float = 0.99,
    group_size: int = 2**16,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and contiguous ``offset``, with at most ``capacity`` tokens per sequence.

    Each task packs about ``group_size`` items. Of its bins below ``min_fill_ratio``, it passes the emptiest
    ``group_size / fan_in`` to the next level and closes the rest, so tasks do not grow higher up the merge tree.

    Every row is assigned exactly once, including duplicates, and ties on ``length`` are broken by read order.
    Rows whose length is null, negative or above the capacity get nulls. Empty input returns no rows. Other
    columns are preserved unless an output column overwrites them.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must be at least 2 and at most group_size")
    ship_package(chunks.sparkSession)
    # Materialize the generated ids before using them, so that a task retry cannot change them.
    indexed_chunks = stored(
        with_passthrough_columns(
            chunks, item=F.monotonically_increasing_id(), size="bigint(length)"
        ),
        "pieces",
    )
    items = indexed_chunks.select("item", "size").filter(
        F.col("size").between(0, capacity)
    )
    num_groups = max(1, math.ceil(items.count() / group_size))
    items = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(num_groups)))

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(
            group, capacity, math.ceil(min_fill_ratio * capacity), group_size // fan_in
        )

    levels = []
    while True:
        schema = "group long, item long, bin long, offset long, open_size long"
        levels.append(stored(items.groupBy("group").applyInArrow(pack, schema), "bins"))
        if num_groups == 1:
            break
        num_groups = math.ceil(num_groups / fan_in)
        items = (
            levels[-1]
            .selectExpr("item", "open_size AS size", f"group DIV {fan_in} AS group")
            .dropna()
        )

    assigned_chunks = indexed_chunks.join(_resolve_placements(levels), "item", "left")
    return restore_columns(assigned_chunks, chunks, sequence_id="bin", offset="offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its ``ids`` and the ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
        )
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin id and offset.

    A bin's id is the index of its first item.
    """
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item_index, size in enumerate(sizes):
        best_index = bisect_left(free_spaces, size)
        if best_index == len(free_spaces):
            bin_id, free_space = item_index, capacity
        else:
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_group(
    group: pa.Table, capacity: int, full_threshold: int, max_open_bins: int
) -> pa.Table:
    """Pack one group with best-fit decreasing. ``open_size`` is set on the first item of each bin left open."""
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    sizes = group["size"].to_numpy()
    bins, offsets = best_fit(sizes.tolist(), capacity)
    bin_sizes = np.bincount(bins, sizes, len(items)).astype(np.int64)
    underfull_bins = np.flatnonzero((bin_sizes > 0) & (bin_sizes < full_threshold))
    is_closed = np.ones(len(items), bool)
    is_closed[
        underfull_bins[
            np.argsort(bin_sizes[underfull_bins], kind="stable")[:max_open_bins]
        ]
    ] = False
    return pa.table(
        {
            "group": group["group"],
            "item": items,
            "bin": items[bins],
            "offset": offsets,
            "open_size": pa.array(bin_sizes, mask=is_closed),
        }
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each item's final bin and offset by joining the levels of the merge tree and summing the offsets."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        parent_placements = placements.toDF("bin", "outer_bin", "outer_offset")
        placements = level.join(parent_placements, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + zeroifnull(outer_offset) AS offset",
        )
    return placements
