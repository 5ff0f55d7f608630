"""On-disk storage for a tokenized corpus, with token ids bit-packed to the minimum width for the vocabulary.

A store is a directory with two tables. Spark writes both, so any storage backend works and task retries do not
produce duplicates.

``blocks``
    One row per run of whole documents, in ascending ``doc_id``. ``payload`` holds their ids in the ``bit_packing``
    format, ``bits`` wide. Document ``doc_ids[i]`` spans values ``offsets[i]`` to ``offsets[i + 1] - 1``.
    The block covers tokens ``block_start`` to ``block_stop - 1`` of its ``shard``, which is one file.
``shards``
    One row per shard, covering tokens ``shard_start`` to ``shard_stop - 1`` of the corpus.

Lookups by document id or token position use Parquet statistics to read only the matching row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caskline.llm.batches import (
    Batches,
    build_binary_array,
    map_batches,
    slice_by_size,
    split_batches,
    encode_utf8,
)
from caskline.llm.bit_packing import min_bit_width, pack, unpack
from caskline.llm.encoding import TOKEN_ID_DTYPE, get_encoder, read_tokenizer_json
from caskline.operators.joins import join_lookup

_BLOCK_SCHEMA = (
    "shard int, block_start long, block_stop long, first_doc long, last_doc long, "
    "bits int, doc_ids array<long>, offsets array<long>, payload binary"
)
_SHARD_SCHEMA = "shard int, shard_start long, shard_stop long"
_BLOCK_FILE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TokenStore:
    """Reader for the store in ``folder``. Token ids are returned as binary columns of ``TOKEN_ID_DTYPE`` values."""

    spark: SparkSession
    folder: str

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Read ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``, optionally for an inclusive id range."""
        blocks = self._table("blocks", _BLOCK_SCHEMA)
        if between:
            blocks = blocks.filter(
                (F.col("last_doc") >= between[0]) & (F.col("first_doc") <= between[1])
            )
        documents = map_batches(
            self._placed(blocks).select(
                "start", "bits", "doc_ids", "offsets", "payload"
            ),
            _unpack_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )
        return (
            documents.filter(F.col("doc_id").between(*between))
            if between
            else documents
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Read corpus tokens ``start`` to ``stop - 1``, as one row of ``start`` and ``ids`` per overlapping block."""
        shards = self._table("shards", _SHARD_SCHEMA).filter(
            (F.col("shard_stop") > start) & (F.col("shard_start") < stop)
        )
        first_shard, last_shard, first_shard_start, last_shard_start = shards.agg(
            F.min("shard"), F.max("shard"), F.min("shard_start"), F.max("shard_start")
        ).first()
        blocks = self._table("blocks", _BLOCK_SCHEMA).filter(
            F.col("shard").between(first_shard, last_shard)
            & (F.col("block_stop") > start - F.lit(last_shard_start).cast("long"))
            & (F.col("block_start") < stop - F.lit(first_shard_start).cast("long"))
        )
        block_ranges = self._placed(blocks).select(
            "start",
            (F.greatest("start", F.lit(start)) - F.col("start")).alias("first"),
            (
                F.least(F.expr("shard_start + block_stop"), F.lit(stop))
                - F.col("start")
            ).alias("stop"),
            "bits",
            "payload",
        )
        return map_batches(
            block_ranges.filter("first < stop"), _unpack_spans, "start long, ids binary"
        )

    def _placed(self, blocks: DataFrame) -> DataFrame:
        joined = join_lookup(
            blocks, self._table("shards", _SHARD_SCHEMA), "shard", spread_by=None
        )
        return joined.withColumn("start", F.expr("shard_start + block_start"))

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def write_token_store(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    block_tokens: int = 2**16,
) -> TokenStore:
    """Tokenize each full ``text``, append ``eos_token_id`` and write the ids to a new store in ``output_dir``.

    Null or empty text yields only the EOS token, and a text longer than ``block_tokens`` gets its own block.
    Every row is written, sorted by ``doc_id`` with nulls first and ties broken by a hash of the text.
    Empty input produces an empty store. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(read_tokenizer_json(tokenizer_path))
    bit_width = min_bit_width(
        max(
            eos_token_id, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values()
        )
    )

    def pack_blocks(batches: Batches) -> Batches:
        encoder = get_encoder(tokenizer_json.value)
        tokens_written = 0
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"], eos_token_id)
            for row_slice in slice_by_size(np.diff(offsets), block_tokens):
                doc_offsets = offsets[row_slice.start : row_slice.stop + 1]
                yield _build_block(
                    batch[row_slice],
                    ids[doc_offsets[0] : doc_offsets[-1]],
                    tokens_written + doc_offsets,
                    bit_width,
                )
            tokens_written += len(ids)

    # Use the input partition id as the last sort key, so that heavily duplicated rows are spread across shards.
    sorted_documents = (
        documents.select(
            F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
        )
        .orderBy("doc_id", F.xxhash64("text"), "origin")
        .select(
            "doc_id",
            encode_utf8("text").alias("text"),
            F.spark_partition_id().alias("shard"),
        )
    )
    map_batches(sorted_documents, pack_blocks, _BLOCK_SCHEMA).write.options(
        **_BLOCK_FILE_OPTIONS
    ).parquet(f"{output_dir}/blocks")
    _compute_shard_ranges(
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{output_dir}/blocks")
    ).write.parquet(f"{output_dir}/shards")
    return TokenStore(spark, output_dir)


def _compute_shard_ranges(blocks: DataFrame) -> DataFrame:
    """Compute each shard's token range. The unpartitioned window holds at most one row per shuffle partition."""
    shard_sizes = blocks.groupBy("shard").agg(F.max("block_stop").alias("size"))
    shard_stop = F.sum("size").over(Window.orderBy("shard"))
    return shard_sizes.select(
        "shard",
        (shard_stop - F.col("size")).alias("shard_start"),
        shard_stop.alias("shard_stop"),
    )


def _build_block(
    documents: pa.RecordBatch, ids: np.ndarray, doc_offsets: np.ndarray, bit_width: int
) -> pa.RecordBatch:
    """Build one row of the ``blocks`` table. ``doc_offsets`` are relative to the start of the shard."""
    doc_ids = documents["doc_id"]
    return pa.record_batch(
        {
            "shard": documents["shard"][:1],
            "block_start": doc_offsets[:1],
            "block_stop": doc_offsets[-1:],
            "first_doc": pa.repeat(pc.min(doc_ids), 1),
            "last_doc": pa.repeat(pc.max(doc_ids), 1),
            "bits": pa.array([bit_width], pa.int32()),
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "offsets": pa.array([doc_offsets - doc_offsets[0]]),
            "payload": [pack(ids, bit_width)],
        }
    )


def _unpack_documents(batches: Batches) -> Batches:
    for batch in batches:
        for start, bit_width, doc_ids, offsets, payload in zip(*batch.columns):
            offsets = offsets.values.to_numpy()
            ids = unpack(payload.as_buffer(), bit_width.as_py(), 0, int(offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_binary_array(
                        ids.astype(TOKEN_ID_DTYPE, copy=False), offsets
                    ),
                }
            )


def _unpack_spans(batches: Batches) -> Batches:
    for batch in batches:
        for block in batch.to_pylist():
            ids = unpack(block["payload"], block["bits"], block["first"], block["stop"])
            yield pa.record_batch(
                {
                    "start": [block["start"] + block["first"]],
                    "ids": [ids.astype(TOKEN_ID_DTYPE).tobytes()],
                }
            )
