"""Helpers for passing text between Spark, Arrow and NumPy as flat byte buffers in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.llm.storage import ship_package

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are a small multiple of a batch's text size, so this bounds Python worker memory.
_MAX_BATCH_TEXT_BYTES = 4 * 2**20


def encode_utf8(name: str) -> Column:
    """Encode a string column as valid UTF-8 bytes. Nulls become empty, and malformed sequences become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).cast("binary")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this package to the executors so it can be imported there."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` bounded by the batch size limit, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), _MAX_BATCH_TEXT_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split record batches to bound the size of the ``text`` column in each."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            yield batch[row_slice]
            # Arrow's memory pool would otherwise retain freed pages that other executor processes may need.
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a concatenated buffer, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: ``arange(size)`` for each size, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )
