"""Compute exact token counts without materializing the tokens.

Texts are split into fixed-size chunks at arbitrary byte boundaries, and the compiled tokenizer is vectorized over
all chunks. Each chunk yields a map from its possible entry states to an exit state and a token count. Map
composition is associative, so a parallel prefix scan gives the cumulative count at every chunk.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.llm.batches import sizes_to_offsets, slice_texts, encode_utf8
from caskline.llm.encoding import read_tokenizer_json
from caskline.llm.storage import ship_package
from caskline.llm.transducer import (
    END_OF_TEXT,
    START_STATE,
    CountingTransducer,
    parse_bpe_definition,
)

_CHUNK_BYTES = 256
# The transducer resynchronizes at each word boundary, so this much context nearly always gives the correct state.
_CONTEXT_BYTES = 24
# A worker clears its compiled states above this limit, which bounds its memory to about 400 MB.
_MAX_STATES = 1_000_000


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, matching the byte-level BPE tokenizer library's count.

    No special tokens are added, and a special token string in the text counts as one token. Null or empty text gets
    0 for both. Rows are counted independently without a shuffle, so duplicates, ties and other nulls have no effect
    and empty input returns no rows. Other columns are preserved unless an output column overwrites them.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(read_tokenizer_json(tokenizer_path))
    parse_bpe_definition(tokenizer_json.value)

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        transducer = _get_transducer(tokenizer_json.value)
        return pa.array(
            np.concatenate(
                [
                    count_tokens_in_texts(transducer, texts[row_slice].to_pylist())
                    for row_slice in slice_texts(texts)
                ]
            )
        )

    return documents.withColumns(
        {
            "n_bytes": F.octet_length(encode_utf8("text")).cast("long"),
            "n_tokens": count_tokens_udf(encode_utf8("text")),
        }
    )


def count_tokens_in_texts(
    transducer: CountingTransducer, texts: list[bytes], chunk_bytes: int = _CHUNK_BYTES
) -> np.ndarray:
    """Return the number of tokens in each UTF-8 text."""
    if len(transducer) > _MAX_STATES:
        transducer.forget()
    chunk_counts = [len(text) // chunk_bytes + 1 for text in texts]
    padded = b"".join(
        text.ljust(count * chunk_bytes, bytes([END_OF_TEXT]))
        for text, count in zip(texts, chunk_counts)
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, chunk_bytes).T.copy()
    cumulative_counts = _prefix_scan(*_build_state_maps(transducer, chunks))
    return np.diff(cumulative_counts[sizes_to_offsets(chunk_counts)[1:] - 1], prepend=0)


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and candidate entry state, return the index of the next chunk's entry state and the token count.

    A chunk's first candidate is predicted from the preceding bytes. The previous chunk's exit states are then added
    until all maps compose. The first chunk starts in ``START_STATE``, so the correct path is always included.
    """
    num_chunks = chunks.shape[1]
    entry_states = np.full(num_chunks, START_STATE)
    entry_states[1:] = transducer.run(entry_states[1:], chunks[-_CONTEXT_BYTES:, :-1])[
        0
    ]
    candidates, successors, counts = [], [], []
    while len(active := np.flatnonzero(entry_states >= 0)):
        exit_states = np.full(num_chunks, -1)
        token_counts = np.zeros(num_chunks, np.int64)
        exit_states[active], token_counts[active] = transducer.run(
            entry_states[active], chunks.take(active, axis=1)
        )
        candidates.append(entry_states)
        entry_states = np.concatenate([[-1], exit_states[:-1]])
        matches = np.array(candidates) == entry_states
        is_new = (entry_states >= 0) & ~matches.any(axis=0)
        successors.append(
            np.roll(np.where(is_new, len(candidates), matches.argmax(axis=0)), -1)
        )
        counts.append(token_counts)
        entry_states = np.where(is_new, entry_states, -1)
    return np.stack(successors, axis=1), np.stack(counts, axis=1)


def _prefix_scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk. Each pass doubles the chunks a map covers."""
    stride = 1
    while stride < len(successors):
        prev_successors = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prev_successors, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], prev_successors, axis=1
        )
        stride *= 2
    return counts[:, 0]


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> CountingTransducer:
    """Return the worker's cached transducer, so that compiled states are reused across tasks."""
    return CountingTransducer(definition)
