"""Test token ids, token counts and the token store against the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caskline.llm import queries
from caskline.llm.bit_packing import min_bit_width, pack, unpack
from caskline.llm.encoding import (
    TOKEN_ID_DTYPE,
    Encoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from caskline.llm.token_counts import count_tokens_in_texts, count_tokens
from caskline.llm.token_store import TokenStore, write_token_store
from caskline.llm.transducer import CountingTransducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    get_reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *" \n\t'.!<|a1é日\u00a0\u2003\x85\x1f",
    "  ",
    "'s",
    "'ll",
    "'r",
    "e",
    "the",
    "<|endoftext|>",
    "<|e",
    "aaa",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
)
WORD_TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def machines(path):
    return (
        load_reference_tokenizer(),
        Encoder(read_tokenizer_json(path)),
        CountingTransducer(read_tokenizer_json(path)),
    )


def get_token_ids(row):
    return np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS_STRATEGY, chunk_bytes=st.sampled_from([1, 3, 16, 256]))
def test_encoder_and_transducer_match_reference_for_any_chunk_size(
    machines, texts, chunk_bytes
):
    tokenizer, encoder, transducer = machines
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    utf8_texts = [text.encode() for text in texts]
    ids, offsets = encoder.encode(pa.array(utf8_texts), 2)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        [*token_ids, 2] for token_ids in expected
    ]
    assert count_tokens_in_texts(transducer, utf8_texts, chunk_bytes).tolist() == list(
        map(len, expected)
    )


def test_counts_stay_exact_after_transducer_cache_reset(machines):
    transducer = machines[2]
    texts = [text.encode() for text in EDGE_CASE_TEXTS[1:]]
    counts_before = count_tokens_in_texts(transducer, texts, 7).tolist()
    transducer.forget()
    assert len(transducer) == 1
    assert (
        count_tokens_in_texts(transducer, texts).tolist()
        == counts_before
        == list(map(len, get_reference_token_ids(EDGE_CASE_TEXTS[1:])))
    )


def test_count_tokens_handles_edge_cases_and_preserves_columns_without_shuffle(
    spark, path
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "twice", "twice"]
    documents_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    counts_df = count_tokens(documents_df, path)
    expected = [
        (len((text or "").encode()), len(ids), "own a.b")
        for text, ids in zip(texts, get_reference_token_ids(texts))
    ]
    assert [
        (row.n_bytes, row.n_tokens, row["a.b"]) for row in counts_df.collect()
    ] == expected
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents_df.limit(0), path).collect() == []


def test_non_byte_level_tokenizer_is_rejected_before_any_job_runs(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER))


@given(width=st.integers(1, 32), data=st.data())
def test_pack_and_unpack_round_trip_any_slice(width, data):
    values = data.draw(st.lists(st.integers(0, 2**width - 1), max_size=40))
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    packed = pack(np.array(values, np.uint32), width)
    bitstream = sum(value << index * width for index, value in enumerate(values))
    assert packed == bitstream.to_bytes(-(-len(values) * width // 8), "little")
    assert unpack(packed, width, start, stop).tolist() == values[start:stop]


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [
        min_bit_width(max_value) for max_value in (0, 1, 2, 31_999, 65_535, 65_536)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


@pytest.mark.parametrize(
    "name, end_id, bits",
    [(queries.TOKENIZER_FILE, 2, 16), (WORD_TOKENIZER, 70_000, 17)],
)
def test_token_store_round_trips_documents_and_spans(
    spark, as_if_large, tmp_path, name, end_id, bits
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(2, 5000)], start=-3),
        (99, "twice"),
        (99, "twice"),
    ]
    expected = [
        [*ids, end_id]
        for ids in get_reference_token_ids([text for _, text in rows], name)
    ]
    unordered_df = with_conflicting_columns(
        documents(spark, rows[::-1]), "shard", "origin", "start"
    )
    write_token_store(
        unordered_df,
        str(tmp_path),
        resolve_tokenizer_path(name),
        end_id,
        block_tokens=50,
    )
    store = TokenStore(spark, str(tmp_path))

    stored_rows = store.documents().orderBy("start").collect()
    assert [(row.doc_id, get_token_ids(row)) for row in stored_rows] == [
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected)
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )
    assert sorted(row.doc_id for row in store.documents(between=(2, 4)).collect()) == [
        2,
        3,
        4,
    ]
    corpus = sum(expected, [])
    for start, stop in (
        (3, 1500),
        (len(corpus) - 1, len(corpus) + 9),
        (len(corpus), len(corpus) + 1),
    ):
        assert (
            sum(
                map(get_token_ids, store.span(start, stop).orderBy("start").collect()),
                [],
            )
            == corpus[start:stop]
        )
    for block in spark.read.parquet(f"{tmp_path}/blocks").collect():
        assert (block.bits, len(block.payload)) == (
            bits,
            -(-block.offsets[-1] * bits // 8),
        )


def test_empty_input_writes_empty_store(spark, tmp_path, path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), path, 2)
        .documents()
        .collect()
        == []
    )


def test_queries_match_reference_tokenizer_on_sample(spark, sample):
    rows = queries.read_table(spark, sample, "documents").orderBy("doc_id").collect()
    reference_ids = get_reference_token_ids([row.text for row in rows])
    assert sorted(map(tuple, queries.token_counts(spark, sample).collect())) == [
        (row.doc_id, len(row.text.encode()), len(ids), len(ids) > 1024)
        for row, ids in zip(rows, reference_ids)
    ]
    start_offsets = accumulate((len(ids) + 1 for ids in reference_ids), initial=0)
    assert sorted(map(tuple, queries.stored_token_ids(spark, sample).collect())) == [
        (row.doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        for row, start, ids in zip(rows, start_offsets, reference_ids)
    ]
