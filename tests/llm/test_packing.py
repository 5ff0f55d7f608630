"""Tests for document chunking and sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np

from caskline.llm import queries
from caskline.llm.encoding import TOKEN_ID_DTYPE, resolve_tokenizer_path
from caskline.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
    table,
    with_conflicting_columns,
)


def get_sequence_lengths(chunks, capacity):
    """Return the length of each sequence, asserting that its chunks are contiguous and fit within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.length)):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def create_lengths_df(spark, lengths):
    return table(spark, [(length,) for length in lengths], "length long")


def test_best_fit_picks_fullest_bin_with_enough_space():
    assert best_fit([5, 7, 3, 5, 10], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])


def test_partial_bins_are_tree_merged_across_groups(spark):
    packed = pack_chunks(
        create_lengths_df(spark, [1] * 64), 100, group_size=4, fan_in=4
    ).collect()
    assert get_sequence_lengths(packed, 100) == [64]


def test_grouped_packing_is_close_to_lower_bound(spark, as_if_large):
    lengths = random.Random(1).choices(range(1, 70), k=3000)
    packed = pack_chunks(
        create_lengths_df(spark, lengths), 100, group_size=100
    ).collect()
    assert Counter(chunk.length for chunk in packed) == Counter(lengths)
    assert len(get_sequence_lengths(packed, 100)) <= 1.02 * sum(lengths) / 100


def test_keeps_all_unmergeable_bins_when_few_reach_next_merge_level(spark):
    assert (
        get_sequence_lengths(
            pack_chunks(
                create_lengths_df(spark, [60] * 200), 100, group_size=32
            ).collect(),
            100,
        )
        == [60] * 200
    )


def test_handles_edge_case_lengths_and_preserves_extra_columns(spark):
    chunks = with_conflicting_columns(
        create_lengths_df(spark, [None, -1, 11, 0, 10]), "item", "size", "bin", "offset"
    )
    packed = {row.length: row for row in pack_chunks(chunks, 10).collect()}
    assert [packed[length].offset for length in (None, -1, 11, 10, 0)] == [
        None,
        None,
        None,
        0,
        10,
    ]
    assert {(row.item, row.bin, row["a.b"]) for row in packed.values()} == {
        ("own item", "own bin", "own a.b")
    }
    assert queries.build_packing_plan(documents(spark, [])).collect() == []


def test_sequences_contain_all_input_tokens(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 3000), " a" * 63, " a" * 64, " a" * 127]
    rows = [*enumerate(texts), (None, "no id"), (4, "word")]
    chunks = tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(queries.TOKENIZER_FILE), 2, 64
    )
    packed = pack_chunks(chunks, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed.collect()
    )
    expected = Counter()
    for (doc_id, _), token_ids in zip(
        rows, get_reference_token_ids([text for _, text in rows])
    ):
        for chunk_index, stop in enumerate(reversed(range(len(token_ids) + 1, 0, -64))):
            expected[
                doc_id,
                chunk_index,
                max(stop - 64, 0),
                (*token_ids, 2)[max(stop - 64, 0) : stop],
            ] += 1
    assert actual == expected


def test_sample_sequence_count_is_close_to_lower_bound(spark, sample):
    sequence_lengths = get_sequence_lengths(
        queries.packed_sequences(spark, sample).collect(), 1024
    )
    assert len(sequence_lengths) <= 1.04 * sum(sequence_lengths) / 1024
