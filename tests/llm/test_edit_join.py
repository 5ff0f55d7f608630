"""Tests that the exact edit distance join prunes unnecessary work without missing any matches."""

import itertools
import random
import re
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caskline.llm import edit_join
from caskline.llm.edit_distance import (
    passes_histogram_filter,
    char_histogram,
    passes_segment_upper_bound,
    passes_qgram_filter,
)
from caskline.llm.line_dedup import dedupe_lines
from caskline.llm.storage import stored
from tests.llm.support import (
    documents,
    compute_reference_components,
    generate_text,
    table,
)
from tests.support import get_physical_plan


@pytest.fixture
def steps(monkeypatch):
    """Capture the intermediate DataFrames that the join stores, keyed by stage name."""
    dfs_by_stage = defaultdict(list)

    def spy_stored(df, stage, *args):
        dfs_by_stage[stage].append(df)
        return stored(df, stage, *args)

    monkeypatch.setattr(edit_join, "stored", spy_stored)
    return dfs_by_stage


def generate_random_letters(seed, length):
    """Generate a synthetic string of random lowercase letters."""
    return "".join(random.Random(seed).choices(string.ascii_lowercase, k=length))


def apply_random_edits(rng, text, num_edits, alphabet):
    """Return a synthetic variant of ``text`` with ``num_edits`` random substitutions, insertions or deletions."""
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(text) + 1), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def create_edit_distance_df(spark, pairs):
    df = table(spark, pairs, "a string, b string")
    return stored(df.withColumn("distance", F.levenshtein("a", "b")), "pairs")


def create_nodes_df(spark, texts):
    rows = [(i, i, i, text, len(text)) for i, text in enumerate(texts)]
    return table(
        spark, rows, "node long, row long, group long, content string, length int"
    )


def collect_edges(texts):
    return sorted(
        tuple(sorted(edge))
        for edge in edit_join.find_cross_group_edges(texts, 0.9).collect()
    )


def test_each_pass_scans_only_its_length_range_and_skips_hot_key_join(
    spark, monkeypatch, steps
):
    monkeypatch.setattr(edit_join, "_TURN_CHARACTERS", 3000)
    originals = [
        generate_random_letters(length, length) for length in range(20, 300, 10)
    ]
    texts = originals + [text[len(text) // 10 :] for text in originals]
    assert collect_edges(create_nodes_df(spark, texts)) == [
        (i, i + len(originals)) for i in range(len(originals))
    ]

    plans = [get_physical_plan(df) for df in steps["candidates"]]
    assert len(plans) == 3
    assert not any(re.search(r"Join \[row#", plan) for plan in plans)
    min_lengths = [int(re.search(r"length#\d+ >= (\d+)", plan)[1]) for plan in plans]
    assert min_lengths[0] < 20 and 150 < min_lengths[1] < min_lengths[2]


def test_common_suffix_alone_produces_no_candidates(spark, steps):
    texts = [
        generate_random_letters(seed, 90) + generate_random_letters("end", 10)
        for seed in range(100)
    ]
    assert collect_edges(create_nodes_df(spark, texts)) == []
    assert [df.count() for df in steps["candidates"]] == [0]


def test_shared_segment_followed_by_three_edits_produces_no_candidates(spark, steps):
    # Synthetic data: the first segment matches, the second has one typo and the third has one in each half.
    prefix = generate_random_letters("start", 27)
    edited_prefix = "".join(
        "0" if pos in (16, 19, 23) else char for pos, char in enumerate(prefix)
    )
    assert (
        collect_edges(
            create_nodes_df(
                spark,
                [
                    prefix + generate_random_letters(1, 103),
                    edited_prefix + generate_random_letters(2, 103),
                ],
            )
        )
        == []
    )
    assert [df.count() for df in steps["candidates"]] == [0]


def test_finds_all_edges_regardless_of_unchanged_segment_position(spark):
    rng, texts = random.Random(3), set()
    # Synthetic data: use the full edit budget, one edit per segment. A few segments are left unchanged and
    # their edits are moved to the start of the text.
    for length, segment_length in (
        (30, 7),
        (61, 8),
        (100, 9),
        (109, 9),
        (130, 9),
        (300, 9),
    ):
        original, num_segments = (
            generate_random_letters(length, length),
            length // 10 + 1,
        )
        texts.add(original)
        for edit_template, last_unchanged, num_moved in itertools.product(
            ("", "0", "0{}"), range(num_segments), range(3)
        ):
            edited_segments = [
                segment
                for segment in range(num_segments)
                if not last_unchanged - num_moved <= segment <= last_unchanged
            ]
            positions = {
                segment * segment_length + rng.randrange(2, segment_length)
                for segment in edited_segments
            } | set(range(num_segments - 1 - len(edited_segments)))
            texts.add(
                "".join(
                    edit_template.format(char) if pos in positions else char
                    for pos, char in enumerate(original)
                )
            )
    nodes_df = create_nodes_df(spark, sorted(texts))
    join_condition = "a.node < b.node AND levenshtein(a.content, b.content, int(greatest(a.length, b.length) DIV 10)) >= 0"
    expected = (
        nodes_df.alias("a")
        .join(nodes_df.alias("b"), F.expr(join_condition))
        .select("a.node", "b.node")
        .collect()
    )
    assert len(expected) >= len(texts) - 6
    assert collect_edges(nodes_df) == sorted(map(tuple, expected))


def test_histogram_filter_rejects_only_dissimilar_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab1 é日", k=rng.randrange(12))) for _ in range(60)]
    pairs = table(spark, list(itertools.product(texts, repeat=2)), "a string, b string")
    pairs = pairs.union(
        table(spark, [("the " * 50, "and " * 50)], "a string, b string")
    )
    pairs = stored(
        pairs.withColumns(
            {"in_a": char_histogram(pairs.a), "in_b": char_histogram(pairs.b)}
        ),
        "pairs",
    )
    filter_args = pairs.in_a, pairs.in_b, F.length("a") - F.length("b")
    assert (
        pairs.filter(
            ~passes_histogram_filter(*filter_args, F.levenshtein("a", "b"))
        ).collect()
        == []
    )
    assert pairs.filter(~passes_histogram_filter(*filter_args, F.lit(20))).select(
        "a", "b"
    ).collect() == [("the " * 50, "and " * 50)]


def test_segment_upper_bound_accepts_near_duplicates_without_false_positives(spark):
    rng = random.Random(5)
    alphabet = ["a", "é", "è", "©", "日", "旦", "𠀀", "ab ", " "]
    texts = [
        "".join(rng.choices(alphabet[: 1 + seed % 9], k=seed % 150))
        for seed in range(900)
    ]
    pairs = create_edit_distance_df(
        spark,
        [
            (text, apply_random_edits(rng, text, rng.randrange(12), alphabet))
            for text in texts
        ],
    )
    assert (
        pairs.filter(
            passes_segment_upper_bound(pairs.a, pairs.b, pairs.distance - 1)
        ).collect()
        == []
    )

    texts = [generate_text(seed, 200).replace("e", "é") for seed in range(30)]
    near_duplicates = create_edit_distance_df(
        spark, [(text, apply_random_edits(rng, text, 40, "x日")) for text in texts]
    )
    assert (
        near_duplicates.filter(
            ~passes_segment_upper_bound(
                near_duplicates.a, near_duplicates.b, near_duplicates.distance
            )
        ).collect()
        == []
    )


def test_qgram_filter_rejects_only_dissimilar_texts(spark):
    rng = random.Random(6)
    texts = [generate_random_letters(seed, seed % 90) for seed in range(360)]
    similar_pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(8), "01")) for text in texts
    ]
    similar_pairs += [
        (text, text[num_deleted:] + "0" * num_inserted)
        for text in texts[80:90]
        for num_deleted in range(6)
        for num_inserted in range(6)
    ]
    swapped_pair = generate_text(1, 40) + generate_text(2, 40), generate_text(
        2, 40
    ) + generate_text(1, 40)
    pairs = create_edit_distance_df(
        spark, [*similar_pairs, *[(b, a) for a, b in similar_pairs], swapped_pair]
    )
    binary_cols = pairs.a.cast("binary"), pairs.b.cast("binary")
    assert (
        pairs.filter(~passes_qgram_filter(*binary_cols, pairs.distance)).collect() == []
    )
    assert pairs.filter(~passes_qgram_filter(*binary_cols, F.lit(48))).select(
        "a", "b"
    ).collect() == [swapped_pair]


def test_large_near_duplicate_cluster_is_connected_without_verifying_all_pairs(
    spark, steps
):
    # Synthetic data: variants of a boilerplate text with typos in each third, plus some texts that are similar
    # to only one of those variants.
    rng = random.Random(7)
    boilerplate = generate_text("notice", 60).split()

    def add_typos(words, suffix):
        positions = {
            start + offset
            for start in (0, 20, 40)
            for offset in rng.sample(range(8), 4)
        }
        return [
            word + suffix if pos in positions else word
            for pos, word in enumerate(words)
        ]

    variants = [add_typos(boilerplate, str(i % 10)) for i in range(200)]
    variants += [
        add_typos(words, letter * size)
        for words, letter, size in zip(variants, "abcdefghijkl", [3, 5] * 6)
    ]
    texts = [" ".join(words) for words in variants]
    nodes_df = create_nodes_df(spark, texts)
    join_condition = "a.node < b.node AND levenshtein(a.content, b.content, int(greatest(a.length, b.length) DIV 10)) >= 0"
    edges = (
        nodes_df.alias("a")
        .join(nodes_df.alias("b"), F.expr(join_condition))
        .select("a.node", "b.node")
        .collect()
    )
    retained_ids = set(compute_reference_components(range(len(texts)), edges).values())
    assert 1 < len(retained_ids) < 13 and len(edges) > 90 * len(texts)

    assert {
        row.doc_id
        for row in dedupe_lines(documents(spark, texts)).collect()
        if row.text
    } == retained_ids
    num_verified_edges = sum(
        df.count() for stage in steps if stage.endswith("links") for df in steps[stage]
    )
    assert num_verified_edges < 10 * len(texts)
