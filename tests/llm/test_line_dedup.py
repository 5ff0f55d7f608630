"""Tests for fuzzy line deduplication against hand-computed cases and a brute-force pairwise comparison."""

import itertools
import math
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from caskline.llm import edit_join, line_dedup
from caskline.llm.edit_distance import passes_affix_filter, within_edit_distance
from caskline.llm.line_dedup import dedupe_lines
from caskline.llm.simhash import BLOCK_COLUMNS, compute_fingerprints
from tests.llm.support import (
    documents,
    compute_reference_components,
    generate_text,
    replace_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def get_fingerprint_blocks(spark, lines):
    df = table(
        spark,
        [(line, line.split()) for line in lines],
        "line string, words array<string>",
    )
    return {
        row.line: tuple(row[block] for block in BLOCK_COLUMNS)
        for row in compute_fingerprints(df, ["line"]).collect()
    }


def has_matching_block(left, right):
    return any(a == b for a, b in zip(left, right))


def test_simhash_blocks_are_bitwise_majority_of_word_hashes(spark):
    words = generate_text(1, 32).split()
    hashes = spark.range(1).select(*map(F.xxhash64, map(F.lit, words))).first()
    bits = [offset + bit for offset in (0, 20, 40) for bit in range(12)]

    def bitwise_majority(word_hashes):
        return sum(
            1 << bit
            for bit in bits
            if 2 * sum(word_hash >> bit & 1 for word_hash in word_hashes)
            > len(word_hashes)
        )

    (blocks,) = get_fingerprint_blocks(spark, [" ".join(words)] * 2).values()
    assert blocks == tuple(
        map(bitwise_majority, (hashes, hashes[:10], hashes[10:21], hashes[21:]))
    )


def test_simhash_block_matches_after_one_word_edit_in_short_lines_and_two_in_long_lines(
    spark,
):
    pairs = [
        (generate_text(size, size), [pos])
        for size in (3, 4, 8, 14)
        for pos in range(size)
    ]
    pairs += [
        (generate_text(size, size), positions)
        for size in (15, 22)
        for positions in itertools.combinations(range(size), 2)
    ]
    pairs = [(line, replace_words(line, *positions)) for line, positions in pairs]
    blocks = get_fingerprint_blocks(spark, set(itertools.chain(*pairs)))
    assert all(has_matching_block(blocks[left], blocks[right]) for left, right in pairs)


def test_within_edit_distance_matches_reference(spark):
    rng = random.Random(8)
    alphabet = ["a", "é", "è", "©", "日", "旦", "ab ", " "]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(60)]
    pairs = [(a, b, edit_distance(a, b)) for a, b in itertools.product(texts, repeat=2)]
    over_limit_pairs = [(a, b, distance - 1) for a, b, distance in pairs if distance]
    df = table(spark, pairs + over_limit_pairs, "a string, b string, allowed int")
    assert_same_rows(
        df.filter(within_edit_distance(df.a, df.b, df.allowed)).collect(), pairs
    )


def test_affix_filter_rejects_only_dissimilar_texts(spark):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("aé日", weights=(9, 1, 1), k=rng.randrange(20)))
        for _ in range(60)
    ]
    similar_pairs = [
        (a, b, edit_distance(a, b)) for a, b in itertools.product(texts, repeat=2)
    ]
    passage = generate_text(1, 20)
    affix_a = generate_text(2, 20)[:40]
    affix_b = generate_text(3, 20)[:40]
    dissimilar_pairs = [
        (passage + affix_a, passage + affix_b, 14),
        (affix_a + passage, affix_b + passage, 14),
    ]
    df = table(
        spark, similar_pairs + dissimilar_pairs, "a string, b string, allowed int"
    )
    assert_same_rows(
        df.filter(passes_affix_filter(df.a, df.b, df.allowed)).collect(), similar_pairs
    )


def test_dedupe_lines_matches_hand_computed_results(spark):
    boilerplate = "Subscribe to our newsletter for weekly updates."
    typo_line = boilerplate.replace("newsletter", "newsleter")
    distinct_line = boilerplate.replace("weekly updates", "a free umbrella")
    long_line = generate_text(2, 15_000)
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E3C)))
    cases = [
        (
            5,
            f"{typo_line}\n\n---\n{distinct_line}\nHOME!",
            f"\n---\n{distinct_line}",
            5,
            [0, 4],
        ),
        (
            1,
            f"Home\n{boilerplate}\r\n---\nhome\n",
            f"Home\n{boilerplate}\r\n---\n",
            5,
            [3],
        ),
        (2, boilerplate.upper(), "", 1, [0]),
        (3, None, None, 0, []),
        (4, "", "", 0, []),
        (6, f"{long_line}\n{cjk_line}", f"{long_line}\n{cjk_line}", 2, []),
        (
            7,
            f"{replace_words(long_line, 9, 14_000)}\n{cjk_line[:-1]}x\nno id",
            "",
            3,
            [0, 1, 2],
        ),
        (None, "No id", "No id", 1, []),
        *[(8, "same row\nsame row", "same row", 2, [1])] * 2,
    ]
    corpus = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "document", "removed", "lines"
    )
    deduped_df = dedupe_lines(corpus)
    assert deduped_df.columns == [*corpus.columns, "n_lines", "removed_lines"]
    assert get_physical_plan(deduped_df.filter("text != ''")).count("split(") == 1
    assert_same_rows(
        deduped_df.select(
            "doc_id", "text", "n_lines", "removed_lines", "removed"
        ).collect(),
        [(doc_id, *expected, "own removed") for doc_id, _, *expected in cases],
    )


def test_clusters_in_skewed_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TILE_CHARACTERS", 2500)
    rng, lines = random.Random(6), []
    for seed, size in enumerate((6, 11, 18)):
        variants = [generate_text(seed, size)]
        for _ in range(30):
            word = generate_text(rng.random(), rng.choice((1, 1, 2)))
            variants.append(
                replace_words(rng.choice(variants), rng.randrange(size), word=word)
            )
        lines += variants + variants[:1] * 10
    rng.shuffle(lines)
    distinct_lines = set(lines)
    edges = [
        (lines.index(left), lines.index(right))
        for left, right in itertools.combinations(distinct_lines, 2)
        if 10 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    retained_indices = set(
        compute_reference_components(map(lines.index, lines), edges).values()
    )
    assert 3 < len(retained_indices) < len(distinct_lines) - 20

    deduped_df = dedupe_lines(
        documents(
            spark,
            ["\n".join(lines[start : start + 3]) for start in range(0, len(lines), 3)],
        )
    )
    removed_indices = {
        3 * row.doc_id + line_number
        for row in deduped_df.collect()
        for line_number in row.removed_lines
    }
    assert removed_indices == set(range(len(lines))) - retained_indices


def test_removes_near_duplicates_with_no_matching_simhash_block(spark):
    # Synthetic data: variants with a typo in every tenth character (just within the limit) and with one typo more.
    originals = [generate_text(size, size) for size in (9, 14, 15, 60)]
    within_limit = [
        "".join("é" if pos % 10 == 9 else char for pos, char in enumerate(line))
        for line in originals
    ]
    over_limit = ["ü" + line[1:].replace("é", "ü") for line in within_limit]
    blocks = get_fingerprint_blocks(spark, originals + within_limit)
    assert not any(
        has_matching_block(blocks[left], blocks[right])
        for left, right in zip(originals, within_limit)
    )

    deduped_df = dedupe_lines(
        documents(
            spark, ["\n".join(lines) for lines in (originals, within_limit, over_limit)]
        )
    )
    assert {row.doc_id: row.removed_lines for row in deduped_df.collect()} == {
        0: [],
        1: [0, 1, 2, 3],
        2: [],
    }


@pytest.mark.parametrize("percent", [90, 70])
def test_cross_group_edges_match_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(edit_join, "_TILE_PIECES", 20)
    monkeypatch.setattr(edit_join, "_TURN_CHARACTERS", 8000)
    rng = random.Random(percent)
    alphabet = "abcé日𠀀 "
    texts = set()
    # Synthetic data: random texts with roughly the maximum allowed edits, either scattered or all at one end.
    for length in (1, 4, 9, 10, 11, 19, 20, 30, 41, 59, 80, 90, 100, 150):
        original = rng.choices(alphabet, k=length)
        texts.add("".join(original))
        for (num_deleted, num_inserted), relative_pos in itertools.product(
            [(1, 1), (1, 0), (0, 1)], [0, 1, None, None]
        ):
            variant = list(original)
            for _ in range(length * (100 - percent) // 100 + rng.choice((0, 0, 1))):
                pos = (
                    rng.randrange(len(variant))
                    if relative_pos is None
                    else relative_pos * (len(variant) - num_deleted)
                )
                variant[pos : pos + num_deleted] = rng.choices(alphabet, k=num_inserted)
            texts.add("".join(variant))
    rows = [
        (i, i, i // 2, text, len(text)) for i, text in enumerate(sorted(texts - {""}))
    ]
    expected = [
        (src, dst)
        for (src, _, src_group, a, m), (
            dst,
            _,
            dst_group,
            b,
            n,
        ) in itertools.combinations(rows, 2)
        if src_group != dst_group
        and abs(m - n) <= (max_edits := max(m, n) * (100 - percent) // 100)
        if edit_distance(a, b) <= max_edits
    ]
    assert len(expected) > 100

    nodes_df = table(
        spark, rows, "node long, row long, group long, content string, length int"
    )
    edges = edit_join.find_cross_group_edges(nodes_df, percent / 100)
    assert sorted(tuple(sorted(edge)) for edge in edges.collect()) == expected


def test_shared_boilerplate_keeps_all_edges_without_candidate_explosion(
    spark, monkeypatch
):
    original_stored = edit_join.stored
    candidate_counts = []

    def spy_stored(df, stage, *args):
        result = original_stored(df, stage, *args)
        if stage.startswith("candidate"):
            candidate_counts.append(result.count())
        return result

    monkeypatch.setattr(edit_join, "stored", spy_stored)
    # Synthetic data: unrelated words with a boilerplate prefix or suffix, plus variants with one typo or typos throughout.
    texts = [
        f"{generate_text('first', 20)[:80]} {generate_text(seed, 20)[: 36 + seed % 9]}"
        for seed in range(160)
    ]
    texts += [
        f"{generate_text(seed, 20)[: 36 + seed % 9]} {generate_text('last', 20)[:80]}"
        for seed in range(160, 320)
    ]
    originals = texts[::16]
    texts += [text[:60] + "日" + text[60:] for text in originals]
    for edit_template, text in itertools.product(("", "é", "{}ж"), originals):
        texts.append(
            "".join(
                edit_template.format(char) if pos % 15 == 7 else char
                for pos, char in enumerate(text)
            )
        )
    rows = [(i, i, i, text, len(text)) for i, text in enumerate(texts)]
    nodes_df = table(
        spark, rows, "node long, row long, group long, content string, length int"
    )
    join_condition = "a.node < b.node AND levenshtein(a.content, b.content, int(greatest(a.length, b.length) DIV 10)) >= 0"
    expected = (
        nodes_df.alias("a")
        .join(nodes_df.alias("b"), F.expr(join_condition))
        .select("a.node", "b.node")
        .collect()
    )
    assert len(expected) >= 4 * len(originals)

    edges = edit_join.find_cross_group_edges(nodes_df, 0.9)
    assert sorted(tuple(sorted(edge)) for edge in edges.collect()) == sorted(
        map(tuple, expected)
    )
    # Only the 30 variants of each boilerplate that have typos throughout may still be compared pairwise.
    assert 0 < max(candidate_counts) < len(texts) + 2 * math.comb(30, 2)


def test_lines_are_normalised_only_once(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def spy_parquet(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    ansi_enabled = spark.conf.get("spark.sql.ansi.enabled")
    variants = [
        "one two é3",
        " One,two\tÉ3 ",
        "one  two - é3!",
        "(one) .two. é3",
        " ",
        "--",
        "onetwoé3",
    ]
    (deduped_row,) = dedupe_lines(documents(spark, ["\n".join(variants)])).collect()
    assert deduped_row.removed_lines == [1, 2, 3]
    assert sum("lower(" in plan for plan in plans) == 1
    assert spark.conf.get("spark.sql.ansi.enabled") == ansi_enabled


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []
