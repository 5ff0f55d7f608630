"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import itertools
import random
import re

from caskline.llm import minhash, queries
from caskline.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from caskline.llm.statements import NEAR_DUPLICATE_DOCUMENTS_SQL
from tests.llm.support import (
    assert_matches_sql,
    documents,
    compute_reference_components,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def deduplicate_brute_force(texts):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            }
        )
    edges = [
        (src, dst)
        for (src, a), (dst, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= 85 * len(a | b)
    ]
    cluster_ids = compute_reference_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_sample_matches_reference_sql(spark, sample):
    result_df = queries.near_duplicate_documents(spark, sample)
    assert_matches_sql(result_df, sample, "documents", NEAR_DUPLICATE_DOCUMENTS_SQL)


def test_clusters_near_threshold_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_POSTINGS", 16)
    monkeypatch.setattr(minhash, "_SHELF_BYTES", 40_000)
    rng = random.Random(5)
    original = generate_text(1, 200)
    passage = generate_text(2, 80)
    long_text = generate_text(3, 20_000)
    texts = [
        replace_words(original, *rng.sample(range(200), 1 + i % 4), word=f"edit{i}")
        for i in range(90)
    ]
    texts += [
        f"{passage} {generate_text(100 + extra_words, extra_words)}"
        for extra_words in range(3, 25)
    ]
    texts += [
        " ".join(generate_text(4, 200).split()[start : start + 100])
        for start in range(0, 60, 6)
    ]
    texts += [
        generate_text(5, 24),
        generate_text(5, 21),
        generate_text(6, 104),
        generate_text(6, 88),
        long_text,
        replace_words(long_text, 5, 15_000),
        *[passage] * 9,
    ]
    texts += [
        None,
        None,
        "",
        " \t",
        "One  two",
        "one\ntwo",
        "one two three",
        "É",
        "é",
        "a\u00a0b",
        "x " * 9,
        "x " * 5,
    ]
    rng.shuffle(texts)
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)).drop("text_hash").collect(),
        deduplicate_brute_force(texts),
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(7, 100)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, replace_words(text, 50)),
        (None, "no id"),
        (3, None),
        (4, None),
    ]
    corpus = with_conflicting_columns(
        documents(spark, rows), "document", "rows", "kept", "node"
    )
    deduped_df = drop_near_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [(1, text), (None, "no id"), (3, None), (4, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_min_collisions_depends_on_miss_rate():
    assert (
        MinHashConfig(miss_rate=1e-9).min_collisions
        < MinHashConfig().min_collisions
        < 0.85 * 128
    )
    assert MinHashConfig(min_similarity=1.0).min_collisions == 128
