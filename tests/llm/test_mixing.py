"""Tests for source mixing: targets against an iterative redistribution reference, and the sampling guarantees."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caskline.llm import queries
from caskline.llm.mixing import apply_mix, plan_mix, weights_by_name
from tests.llm.support import generate_text, table, with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(plan, rows):
    expected_sizes = Counter(
        (doc_id, source, len(re.findall(r"[^ \t-\r]+", text or "")))
        for doc_id, source, text in rows
    )
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == expected_sizes
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    totals = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(totals).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == totals[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // totals[source] if totals[source] else 0
        assert all(
            epochs <= row.copies <= min(epochs + 1, 3)
            and row.taken == row.copies * row.size
            for row in source_rows
        )


def test_sample_mix_meets_source_targets(spark, sample):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "source", "text")
        .collect()
    )
    assert_valid_mix(queries.source_mix(spark, sample).collect(), rows)


def test_mix_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", None, "z"], [40, 1, 10, 5, 3, 8, 20], k=300
    )
    rows = [
        (doc_id, source, generate_text(doc_id, rng.randint(1, 30)))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (300, "void", None),
        (301, "void", " \n"),
        (None, "a", "no\u00a0id here"),
        (302, "z", generate_text(0, 5000)),
    ]
    rows += [(303, "B", "same row")] * 2
    corpus = with_conflicting_columns(
        table(spark, rows, SCHEMA), "size", "key", "copies", "target", "document"
    )
    plan = queries.build_mix_plan(corpus)
    assert_valid_mix(plan.collect(), rows)
    assert Counter(plan.collect()) == Counter(
        queries.build_mix_plan(corpus.repartition(5, "text")).collect()
    )

    mixed_df = apply_mix(corpus, plan)
    expected = Counter()
    for row in plan.collect():
        expected[row.doc_id] += row.copies
    assert mixed_df.columns == corpus.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_higher_quality_documents_are_sampled_more_often(spark):
    corpus = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id < 2997, 'web', 'unwanted') AS source", "'x' AS text"
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")
    plan = plan_mix(
        corpus, weights_by_name({"web": 1}), quality=quality, budget_share=0.1
    )
    plan = plan.filter("copies > 0").collect()
    sampled_counts = Counter(row.doc_id % 3 for row in plan)
    assert len(plan) == 300 and {row.source for row in plan} == {"web"}
    assert 2.5 < sampled_counts[0] / sampled_counts[1] < 5 and sampled_counts[2] == 0


def test_empty_input_returns_no_rows(spark):
    corpus = table(spark, [], SCHEMA)
    assert apply_mix(corpus, queries.build_mix_plan(corpus)).collect() == []
