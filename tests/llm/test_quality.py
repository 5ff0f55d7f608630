"""Tests for the quality classifier: gradients, full-text scoring and accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskline.llm import queries
from caskline.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from caskline.llm.quality import (
    TrainingConfig,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(text):
    """Return a synthetic low-quality variant of ``text``."""
    return text.upper().replace(" ", "!! ")


@pytest.mark.parametrize("size", [0, 1, 128, 129, 248, 250])
def test_chunks_cover_every_sliding_window(size):
    text = bytes(range(size))
    chunks, counts = chunk_texts([b"first", text])
    assert counts.sum() == len(chunks) and counts[0] == 1
    assert all(
        any(text[start : start + 9] in chunk.tobytes() for chunk in chunks[1:])
        for start in range(size + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(10)
    network = ByteNetwork(
        *(
            rng.normal(size=param.shape) / 3
            for param in ByteNetwork.untrained(4, 3, 5, rng)
        )
    )
    texts = [generate_text(seed, 90).encode()[:248] for seed in range(3)]
    labels = np.array([1, 0, 1])
    gradients = network.gradients(
        chunk_texts(texts)[0].reshape(3, 2, CHUNK_BYTES), labels, np.ones(3)
    )

    def compute_loss(name, delta):
        scores = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for name, gradient in gradients._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-3
        )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = queries.read_table(spark, sample, "labels")
    scores = queries.quality_scores(spark, sample)
    by_class = scores.filter("held_out").join(labels, "doc_id").groupBy("quality")
    recall_by_class = dict(
        by_class.agg(F.avg(F.expr("int(predicted = quality)"))).collect()
    )
    assert recall_by_class[1] >= 0.98 and recall_by_class[0] >= 0.9

    queries.read_table(spark, sample, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores.collect()
    )


def test_fits_on_dirty_data_and_scores_full_texts(spark):
    texts = [
        (
            make_low_quality_text(generate_text(seed, 60))
            if seed % 2
            else generate_text(seed, 60)
        )
        for seed in range(40)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)]
    labels += [(0, 0), (1, 0), (2, None), (3, 7), (None, 1), (99, 1)]
    corpus = documents(
        spark, [*enumerate(texts), (4, texts[4]), (6, None), (None, "no id")]
    )
    model = fit_quality_model(
        with_conflicting_columns(corpus, "label"),
        table(spark, labels, LABEL_SCHEMA),
        TrainingConfig(steps=100),
    )

    high_quality = generate_text(50, 30_000)
    low_quality = make_low_quality_text(generate_text(51, 30_000))
    df = with_conflicting_columns(
        documents(
            spark,
            [
                low_quality[:5000] + high_quality,
                high_quality[:5000] + low_quality,
                *EDGE_CASE_TEXTS,
            ],
        ),
        "score",
    )
    scores = [row.score for row in score_quality(df, model).orderBy("doc_id").collect()]
    assert (
        scores[0] > 0.9
        and scores[1] < 0.1
        and scores[2] == scores[3]
        and all(0 <= score <= 1 for score in scores)
    )
    assert (
        filter_by_quality(df.filter("doc_id < 2"), model).collect()
        == df.filter("doc_id = 0").collect()
    )
    assert score_quality(df.limit(0), model).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    corpus = documents(spark, ["some text", None])
    model = fit_quality_model(corpus, table(spark, [], LABEL_SCHEMA))
    assert [row.score for row in score_quality(corpus, model).collect()] == [0.5, 0.5]
