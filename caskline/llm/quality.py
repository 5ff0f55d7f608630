"""Document quality classifier: train a byte-level network on labelled documents, then score each full text."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.llm.batches import (
    Batches,
    map_batches,
    sizes_to_offsets,
    split_batches,
    slice_texts,
    encode_utf8,
)
from caskline.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from caskline.llm.storage import ship_package, stored

# Adam's default decay rates (beta1, beta2) for the first and second moment estimates.
_MOMENTUM, _SMOOTHING = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Training samples at most ``sample_size`` labelled documents and at most ``chunks_per_document`` evenly spaced
    chunks from each. The defaults cap the training set at 16 MB, regardless of corpus size.
    """

    sample_size: int = 4096
    chunks_per_document: int = 32
    filters: int = 32
    filter_width: int = 5
    hidden: int = 32
    steps: int = 1600
    documents_per_step: int = 48
    chunks_per_step: int = 3
    learning_rate: float = 0.01
    filter_learning_rate: float = 0.004
    weight_decay: float = 0.05
    seed: int = 0


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a binary classifier to predict ``labels.quality`` from document ``text`` alone, joined on ``doc_id``.

    Labels that are null, not 0 or 1, conflicting or without a matching document are ignored. Documents are
    deduplicated by id. If there are no valid labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = stored(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(config.sample_size),
        "training-labels",
    )

    def sample_chunks(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            chunks, chunk_counts = chunk_texts(batch["text"].to_pylist())
            sample_indices = (
                np.linspace(
                    start, stop - 1, min(stop - start, config.chunks_per_document)
                )
                .round()
                .astype(int)
                for start, stop in pairwise(sizes_to_offsets(chunk_counts))
            )
            yield batch.drop_columns("text").append_column(
                "chunks", [chunks[indices].tobytes() for indices in sample_indices]
            )

    texts = documents.select("doc_id", encode_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.select(F.xxhash64("doc_id").alias("place"), "label", "text")
    examples = map_batches(
        texts, sample_chunks, "place long, label double, chunks binary"
    )
    examples = (
        examples.groupBy("place", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("place")
    )
    chunks = [
        np.frombuffer(data, np.uint8).reshape(-1, CHUNK_BYTES)
        for data in examples["chunks"].to_pylist()
    ]
    return train_network(chunks, examples["label"].to_numpy().astype(int), config)


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the full ``text`` has quality 1.

    Null text is scored as empty. Rows are scored independently without a shuffle, so duplicates, ties and other
    nulls have no effect and empty input returns no rows. An existing ``score`` is overwritten; other columns are kept.
    """
    return documents.withColumn("score", _score_column(documents, model))


def filter_by_quality(
    documents: DataFrame, model: ByteNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with the schema unchanged."""
    return documents.filter(_score_column(documents, model) >= min_score)


def train_network(
    examples: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ByteNetwork:
    """Train the network with Adam on mini-batches of randomly sampled chunks.

    Sampling is class-balanced so that the minority class is seen often enough, and importance weights restore the
    true class proportions so that the scores stay calibrated. Updates are scaled per layer rather than per weight,
    and filters use a lower learning rate; otherwise the model would overfit a few labels through rare bytes.
    """
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(
        config.filters, config.filter_width, config.hidden, rng
    )
    if not examples:
        return network
    chunks = np.concatenate(examples)
    chunk_counts = np.array(list(map(len, examples)))
    network = network.centred_on(chunks[:: max(1, len(chunks) // 200)])
    offsets = sizes_to_offsets(chunk_counts)
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(set(labels)))
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    minibatches = rng.choice(
        len(labels), (config.steps, config.documents_per_step), p=sampling_probs
    )
    for step, doc_indices in enumerate(minibatches, start=1):
        chunk_indices = offsets[doc_indices, None] + rng.integers(
            chunk_counts[doc_indices, None],
            size=(len(doc_indices), config.chunks_per_step),
        )
        gradients = network.gradients(
            chunks[chunk_indices],
            labels[doc_indices],
            1 / (sampling_probs[doc_indices] * len(labels) * len(doc_indices)),
        )
        for weight, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (np.mean(gradient**2) - second_moment)
            update = (
                first_moment
                / (1 - _MOMENTUM**step)
                / (np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-8)
            )
            learning_rate = (
                config.filter_learning_rate
                if weight is network.filters
                else config.learning_rate
            )
            weight -= (
                learning_rate
                * (1 - (step - 1) / config.steps)
                * (update + config.weight_decay * weight)
            )
    return network


def _score_column(documents: DataFrame, model: ByteNetwork) -> Column:
    ship_package(documents.sparkSession)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(texts[row_slice].to_pylist())
                    for row_slice in slice_texts(texts)
                ]
            )
        )

    return score_udf(encode_utf8("text"))
