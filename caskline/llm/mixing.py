"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis).

Each source is first repeated for as many full epochs as fit in its target. For the remaining partial epoch, each
document gets an exponentially distributed key divided by its quality, and documents are selected in key order
until their cumulative size reaches the rest of the target. All running totals are computed over range partitions,
so neither a very large source nor a very large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.llm.rows import (
    with_passthrough_columns,
    select_one_row_per_document,
    restore_columns,
)
from caskline.llm.storage import stored
from caskline.operators.ordering import with_row_number, with_running_total

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN))).cast("long")


def plain_text_ratio(text: str = "text") -> Column:
    """Return the fraction of non-symbol characters, smoothed to stay above 0, as a quality weight for unscored documents."""
    symbol_count = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s.,']"))
    return 1 - symbol_count / (F.length(text) + 1)


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_sources = with_row_number(
            sources, [F.col("source").asc_nulls_last()], "place"
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("place") - 1) % len(weights)).cast("int"),
        )
        return numbered_sources.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document go into a mix of ``budget_share`` times the corpus size.

    Returns per row ``doc_id``, ``source``, ``text_hash``, ``size`` (word count by default), ``source_size``, the
    source's ``target``, ``copies`` and ``taken`` (``copies * size``). Documents are never split, so a source misses
    its target by at most half a document. Sampling is deterministic given the rows and the ``seed``.

    A null source is treated as a separate source, and a null or negative size as 0. Documents with a null, NaN or
    non-positive quality are sampled last; without ``quality`` all documents have equal weight. Ties are broken by
    ``doc_id``, which may be null. Duplicate rows are counted separately and are adjacent in the sampling order.
    Empty input returns no rows. Other columns are ignored.
    """
    document_sizes = stored(
        documents.select(
            *_document_key_columns(),
            F.greatest(word_count() if size is None else size, F.lit(0))
            .cast("long")
            .alias("size"),
            (F.lit(1) if quality is None else quality).cast("double").alias("quality"),
        ),
        "sizes",
    )
    sources = stored(
        document_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        "sources",
    )
    targets = stored(
        compute_source_targets(weighting(sources), budget_share, max_epochs), "targets"
    )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / 2**52
    sampling_key = F.when(
        F.nanvl("quality", F.lit(0.0)) > 0, -F.log(uniform) / F.col("quality")
    ).otherwise(float("inf"))
    cumulative_sizes = with_running_total(
        document_sizes.withColumn("key", sampling_key),
        "size",
        ["key", "doc_id", "text_hash"],
        "reach",
        ["source"],
    )

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    is_sampled = F.col("reach") - F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    return (
        cumulative_sizes.join(
            targets.withColumnRenamed("source", "name"), F.expr("source <=> name")
        )
        .withColumn("copies", (full_epochs + is_sampled.cast("int")).cast("int"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
            "text_hash",
        )
    )


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess over ``max_epochs`` times a ``source_size``.

    This is water-filling: each source gets the smaller of its limit and ``level * weight``. Sources saturate in
    order of ``limit / weight``, and each one that does raises the level for the rest. The final level is therefore
    the maximum over all prefixes of that order, so no iteration is needed. A source with a null or non-positive
    weight gets a target of 0.
    """
    sources = sources.withColumn("limit", F.col("source_size") * float(max_epochs))
    saturation_order = [F.expr("try_divide(`limit`, weight)"), "source"]
    reverse_order = [saturation_order[0].desc(), F.col("source").desc()]
    running_totals = with_running_total(
        sources.filter("weight > 0"), "`limit`", saturation_order, "limits_so_far"
    )
    running_totals = with_running_total(
        running_totals, "weight", reverse_order, "weight_left"
    )
    budget = sources.agg(F.sum("source_size") * float(budget_share)).scalar()
    levels = running_totals.select(
        ((budget - F.expr("limits_so_far - `limit`")) / F.col("weight_left")).alias(
            "level"
        )
    )
    uncapped_target = levels.agg(F.max("level")).scalar() * F.col("weight")
    target = F.when(F.col("weight") > 0, F.least("limit", uncapped_target)).otherwise(
        0.0
    )
    return sources.select("source", "source_size", target.alias("target"))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as ``plan`` specifies, preserving all its columns.

    Rows with the same id, source and text are treated as one document: an arbitrary one is used for all their copies.
    """
    copy_counts = plan.groupBy(
        F.struct("doc_id", "source", "text_hash").alias("document")
    ).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    rows = with_passthrough_columns(
        documents, document=F.struct(*_document_key_columns())
    )
    sampled_rows = select_one_row_per_document(
        rows, stored(copy_counts.filter("copies > 0"), "copies")
    )
    return restore_columns(
        sampled_rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))),
        documents,
    )


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("text_hash")]
