"""Jobs that segment this year's customers and score products by their sales to high-value segments."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.functions.dates import DateRange
from caskline.operators import estimates, item_scores, segmentation
from caskline.operators.segmentation import MODEL_SCHEMA, SegmentModel
from caskline.operators.selection import get_top_rows, value_counts
from caskline.plans.inputs import Inputs, Source
from caskline.plans.purchasing.reports import get_or_refresh_listing
from caskline.session import materialize, run_concurrently
from caskline.settings import DEFAULTS, Settings
from caskline.sources.outputs import OutputStore, OutputTarget

log = logging.getLogger(__name__)

CUSTOMER_FEATURES_FILE = "customer_features.csv"
CUSTOMER_SEGMENTS_FILE = "customer_segments.csv"
SEGMENT_MODEL_TABLE = "segment_model"
SCORED_LISTING_FILE = "scored_product_listing.csv"


class FittedSegments(NamedTuple):
    """Materialized customer features and the model fitted to them."""

    features: DataFrame
    model: SegmentModel


def customer_rfm(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Overwrite the CSV of each customer's frequency, mean line value, spend and recency."""
    return OutputStore.of(spark, target).replace(
        CUSTOMER_FEATURES_FILE, _build_features(Inputs.of(spark, source), settings)
    )


def customer_rfm_standardized(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize the four customer features as z-scores for clustering."""
    features = materialize(_build_features(Inputs.of(spark, source), settings))
    return segmentation.with_z_scores(features).select(
        "customer", *segmentation.Z_SCORE_COLUMNS.values()
    )


def customer_segmentation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
    *,
    fitted: FittedSegments | None = None,
) -> DataFrame:
    """Overwrite the CSV of customers and their k-means segments. Segment 0 has the highest spend."""
    segments = _assign_segments(Inputs.of(spark, source), settings, fitted)
    return OutputStore.of(spark, target).replace(CUSTOMER_SEGMENTS_FILE, segments)


def fit_segments(inputs: Inputs, settings: Settings) -> FittedSegments:
    """Fit the segment model. Jobs with the same lines and settings can reuse the result via ``fitted``."""
    features = materialize(_build_features(inputs, settings))
    return FittedSegments(features, _fit_model(features, settings))


def segment_feature_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's standardized features and segment, to show what distinguishes the segments."""
    features = materialize(_build_features(Inputs.of(spark, source), settings))
    return (
        _fit_model(features, settings)
        .score(features)
        .select("customer", *segmentation.Z_SCORE_COLUMNS.values(), "cluster")
    )


def segment_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's size and mean feature values."""
    return segmentation.profile_segments(
        _assign_segments(Inputs.of(spark, source), settings)
    )


def choose_segment_count(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute evaluation metrics for each candidate segment count and flag the best one as chosen."""
    features = materialize(_build_features(Inputs.of(spark, source), settings))
    return segmentation.evaluate_segment_counts(
        features, settings.segments.largest_count, settings.segments.seed
    )


def segment_elbow_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inertia (within-cluster sum of squared errors) for each segment count."""
    return choose_segment_count(spark, source, settings).select("k", "inertia")


def reproducible_segments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customers deterministically, initializing from equal spend bands instead of a random seed."""
    features = materialize(_build_features(Inputs.of(spark, source), settings))
    return segmentation.cluster_from_spend_bands(features, settings.segments.count)


def segment_migration(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Save this year's segment model and apply it, without refitting, to the same period last year."""
    inputs = Inputs.of(spark, source)
    outputs = OutputStore.of(spark, target)
    policy = settings.segments
    current_features = materialize(_build_features(inputs, settings))
    outputs.replace(
        SEGMENT_MODEL_TABLE, _fit_model(current_features, settings).to_table(spark)
    )
    prior_period = DateRange(
        DateRange.since_year(policy.first_year).start, settings.as_of
    ).year_earlier()
    prior_features = segmentation.customer_features(
        inputs.lines, prior_period, prior_period.end
    )
    return segmentation.compute_segment_migration(
        load_segment_model(outputs), current_features, prior_features
    )


def load_segment_model(outputs: OutputStore) -> SegmentModel:
    """Load the most recently saved segment model."""
    return SegmentModel.from_table(outputs.read(SEGMENT_MODEL_TABLE, MODEL_SCHEMA))


def item_segment_sales(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    model: SegmentModel | None = None,
) -> DataFrame:
    """Aggregate sales by product and customer segment."""
    period = DateRange.since_year(settings.segments.first_year)
    purchases = materialize(
        segmentation.aggregate_purchases(Inputs.of(spark, source).lines, period)
    )
    features = segmentation.build_features_from_purchases(purchases, settings.as_of)
    if model is None:
        features = materialize(features)
        model = _fit_model(features, settings)
    return item_scores.aggregate_segment_sales(purchases, model.assign(features))


def item_priority_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each sold product from 1 to 10 by segment-weighted revenue and add a keep-or-reduce decision."""
    scores = item_scores.compute_priority_scores(
        _load_weighted_totals(spark, source, settings), settings.segments
    )
    log.info(
        "Products by decision: %s", dict(value_counts(scores, "decision").collect())
    )
    return scores


def assortment_decision_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the product count, revenue and score range for each keep-or-reduce decision."""
    totals = _load_weighted_totals(spark, source, settings)
    return item_scores.summarize_decisions(
        item_scores.with_decision(totals, "total_weighted_score", settings.segments)
    )


def top_priority_items(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five products by segment-weighted score."""
    sort_order = [F.desc("total_weighted_score"), F.asc("part_code")]
    return get_top_rows(
        _load_weighted_totals(spark, source, settings), sort_order, 5, "score_rank"
    ).select(
        "score_rank",
        "part_code",
        "total_weighted_score",
        "total_revenue",
        "total_quantity_sold",
    )


def scored_product_listing(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
    *,
    fitted: FittedSegments | None = None,
) -> DataFrame:
    """Overwrite the CSV of the product listing joined with each product's score and keep-or-reduce decision.

    Segmentation and scoring use the same lines, so every customer has a segment. The published listing
    is reused if it was built from these inputs and settings, and is rebuilt first otherwise.
    """
    inputs = Inputs.of(spark, source)
    outputs = OutputStore.of(spark, target)

    def score_products() -> DataFrame:
        totals = _load_weighted_totals(
            spark, inputs, settings, fitted.model if fitted else None
        )
        return item_scores.with_decision(
            totals, "total_weighted_score", settings.segments
        )

    listing, scores = run_concurrently(
        spark,
        [lambda: get_or_refresh_listing(inputs, settings, outputs), score_products],
    )
    return outputs.replace(
        SCORED_LISTING_FILE, item_scores.join_scores_to_listing(listing, scores)
    )


def revenue_assortment_decisions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute baseline keep-or-reduce decisions from revenue alone, without a segment model."""
    totals = item_scores.compute_revenue_totals(
        Inputs.of(spark, source).lines, settings.segments
    )
    return item_scores.with_decision(totals, "total_revenue", settings.segments)


def approx_revenue_percentiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue-based decisions from approximate percentiles, for catalogs too large to sort cheaply."""
    totals = item_scores.compute_revenue_totals(
        Inputs.of(spark, source).lines, settings.segments
    )
    return estimates.estimate_revenue_percentiles(totals, settings.segments)


def _build_features(inputs: Inputs, settings: Settings) -> DataFrame:
    period = DateRange.since_year(settings.segments.first_year)
    return segmentation.customer_features(inputs.lines, period, settings.as_of)


def _assign_segments(
    inputs: Inputs, settings: Settings, fitted: FittedSegments | None = None
) -> DataFrame:
    features, model = fitted or fit_segments(inputs, settings)
    return model.assign(features)


def _fit_model(features: DataFrame, settings: Settings) -> SegmentModel:
    return SegmentModel.fit(features, settings.segments.count, settings.segments.seed)


def _load_weighted_totals(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    model: SegmentModel | None = None,
) -> DataFrame:
    return item_scores.compute_weighted_totals(
        item_segment_sales(spark, source, settings, model=model), settings.segments
    )
