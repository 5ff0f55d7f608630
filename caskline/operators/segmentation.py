"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.functions.aggregates import sum_money, sum_or_zero
from caskline.functions.columns import alias_columns
from caskline.functions.dates import DateRange, days_before
from caskline.functions.numeric import safe_divide
from caskline.operators.cleaning import apply_code_policy, filter_by_period
from caskline.operators.kmeans import (
    TOLERANCE,
    Clustering,
    compute_cluster_means,
    fit_kmeans,
    find_nearest_centre,
    refine_clusters,
)
from caskline.operators.ordering import with_row_number
from caskline.operators.scaling import ColumnStats, compute_column_stats
from caskline.operators.subtotals import count_lines_sql, count_priced_lines_sql
from caskline.session import materialize

# Maps each customer feature to its z-score column.
Z_SCORE_COLUMNS = {
    "purchase_frequency": "z_frequency",
    "average_order_value": "z_order_value",
    "total_spent": "z_total_spent",
    "recency": "z_recency",
}
FEATURES = tuple(Z_SCORE_COLUMNS)

MODEL_SCHEMA = "feature string, mean double, deviation double, centres array<double>"
_CURVE_SCHEMA = pa.schema(
    {
        "k": pa.int32(),
        "inertia": pa.float64(),
        "smallest_segment": pa.int64(),
        "elbow_depth": pa.float64(),
        "silhouette": pa.float64(),
        "chosen": pa.bool_(),
    }
)


def customer_features(lines: DataFrame, period: DateRange, as_of: date) -> DataFrame:
    """Compute each customer's line count, mean line value, spend and recency in days. Supports streaming input."""
    return _totals_to_features(_sum_purchases(lines, period, "customer"), as_of)


def aggregate_purchases(lines: DataFrame, period: DateRange) -> DataFrame:
    """Aggregate purchases by customer and product, as input for both customer features and product scoring."""
    return _sum_purchases(lines, period, "customer", "part_code")


def build_features_from_purchases(purchases: DataFrame, as_of: date) -> DataFrame:
    """Build the same features as ``customer_features`` from the output of ``aggregate_purchases``."""
    sums = {name: f"sum({name})" for name in ("line_count", "priced_lines", "revenue")}
    return _totals_to_features(
        purchases.groupBy("customer").agg(
            *alias_columns(**sums, last_date="max(last_date)")
        ),
        as_of,
    )


def with_z_scores(
    features: DataFrame, stats: Mapping[str, ColumnStats] | None = None
) -> DataFrame:
    """Add a z-score column for each feature, using ``stats`` if given or else statistics computed from the input."""
    stats = stats or compute_column_stats(features, FEATURES)
    return features.withColumns(
        {
            z_col: stats[feature].z_score(feature)
            for feature, z_col in Z_SCORE_COLUMNS.items()
        }
    )


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling statistics and cluster centres, with segments numbered by descending mean spend.

    Fitting scans the features several times, so they should be stored or materialized.
    """

    spreads: Mapping[str, ColumnStats]
    centres: np.ndarray

    @classmethod
    def empty(cls) -> SegmentModel:
        """Return a model with no centres, which assigns a null segment to every customer."""
        return cls(
            dict.fromkeys(FEATURES, ColumnStats(0.0, 0.0)), np.empty((0, len(FEATURES)))
        )

    @classmethod
    def fit(cls, features: DataFrame, count: int, seed: int) -> SegmentModel:
        stats = compute_column_stats(features, FEATURES)
        clusterings = fit_kmeans(
            _select_scaled_features(features, stats), [count], seed
        )
        return (
            cls(stats, _sort_centres_by_spend_desc(clusterings[0]))
            if clusterings
            else cls.empty()
        )

    def adapted_to(self, features: DataFrame) -> SegmentModel:
        """Refit on updated features with a warm start: rescale the current centres and iterate to convergence."""
        stats = compute_column_stats(features, FEATURES)
        old_mean, old_stddev = np.array(
            [self.spreads[feature] for feature in FEATURES]
        ).T
        mean, stddev = np.array([stats[feature] for feature in FEATURES]).T
        offsets = self.centres * old_stddev + old_mean - mean
        initial_centres = np.divide(
            offsets, stddev, out=np.zeros_like(offsets), where=stddev > 0
        )
        (clustering,) = refine_clusters(
            _select_scaled_features(features, stats), [initial_centres], TOLERANCE
        )
        return SegmentModel(stats, _sort_centres_by_spend_desc(clustering))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``cluster``, the segment with the nearest centre."""
        return self.score(features).select(*features.columns, "cluster")

    def score(self, features: DataFrame) -> DataFrame:
        """Add z-scores based on this model's scaling statistics, and the nearest ``cluster``."""
        nearest = find_nearest_centre(list(Z_SCORE_COLUMNS.values()), self.centres)
        return with_z_scores(features, self.spreads).withColumn("cluster", nearest)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per feature, using ``MODEL_SCHEMA``."""
        rows = [
            {
                "feature": feature,
                **self.spreads[feature]._asdict(),
                "centres": coordinates,
            }
            for feature, coordinates in zip(FEATURES, self.centres.T)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows), MODEL_SCHEMA).coalesce(
            1
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> SegmentModel:
        rows = {row.feature: row for row in table.head(len(FEATURES))}
        stats = {
            feature: ColumnStats(rows[feature].mean, rows[feature].deviation)
            for feature in FEATURES
        }
        return cls(stats, np.array([rows[feature].centres for feature in FEATURES]).T)


def evaluate_segment_counts(features: DataFrame, max_k: int, seed: int) -> DataFrame:
    """Evaluate k-means for each k from 1 to ``max_k`` and flag the best number of segments.

    ``elbow_depth`` is how far the inertia lies below the straight line between the endpoints of the elbow
    curve, as a fraction of the inertia at k = 1. The ``chosen`` k maximizes the product of that depth
    and the ``silhouette``, which favours a k near the elbow with well-separated segments.
    """
    clusterings = fit_kmeans(
        _select_scaled_features(features), range(1, max_k + 1), seed
    )
    inertia = np.array([clustering.inertia for clustering in clusterings])
    rows = []
    if clusterings:
        elbow_depth = (np.linspace(inertia[0], inertia[-1], len(inertia)) - inertia) / (
            inertia[0] or 1
        )
        best_index = np.argmax(
            elbow_depth * [clustering.silhouette for clustering in clusterings]
        )
        rows = [
            {
                "k": i + 1,
                "inertia": clustering.inertia,
                "smallest_segment": clustering.sizes.min(),
                "elbow_depth": elbow_depth[i],
                "silhouette": clustering.silhouette,
                "chosen": i == best_index,
            }
            for i, clustering in enumerate(clusterings)
        ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _CURVE_SCHEMA)
    )


def cluster_from_spend_bands(features: DataFrame, count: int) -> DataFrame:
    """Run deterministic k-means, initialized from ``count`` equal-sized bands of customers by descending spend.

    Each cluster keeps the index of its initial band.
    """
    scaled = materialize(
        with_z_scores(features).select(
            "customer", "total_spent", *Z_SCORE_COLUMNS.values()
        )
    )
    banded = with_row_number(
        scaled, [F.desc("total_spent"), "customer"], "place"
    ).selectExpr(
        *Z_SCORE_COLUMNS.values(),
        f"{count} * (place - 1) DIV {max(scaled.count(), 1)} AS band",
    )
    (clustering,) = refine_clusters(
        scaled.select(*Z_SCORE_COLUMNS.values()),
        [compute_cluster_means(banded, "band", count)],
    )
    nearest = find_nearest_centre(list(Z_SCORE_COLUMNS.values()), clustering.centres)
    return scaled.select("customer", nearest.alias("cluster")).withColumn(
        "cluster_size",
        F.get(F.lit(clustering.sizes.tolist()), "cluster").cast("bigint"),
    )


def profile_segments(segments: DataFrame) -> DataFrame:
    """Compute the customer count and the mean of each unscaled feature per segment."""
    means = {feature: f"avg(double({feature}))" for feature in FEATURES}
    means["total_spent"] = safe_divide("sum(total_spent)", "count(*)")
    return segments.groupBy("cluster").agg(
        *alias_columns(customers="count(*)", **means)
    )


def compute_segment_migration(
    model: SegmentModel, current_features: DataFrame, prior_features: DataFrame
) -> DataFrame:
    """Assign segments for two periods with the same model, to show which customers moved, are new or lapsed."""
    current = model.assign(current_features).selectExpr(
        "customer", "total_spent AS current_spent", "cluster AS current_cluster"
    )
    prior = model.assign(prior_features).selectExpr(
        "customer", "total_spent AS prior_spent", "cluster AS prior_cluster"
    )
    return current.join(prior, "customer", "full").selectExpr(
        "customer",
        "CASE WHEN prior_spent IS NULL THEN 'new' WHEN current_spent IS NULL THEN 'lapsed' ELSE 'both' END AS presence",
        "current_spent",
        "prior_spent",
        "current_cluster",
        "prior_cluster",
    )


def _sum_purchases(lines: DataFrame, period: DateRange, *keys: str) -> DataFrame:
    return (
        apply_code_policy(filter_by_period(lines, period), "purchasing")
        .filter("customer IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *alias_columns(
                line_count=count_lines_sql(lines),
                priced_lines=count_priced_lines_sql(lines),
                units=sum_or_zero("qty_sold"),
                revenue=sum_money("extended_price"),
                last_date="max(invoice_date)",
            )
        )
    )


def _totals_to_features(totals: DataFrame, as_of: date) -> DataFrame:
    return totals.select(
        "customer",
        *alias_columns(
            purchase_frequency="line_count",
            average_order_value=safe_divide("revenue", "priced_lines"),
            total_spent="revenue",
            recency=days_before(as_of, "last_date"),
        ),
    )


def _select_scaled_features(
    features: DataFrame, stats: Mapping[str, ColumnStats] | None = None
) -> DataFrame:
    return with_z_scores(features, stats).select(*Z_SCORE_COLUMNS.values())


def _sort_centres_by_spend_desc(clustering: Clustering) -> np.ndarray:
    non_empty = np.flatnonzero(clustering.sizes)
    mean_spend = clustering.means[non_empty, FEATURES.index("total_spent")]
    return clustering.centres[non_empty[np.argsort(-mean_spend, kind="stable")]]
