"""Score products by customer segment sales and decide which to keep in the assortment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import sum_money
from caskline.functions.columns import all_not_null, alias_columns
from caskline.functions.dates import DateRange
from caskline.functions.numeric import safe_divide, round_half_even
from caskline.operators.cleaning import filter_by_period
from caskline.operators.joins import join_lookup
from caskline.operators.ordering import with_percentile_rank
from caskline.operators.scaling import with_min_max_scaled
from caskline.session import materialize
from caskline.settings import SegmentPolicy


def filter_scoring_lines(lines: DataFrame, policy: SegmentPolicy) -> DataFrame:
    """Return the sales lines used for scoring: those since ``policy.first_year`` with a non-null product and customer."""
    return filter_by_period(lines, DateRange.since_year(policy.first_year)).filter(
        all_not_null("customer", "part_code")
    )


def aggregate_segment_sales(purchases: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate the output of ``segmentation.aggregate_purchases`` by product and customer segment."""
    clusters = segments.select("customer", "cluster")
    return (
        join_lookup(
            purchases.filter("part_code IS NOT NULL"),
            clusters,
            "customer",
            spread_by="part_code",
        )
        .groupBy("part_code", "cluster")
        .agg(
            *alias_columns(
                line_count="sum(line_count)",
                total_quantity_sold="sum(units)",
                total_revenue=sum_money("revenue"),
                average_order_value=safe_divide("sum(revenue)", "sum(priced_lines)"),
            )
        )
    )


def compute_weighted_totals(
    segment_sales: DataFrame, policy: SegmentPolicy
) -> DataFrame:
    """Sum the output of ``aggregate_segment_sales`` per product, applying each segment's weight to its revenue."""
    if len(policy.weights) < policy.count:
        raise ValueError(
            f"{policy.count} segments need as many weights, but {len(policy.weights)} are given"
        )
    weight = F.get(F.lit(list(policy.weights)), "cluster")
    return segment_sales.groupBy("part_code").agg(
        *alias_columns(
            total_revenue=sum_money("total_revenue"),
            total_quantity_sold="sum(total_quantity_sold)",
            total_weighted_score=sum_money(F.col("total_revenue") * weight),
        )
    )


def compute_revenue_totals(lines: DataFrame, policy: SegmentPolicy) -> DataFrame:
    """Sum unweighted revenue per product over the lines selected by ``filter_scoring_lines``."""
    return (
        filter_scoring_lines(lines, policy)
        .groupBy("part_code")
        .agg(sum_money("extended_price").alias("total_revenue"))
    )


def with_decision(
    totals: DataFrame, value_col: str, policy: SegmentPolicy
) -> DataFrame:
    """Add each product's percentile rank by ``value_col``, its score from 1 to 10 and the resulting decision."""
    return (
        with_percentile_rank(totals, value_col, "part_code")
        .withColumn(
            "normalized_score", round_half_even(ten_point_score_sql("percentile_rank"))
        )
        .withColumn("decision", decision("normalized_score", policy))
    )


def compute_priority_scores(totals: DataFrame, policy: SegmentPolicy) -> DataFrame:
    """Add a min-max score from 1 to 10 and the percentile-based decision to the output of ``compute_weighted_totals``."""
    scored_df = materialize(with_decision(totals, "total_weighted_score", policy))
    return with_min_max_scaled(scored_df, "total_weighted_score", "share").select(
        *totals.columns,
        round_half_even(ten_point_score_sql("share")).alias("minmax_score"),
        *scored_df.columns[len(totals.columns) :],
    )


def summarize_decisions(scores: DataFrame) -> DataFrame:
    """Return the product count, revenue and score range per decision, sorted by descending product count."""
    summary = scores.groupBy("decision").agg(
        *alias_columns(
            products="count(*)",
            total_revenue=sum_money("total_revenue"),
            lowest_score="min(normalized_score)",
            highest_score="max(normalized_score)",
        )
    )
    return summary.orderBy(F.desc("products"), "decision")


def join_scores_to_listing(listing: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join each product's score and decision to the buyers' listing. Both are null for unsold products."""
    score_cols = ["total_weighted_score", "normalized_score", "decision"]
    return listing.join(
        scores.select("part_code", *score_cols), "part_code", "left"
    ).select(*listing.columns, *score_cols)


def ten_point_score_sql(fraction_col: str) -> str:
    """Return a SQL expression that linearly rescales ``fraction_col`` from [0, 1] to [1, 10]."""
    return f"1 + 9 * {fraction_col}"


def decision(score_col: str, policy: SegmentPolicy) -> Column:
    return F.expr(f"""CASE WHEN {score_col} >= {policy.keep_from} THEN 'Keep'
                 WHEN {score_col} >= {policy.reduce_from} THEN 'Reduce'
                 ELSE 'Discontinue' END""")
