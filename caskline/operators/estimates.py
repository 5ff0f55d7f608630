"""Approximate aggregations using sketches, whose size is bounded regardless of the lines per product or vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import all_not_null, alias_columns
from caskline.functions.dates import month_start
from caskline.functions.text import contains_text
from caskline.operators.item_scores import decision, ten_point_score_sql
from caskline.session import materialize
from caskline.settings import PurchasingPolicy, SegmentPolicy

# Theta sketches keep the 2^13 smallest hashes: counts are exact up to that many values, with about 1.1% error beyond.
# Unlike a HyperLogLog estimate, the result does not depend on row order or duplicates.
DISTINCT_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Number of equal-frequency buckets for revenue percentiles.
PERCENTILE_STEPS = 200
# Counters per year in the frequent items sketch. The count error is at most 0.05% of the year's lines.
FREQUENT_ITEMS_MAX_TRACKED = 10_000


def estimate_account_reach(lines: DataFrame, policy: PurchasingPolicy) -> DataFrame:
    """Estimate the number of distinct customers and invoices per product."""
    return (
        _filter_order_lines(lines, policy)
        .groupBy("part_code")
        .agg(
            *alias_columns(
                line_count="count(*)",
                accounts=f"theta_sketch_estimate({_distinct_sketch_sql('customer')})",
                invoices=f"theta_sketch_estimate({_distinct_sketch_sql('invoice_number')})",
            )
        )
    )


def estimate_order_size_quantiles(
    lines: DataFrame, policy: PurchasingPolicy
) -> DataFrame:
    """Estimate each product's p50, p90 and p99 line quantities, which are more robust than its mode and maximum."""
    quantiles_expr = (
        f"approx_percentile(qty_sold, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        _filter_order_lines(lines.filter("qty_sold > 0"), policy)
        .groupBy("part_code")
        .agg(*alias_columns(line_count="count(*)", sizes=quantiles_expr))
        .selectExpr(
            "part_code",
            "line_count",
            "sizes[0] AS qty_p50",
            "sizes[1] AS qty_p90",
            "sizes[2] AS qty_p99",
        )
    )


def estimate_revenue_percentiles(totals: DataFrame, policy: SegmentPolicy) -> DataFrame:
    """Estimate the percentile rank of each product from ``compute_revenue_totals`` without a global sort."""
    totals = materialize(totals)
    probabilities = ", ".join(
        str(step / PERCENTILE_STEPS) for step in range(1, PERCENTILE_STEPS + 1)
    )
    boundaries = totals.selectExpr(
        f"approx_percentile(double(total_revenue), array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return (
        totals.withColumns(
            {"steps": boundaries.scalar(), "revenue": F.expr("double(total_revenue)")}
        )
        .withColumn(
            "steps_reached", F.expr("size(filter(steps, step -> step <= revenue))")
        )
        .selectExpr(
            *totals.columns, f"steps_reached / {PERCENTILE_STEPS} AS percentile_rank"
        )
        .withColumn(
            "decision", decision(ten_point_score_sql("percentile_rank"), policy)
        )
    )


def estimate_frequent_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the products that appear on approximately ``min_share`` or more of a year's lines.

    The threshold is 25% below ``min_share``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    return (
        lines.filter(all_not_null("invoice_date", "part_code"))
        .groupBy(F.year("invoice_date").alias("sales_year"))
        .agg(
            *alias_columns(
                year_lines="count(*)",
                leaders=f"approx_top_k(part_code, {int(2 / threshold)}, {FREQUENT_ITEMS_MAX_TRACKED})",
            )
        )
        .selectExpr(
            "sales_year",
            "inline(leaders) AS (part_code, estimated_lines)",
            "year_lines",
        )
        .filter(f"estimated_lines >= {threshold} * year_lines")
    )


def build_monthly_account_sketches(lines: DataFrame) -> DataFrame:
    """Build a sales line count and a distinct-customer sketch for each vendor and month."""
    return (
        lines.filter(
            "qty_sold > 0 AND vendor_code IS NOT NULL AND customer IS NOT NULL AND invoice_date IS NOT NULL"
        )
        .groupBy("vendor_code", month_start().alias("month_start"))
        .agg(
            *alias_columns(
                line_count="count(*)", customers=_distinct_sketch_sql("customer")
            )
        )
    )


def estimate_active_accounts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each vendor's active accounts per month, per year and overall by merging the monthly sketches."""
    periods_expr = "explode(array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all'))"
    accounts_expr = (
        f"theta_sketch_estimate(theta_union_agg(customers, {DISTINCT_SKETCH_BITS}))"
    )
    return (
        monthly_sketches.withColumn("period", F.expr(periods_expr))
        .groupBy("vendor_code", "period")
        .agg(*alias_columns(line_count="sum(line_count)", accounts=accounts_expr))
    )


def _filter_order_lines(lines: DataFrame, policy: PurchasingPolicy) -> DataFrame:
    return lines.filter(~contains_text("salesperson", policy.bill_back_desk)).filter(
        "part_code IS NOT NULL"
    )


def _distinct_sketch_sql(column: str) -> str:
    # Hash the values first because the sketch ignores empty strings.
    return f"theta_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {DISTINCT_SKETCH_BITS})"
