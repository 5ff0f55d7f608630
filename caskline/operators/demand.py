"""Product demand measures: sales velocity, order sizes and account demand.

All measures are computed in a single pass over the last year's lines. Each line is mapped to its contribution
to every measure. These are aggregated in three stages: by product, quantity and recent customer, where the key
accounts are joined; then by product and quantity, which yields the most common quantity; and finally by
product. Spark prunes the measures that a report does not select.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.aggregates import sum_or_zero
from caskline.functions.columns import alias_columns
from caskline.functions.dates import WEEK, DateRange, days_before
from caskline.functions.numeric import round_half_even
from caskline.functions.text import contains_text
from caskline.operators.cleaning import filter_by_period
from caskline.operators.joins import join_lookup
from caskline.session import materialize
from caskline.settings import PurchasingPolicy

# Maps each rate column (units per week) to the length of its trailing window in weeks.
TRAILING_RATES = {
    "average_movement_month": 4,
    "average_movement_two_month": 8,
    "average_movement_three_month": 12,
    "average_movement_six_month": 24,
    "average_movement_one_year": 52,
}
ROLLING_RATES = (
    "average_movement_month",
    "average_movement_two_month",
    "average_movement_three_month",
)
LAST_YEAR_WEEKS = 4
ORDER_RATE_WEEKS = 8
YEAR_DAYS = 365

RATE_WEEKS = {
    **TRAILING_RATES,
    "average_movement_month_ly": LAST_YEAR_WEEKS,
    "average_orders_week": ORDER_RATE_WEEKS,
}
ACCOUNT_COLUMNS = ("key_account", "chain_line_count", "chain_last_order_date")

# Aggregate expressions for the order size profile, evaluated over a product's per-quantity rows.
_ORDER_SIZE_EXPRS = {
    "most_common_qty_sold": """greatest(0, min_by(qty_sold, struct(-sized_lines, qty_sold))
                                           FILTER (WHERE sized_lines > 0 AND qty_sold IS NOT NULL))""",
    "min_qty_sold": "zeroifnull(min(qty_sold) FILTER (WHERE sized_lines > 0))",
    "sum_qty_sold": "zeroifnull(sum(qty_sold * sized_lines))",
    "account_sprawl": "sum(named_lines)",
    "most_qty_sold": "zeroifnull(max(qty_sold) FILTER (WHERE named_lines > 0))",
    "max_qty_account": "max_by(first_account, qty_sold) FILTER (WHERE named_lines > 0)",
}

# Rollups for the measures that need no per-quantity breakdown. They apply to both lines and partial aggregates.
_ROLLUP_EXPRS = {
    **{
        name: f"sum({name})"
        for name in (*RATE_WEEKS, "key_account", "chain_line_count")
    },
    "chain_last_order_date": "max(chain_last_order_date)",
}


def movement_rates(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute the weekly rates, order frequency and velocity tier of each product with a line in the last year."""
    recent_lines = filter_by_period(
        lines, DateRange.trailing_days(as_of, YEAR_DAYS)
    ).filter("part_code IS NOT NULL")
    sum_exprs = {
        name: F.sum(measure)
        for name, measure in _build_movement_measures(as_of).items()
    }
    return _with_rates(
        recent_lines.groupBy("part_code").agg(*alias_columns(**sum_exprs)), RATE_WEEKS
    )


def compute_order_size_profile(
    lines: DataFrame, as_of: date, policy: PurchasingPolicy
) -> DataFrame:
    """Compute each product's modal, minimum and maximum line quantity, and the customer who ordered the maximum."""
    recent_lines = filter_by_period(
        lines, DateRange.trailing_weeks(as_of, policy.order_size_weeks)
    )
    order_size_lines = recent_lines.filter(_is_order_size_line(as_of, policy)).filter(
        "part_code IS NOT NULL"
    )
    by_customer = order_size_lines.groupBy("part_code", "qty_sold", "customer").agg(
        F.count("*").alias("sized_lines")
    )
    return (
        _aggregate_by_product_quantity(by_customer)
        .groupBy("part_code")
        .agg(*alias_columns(**_ORDER_SIZE_EXPRS))
    )


def compute_account_demand(
    lines: DataFrame,
    as_of: date,
    policy: PurchasingPolicy,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Count each product's recent lines from the key ``accounts`` and from the main chain."""
    recent_lines = filter_account_orders(lines, as_of, policy).filter(
        "part_code IS NOT NULL"
    )
    agg_exprs = alias_columns(**{name: _ROLLUP_EXPRS[name] for name in ACCOUNT_COLUMNS})
    by_customer = recent_lines.withColumns(
        _build_account_measures(F.lit(True), policy)
    ).groupBy("part_code", "customer")
    return (
        _zero_non_key_account_counts(by_customer.agg(*agg_exprs), accounts)
        .groupBy("part_code")
        .agg(*agg_exprs)
    )


def aggregate_demand(
    lines: DataFrame,
    as_of: date,
    policy: PurchasingPolicy,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Aggregate all demand measures by product and line quantity. Streaming input uses a single aggregation."""
    lookback_days = max(
        YEAR_DAYS, 7 * policy.order_size_weeks, 7 * policy.account_weeks
    )
    recent_lines = filter_by_period(
        lines, DateRange.trailing_days(as_of, lookback_days)
    ).filter("part_code IS NOT NULL")
    is_account_order = _is_account_order(as_of, policy)
    is_order_size_line = _is_order_size_line(as_of, policy)
    measures = recent_lines.withColumns(
        {
            **_build_movement_measures(as_of),
            **_build_account_measures(is_account_order, policy),
            "sized_lines": is_order_size_line.cast("int"),
            "customer": F.when(
                is_account_order | is_order_size_line, F.col("customer")
            ),
        }
    )
    if not lines.isStreaming:
        # Pre-aggregate: fixed-width buffers allow a hash aggregate, whereas min(customer) would force a sort aggregate.
        by_customer = measures.groupBy("part_code", "qty_sold", "customer")
        measures = by_customer.agg(
            *alias_columns(sized_lines="sum(sized_lines)", **_ROLLUP_EXPRS)
        )
    return _aggregate_by_product_quantity(
        _zero_non_key_account_counts(measures, accounts), **_ROLLUP_EXPRS
    )


def compute_backtest_demand(
    lines: DataFrame, cutoffs: Sequence[date], policy: PurchasingPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the point-in-time ``weekly_demand`` and the subsequent sales for each cutoff (``as_of``) and product.

    The second DataFrame has one row per sales day within the target cover, with that day's ``units`` and the
    running total ``so_far``. Both are computed from a single pass over the lines.
    """
    lookback_weeks = max(policy.order_size_weeks, ORDER_RATE_WEEKS)
    period = DateRange(
        min(cutoffs) - lookback_weeks * WEEK, max(cutoffs) + policy.target_weeks * WEEK
    )
    is_order_size_line = ~contains_text("salesperson", policy.bill_back_desk)
    daily_sales = materialize(
        filter_by_period(lines, period)
        .filter("part_code IS NOT NULL")
        .groupBy("part_code", "invoice_date", "qty_sold")
        .agg(
            *alias_columns(
                units=sum_or_zero("qty_sold"),
                orders="count(invoice_number)",
                sized_lines=F.count_if(is_order_size_line),
            )
        )
    )
    sales_by_cutoff = daily_sales.withColumn(
        "as_of", F.explode(F.lit(list(cutoffs)))
    ).withColumn("age", F.datediff("as_of", "invoice_date"))
    order_rate = round_half_even(f"sum(orders) / {ORDER_RATE_WEEKS}")
    demand_at_cutoff = (
        sales_by_cutoff.filter(f"age BETWEEN 0 AND {7 * lookback_weeks - 1}")
        .groupBy("as_of", "part_code", "qty_sold")
        .agg(
            *alias_columns(
                sized_lines=sum_or_zero(
                    "sized_lines", f"age < {7 * policy.order_size_weeks}"
                ),
                orders=sum_or_zero("orders", f"age < {7 * ORDER_RATE_WEEKS}"),
            )
        )
        .groupBy("as_of", "part_code")
        .agg(
            (F.expr(_ORDER_SIZE_EXPRS["most_common_qty_sold"]) * order_rate).alias(
                "weekly_demand"
            )
        )
    )
    sales_after_cutoff = (
        sales_by_cutoff.filter(f"-age BETWEEN 1 AND {7 * policy.target_weeks}")
        .groupBy("as_of", "part_code", "invoice_date")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "so_far",
            F.sum("units").over(
                Window.partitionBy("as_of", "part_code").orderBy("invoice_date")
            ),
        )
    )
    return demand_at_cutoff, sales_after_cutoff


def compute_product_demand(demand_by_quantity: DataFrame) -> DataFrame:
    """Roll up to one row per product with its movement rates, order size profile and account demand."""
    return _with_rates(
        demand_by_quantity.groupBy("part_code").agg(
            *alias_columns(**_ROLLUP_EXPRS, **_ORDER_SIZE_EXPRS)
        ),
        RATE_WEEKS,
    )


def compute_tier_history(
    lines: DataFrame, as_of: date, num_reports: int = 52
) -> DataFrame:
    """Compute each product's velocity tier on ``as_of`` and on the preceding weekly report dates.

    Lines are first aggregated by product and week. Each week is then exploded to the few reports whose windows
    include it, so the history is scanned once and the rows per product are bounded by the number of weeks.
    """
    weeks_by_rate = {name: TRAILING_RATES[name] for name in ROLLING_RATES}
    max_weeks = max(weeks_by_rate.values())
    weekly_sales = (
        filter_by_period(
            lines, DateRange.trailing_weeks(as_of, num_reports + max_weeks - 1)
        )
        .filter("part_code IS NOT NULL")
        .groupBy(
            "part_code",
            (days_before(as_of, "invoice_date") / 7).cast("int").alias("weeks_back"),
        )
        .agg(F.sum("qty_sold").alias("units"))
    )
    report_offsets = f"explode(sequence(greatest(weeks_back - {max_weeks - 1}, 0), least(weeks_back, {num_reports - 1})))"
    window_sums = (
        weekly_sales.repartition("part_code")
        .withColumn("report", F.expr(report_offsets))
        .groupBy("part_code", "report")
        .agg(
            *alias_columns(
                **{
                    name: sum_or_zero("units", f"weeks_back < report + {weeks}")
                    for name, weeks in weeks_by_rate.items()
                }
            )
        )
    )
    previous_week_window = (
        Window.partitionBy("part_code").orderBy("report").rangeBetween(1, 1)
    )
    return _with_rates(window_sums, weeks_by_rate).select(
        "part_code",
        F.date_sub(F.lit(as_of), F.expr("7 * report")).alias("as_of"),
        "rolling_average",
        "tier",
        F.max("tier").over(previous_week_window).alias("previous_tier"),
    )


def assign_velocity_tier(rate: str = "rolling_average") -> Column:
    """Bucket a weekly rate into tiers: 1 (fastest) to 5 (slowest), 6 for no movement and 0 for net returns."""
    return F.expr(f"""CASE WHEN {rate} >= 12 THEN 1
                 WHEN {rate} >= 6 THEN 2
                 WHEN {rate} > 3 THEN 3
                 WHEN {rate} >= 1 THEN 4
                 WHEN {rate} > 0 THEN 5
                 WHEN {rate} = 0 THEN 6
                 ELSE 0 END""")


def filter_account_orders(
    lines: DataFrame, as_of: date, policy: PurchasingPolicy
) -> DataFrame:
    """Return the recent lines ordered by accounts, excluding house sales."""
    recent_lines = filter_by_period(
        lines, DateRange.trailing_weeks(as_of, policy.account_weeks)
    )
    return recent_lines.filter(_is_account_order(as_of, policy))


def _is_account_order(as_of: date, policy: PurchasingPolicy) -> Column:
    is_recent = DateRange.trailing_weeks(as_of, policy.account_weeks).contains()
    return is_recent & ~contains_text("salesperson", policy.house_desk)


def _is_order_size_line(as_of: date, policy: PurchasingPolicy) -> Column:
    is_recent = DateRange.trailing_weeks(as_of, policy.order_size_weeks).contains()
    return is_recent & ~contains_text("salesperson", policy.bill_back_desk)


def _build_movement_measures(as_of: date) -> dict[str, Column]:
    windows = {
        name: DateRange.trailing_weeks(as_of, weeks)
        for name, weeks in TRAILING_RATES.items()
    }
    # Last year's rate covers the upcoming weeks, shifted back by one year.
    year_ago = as_of - timedelta(days=YEAR_DAYS)
    windows["average_movement_month_ly"] = DateRange.trailing_weeks(
        year_ago + timedelta(weeks=LAST_YEAR_WEEKS), LAST_YEAR_WEEKS
    )
    measures = {
        name: F.when(window.contains(), F.col("qty_sold"))
        for name, window in windows.items()
    }
    measures["average_orders_week"] = F.when(
        DateRange.trailing_weeks(as_of, ORDER_RATE_WEEKS).contains(),
        F.expr("int(invoice_number IS NOT NULL)"),
    )
    return measures


def _build_account_measures(
    is_account_order: Column, policy: PurchasingPolicy
) -> dict[str, Column]:
    is_chain_order = is_account_order & contains_text(
        "customer", policy.chain_name, ignore_case=True
    )
    return {
        "key_account": is_account_order.cast("int"),
        "chain_line_count": is_chain_order.cast("int"),
        "chain_last_order_date": F.when(is_chain_order, F.col("invoice_date")),
    }


def _zero_non_key_account_counts(
    by_customer: DataFrame, accounts: DataFrame | None
) -> DataFrame:
    """Zero ``key_account`` for customers not in ``accounts``. Batch input is pre-aggregated, so the join is not skewed."""
    if accounts is None:
        return by_customer.withColumn("key_account", F.lit(0))
    flagged = join_lookup(
        by_customer,
        accounts.selectExpr("customer", "true AS is_key"),
        "customer",
        spread_by=None,
    )
    return flagged.withColumn("key_account", F.expr("IF(is_key, key_account, 0)"))


def _aggregate_by_product_quantity(by_customer: DataFrame, **further: str) -> DataFrame:
    return by_customer.groupBy("part_code", "qty_sold").agg(
        *alias_columns(
            sized_lines="sum(sized_lines)",
            named_lines="sum(IF(customer IS NULL, 0, sized_lines))",
            first_account="min(IF(sized_lines > 0, customer, NULL))",
            **further,
        )
    )


def _with_rates(window_sums: DataFrame, weeks_by_rate: dict[str, int]) -> DataFrame:
    """Convert window sums to weekly rates, and add the rolling average and its velocity tier."""
    return (
        window_sums.withColumns(
            {
                name: round_half_even(f"zeroifnull({name}) / {weeks}")
                for name, weeks in weeks_by_rate.items()
            }
        )
        .withColumn(
            "rolling_average",
            round_half_even(f"({' + '.join(ROLLING_RATES)}) / {len(ROLLING_RATES)}"),
        )
        .withColumn("tier", assign_velocity_tier())
    )
