"""Reorder quantities, priority scores, purchase plans and the product listing for buyers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import as_money_total, sum_money, sum_or_zero
from caskline.functions.columns import alias_columns
from caskline.functions.numeric import (
    POSITIVE_INF_SENTINEL,
    cases_to_cover,
    divide_with_sentinels,
    round_half_even,
)
from caskline.operators.demand import assign_velocity_tier
from caskline.operators.joins import join_all, join_lookup
from caskline.operators.ordering import with_row_number
from caskline.operators.products import with_margins
from caskline.operators.purchase_orders import (
    sum_outstanding_units,
    with_first_open_order,
)
from caskline.settings import PurchasingPolicy

# Priority score for a product that key accounts buy and that has zero weeks of supply.
STOCK_OUT_PRIORITY = 100
# Priority formula constants: points per unit of weight, offset added to the weeks of supply, weeks of supply
# equivalent to one order, and the scale factor applied to the weighted mean.
PRIORITY_POINTS = 10
PRIORITY_COVER_OFFSET = 10
PRIORITY_COVER_WEEKS = 16
PRIORITY_SCALE = 15


def with_weeks_of_supply(products: DataFrame, demand: DataFrame) -> DataFrame:
    """Join listed products to the output of ``compute_product_demand`` and add weeks-of-supply estimates.

    ``weeks_remaining`` assumes the typical order size, ``weeks_remaining_min`` the largest recent order and
    ``weeks_remaining_avg`` the sales rate of the last four weeks. ``trend`` is ``+`` if the recent rate
    depletes the stock sooner than typical demand and ``-`` if later.
    """

    def weeks_of_supply(weekly_units: str) -> Column:
        return round_half_even(divide_with_sentinels("total_onhand", weekly_units))

    zero_demand_weeks = F.expr(
        f"IF(total_onhand < 0, double({POSITIVE_INF_SENTINEL}), 0)"
    )
    return (
        products.join(demand, "part_code", "left")
        .fillna(0, subset=[name for name in demand.columns if name != "part_code"])
        .withColumns(
            {
                "tier": assign_velocity_tier(),
                "weekly_demand": F.expr("most_common_qty_sold * average_orders_week"),
            }
        )
        .withColumns(
            {
                "weeks_remaining": weeks_of_supply("weekly_demand"),
                "weeks_remaining_min": weeks_of_supply(
                    "most_qty_sold * average_orders_week"
                ),
                "weeks_remaining_avg": F.when(
                    F.expr("weekly_demand = 0"), zero_demand_weeks
                ).otherwise(weeks_of_supply("average_movement_month")),
            }
        )
        .withColumn(
            "trend",
            F.expr("""CASE WHEN weeks_remaining < weeks_remaining_avg THEN '-'
                        WHEN weeks_remaining > weeks_remaining_avg THEN '+' END"""),
        )
    )


def with_order_quantity(inventory: DataFrame, policy: PurchasingPolicy) -> DataFrame:
    """Add ``needed_units`` to reach the target weeks of supply, and ``purchase_qty``, rounded up to whole cases.

    Stock on order is not counted. Negative weeks of supply indicate a booking error, so nothing is ordered.
    """
    target = policy.target_weeks
    needed_sql = f"IF(weeks_remaining BETWEEN 0 AND {target}, rint(weekly_demand * ({target} - weeks_remaining)), 0)"
    return inventory.withColumn(
        "needed_units", F.expr(f"bigint({needed_sql})")
    ).withColumn(
        "purchase_qty",
        F.zeroifnull(cases_to_cover("needed_units") * F.col("case_pack")),
    )


def with_priority(inventory: DataFrame, policy: PurchasingPolicy) -> DataFrame:
    """Add ``priority_score``, a weighted mean of order frequency, key-account lines, sprawl and weeks of supply."""
    factors = (
        "average_orders_week",
        "key_account",
        "account_sprawl",
        f"({PRIORITY_COVER_OFFSET} + weeks_remaining_avg) / {PRIORITY_COVER_WEEKS}",
    )
    weights = [weight * PRIORITY_POINTS for weight in policy.priority_weights]
    weighted_sum = " + ".join(
        f"double({weight}) * ({factor})"
        for weight, factor in zip(weights, factors, strict=True)
    )
    score = f"""CASE WHEN weeks_remaining = 0 AND key_account > 0 THEN {STOCK_OUT_PRIORITY}
                     WHEN weeks_remaining < 0 THEN 0
                     WHEN average_movement_month = 0 THEN weeks_remaining_avg
                     ELSE rint(({weighted_sum}) / double({sum(weights)}) * {PRIORITY_SCALE}) END"""
    return inventory.withColumn("priority_score", F.expr(f"bigint({score})"))


def get_products_to_reorder(
    inventory: DataFrame, policy: PurchasingPolicy
) -> DataFrame:
    """Return the products from ``with_weeks_of_supply`` that need an order of at least one case."""
    return with_order_quantity(inventory, policy).filter("purchase_qty > 0")


def build_product_listing(
    inventory: DataFrame,
    *,
    open_orders: DataFrame,
    last_purchases: DataFrame,
    assortments: DataFrame,
    register: DataFrame,
    as_of: date,
    policy: PurchasingPolicy,
) -> DataFrame:
    """Build the buyers' product listing from the output of ``with_weeks_of_supply``.

    Each lookup is reduced to one row per product before it is joined, which avoids key skew and join fan-out.
    """
    scored = with_margins(with_priority(with_order_quantity(inventory, policy), policy))
    lookups = [last_purchases, assortments, register.drop("product_name")]
    return join_all(
        with_first_open_order(scored, open_orders), lookups, "part_code"
    ).withColumns(
        {
            "status": F.ifnull("status", "trend"),
            "start_date": F.ifnull("start_date", F.lit(as_of)),
            "end_date": F.ifnull("end_date", F.lit(as_of)),
            "last_purchase_qty": F.zeroifnull("last_purchase_qty"),
            "qty_sold": F.col("sum_qty_sold"),
            "order_entry": F.lit(""),
        }
    )


def build_purchase_plan(
    inventory: DataFrame, open_orders: DataFrame, policy: PurchasingPolicy
) -> DataFrame:
    """Build draft purchase orders per vendor, net of stock on order, with lines costed and numbered by priority."""
    orders = (
        with_priority(get_products_to_reorder(inventory, policy), policy)
        .join(sum_outstanding_units(open_orders), "part_code", "left")
        .withColumn("on_order", F.zeroifnull("on_order"))
        .withColumn("order_cases", cases_to_cover("needed_units - on_order"))
        .filter("order_cases > 0")
        .select(
            "part_code",
            "vendor_code",
            "priority_score",
            "needed_units",
            "on_order",
            *alias_columns(order_qty="order_cases * case_pack"),
            "order_cases",
            *alias_columns(line_cost=as_money_total("order_cases * case_pack * cost")),
        )
    )
    numbered = with_row_number(
        orders,
        [F.desc("priority_score"), "part_code"],
        "order_line",
        within=["vendor_code"],
    )
    totals = numbered.groupBy("vendor_code").agg(
        sum_money("line_cost").alias("vendor_total")
    )
    return join_lookup(
        numbered, totals, "vendor_code", spread_by="part_code"
    ).selectExpr(
        "part_code",
        "vendor_code",
        "int(order_line) AS order_line",
        *orders.columns[2:],
        "vendor_total",
    )


def backtest_reorder_rule(
    products: DataFrame,
    prior_demand: DataFrame,
    actuals: DataFrame,
    cutoffs: Sequence[date],
    policy: PurchasingPolicy,
) -> DataFrame:
    """Compare what the reorder rule would have bought from zero stock at each cutoff with actual demand.

    ``prior_demand`` and ``actuals`` are the demand before and after each cutoff, from ``compute_backtest_demand``.
    """
    candidates = (
        products.select(
            "part_code",
            "case_pack",
            "date_created",
            F.explode(F.lit(list(cutoffs))).alias("as_of"),
        )
        .filter("case_pack > 0 AND date_created <= as_of")
        .join(prior_demand, ["as_of", "part_code"], "left")
        .withColumns(
            {
                "weekly_demand": F.zeroifnull("weekly_demand"),
                "weeks_remaining": F.lit(0),
            }
        )
    )
    return (
        with_order_quantity(candidates, policy)
        .join(actuals, ["as_of", "part_code"], "left")
        .groupBy(
            "as_of",
            "part_code",
            "weekly_demand",
            F.col("purchase_qty").alias("target_units"),
        )
        .agg(
            *alias_columns(
                actual_units=sum_or_zero("units"),
                stockout_date="min(IF(so_far > purchase_qty, invoice_date, NULL))",
            )
        )
        .withColumn("units_left", F.expr("target_units - actual_units"))
    )
