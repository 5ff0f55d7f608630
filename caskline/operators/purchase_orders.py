"""Transformations for open purchase orders and purchase order history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.aggregates import (
    as_money_total,
    last_non_null,
    sum_money,
    sum_or_zero,
)
from caskline.functions.columns import alias_columns
from caskline.functions.dates import days_before
from caskline.functions.numeric import divide_with_sentinels
from caskline.functions.parsing import is_blank, parse_code, parse_date
from caskline.operators.joins import join_lookup
from caskline.operators.ordering import forward_fill
from caskline.operators.products import PLACEHOLDER_DATE
from caskline.operators.selection import get_first_per_key

# Fields that the source report populates only on the first line of each order.
HEADER_FIELDS = ("po_number", "po_date", "shipper", "dealer")
# Inclusive upper bound, in days, of each open order age band. Older orders are classified as stale.
AGE_BANDS = {"to_4_weeks": 28, "to_16_weeks": 112, "to_52_weeks": 364}


def parse_open_orders(open_pos: DataFrame, *, date_blanks: bool = False) -> DataFrame:
    """Parse open order lines and drop those without a part code.

    If ``date_blanks`` is set, blank order dates are filled with ``PLACEHOLDER_DATE``.
    """
    order_date = parse_date("date_ordered")
    if date_blanks:
        order_date = F.when(is_blank("date_ordered"), PLACEHOLDER_DATE).otherwise(
            order_date
        )
    parsed_df = open_pos.withColumns(
        {"part_code": parse_code("part_code"), "date_ordered": order_date}
    )
    return parsed_df.filter("part_code IS NOT NULL")


def with_first_open_order(
    products: DataFrame, open_orders: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each product's first open order line, with its case count and cost."""
    order_lines = open_orders.select(
        "row_no", "part_code", "active_po", "date_ordered", "qty_on_order"
    )
    return (
        products.join(
            get_first_per_key(order_lines, "part_code").drop("row_no"), "part_code", how
        )
        .withColumn("qty_on_order", F.zeroifnull("qty_on_order"))
        .withColumns(
            {
                "case_count": divide_with_sentinels("qty_on_order", "case_pack"),
                "po_cost": as_money_total("qty_on_order * cost"),
            }
        )
    )


def sum_open_orders(open_orders: DataFrame) -> DataFrame:
    """Sum the originally ordered units per product across all open orders."""
    return open_orders.groupBy("part_code").agg(
        *alias_columns(
            po_qty=sum_or_zero("qty_on_order"),
            po_lines="count(active_po)",
            product_name=last_non_null("product_name"),
        )
    )


def sum_outstanding_units(open_orders: DataFrame) -> DataFrame:
    """Sum the outstanding units per product as ``on_order``. Over-deliveries do not reduce the total."""
    return open_orders.groupBy("part_code").agg(
        sum_or_zero("outstanding", "outstanding > 0").alias("on_order")
    )


def compute_open_order_aging(
    open_orders: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate outstanding commitments by vendor and age band to identify orders that were never closed."""
    age_days = days_before(as_of, "date_ordered")
    age_band = F.when(age_days.isNull(), "unknown")
    for name, max_days in AGE_BANDS.items():
        age_band = age_band.when(age_days <= max_days, name)
    costs = products.select("part_code", "vendor_code", "cost")
    return (
        join_lookup(open_orders.filter("outstanding > 0"), costs, "part_code", "inner")
        .groupBy("vendor_code", age_band.otherwise("stale").alias("age_band"))
        .agg(
            *alias_columns(
                po_lines="count(*)",
                purchase_orders="count(DISTINCT active_po)",
                units="sum(outstanding)",
                committed_cost=sum_money("outstanding * cost"),
                oldest_order="min(date_ordered)",
            )
        )
    )


def fill_order_history(po_history: DataFrame) -> DataFrame:
    """Forward-fill the header fields of the purchase order history onto each order's lines.

    Dates are parsed after filling, so lines under an unparseable date do not inherit an earlier order's date.
    """
    normalized_df = po_history.withColumns(
        {name: F.expr(f"nullif({name}, '')") for name in HEADER_FIELDS}
    )
    filled_df = forward_fill(normalized_df, HEADER_FIELDS)
    return filled_df.withColumns(
        {"po_date": parse_date("po_date"), "part_code": parse_code("part_code")}
    )


def get_last_purchases(order_history: DataFrame) -> DataFrame:
    """Return the last non-null value of each field per product, in file order, from the forward-filled history."""
    return (
        order_history.filter("part_code IS NOT NULL AND product_name IS NOT NULL")
        .groupBy("part_code")
        .agg(
            *alias_columns(
                last_po=last_non_null("po_number"),
                date_last_po=last_non_null("po_date"),
                last_purchase_qty=last_non_null("qty_ordered"),
                dealer=last_non_null("dealer"),
                shipper=last_non_null("shipper"),
            )
        )
    )


def compute_sell_through(order_history: DataFrame, lines: DataFrame) -> DataFrame:
    """For each product and purchase date, compute the share of ordered units sold before the next purchase.

    Purchases and sales are aggregated into one timeline with a row per product and day. A window over this
    timeline avoids a range join, and each window partition has at most one row per calendar day.
    """
    orders_df = order_history.select(
        "part_code", *alias_columns(day="po_date", is_purchase="true"), "qty_ordered"
    )
    sales_df = lines.select(
        "part_code", *alias_columns(day="invoice_date", is_purchase="false"), "qty_sold"
    )
    timeline_df = (
        orders_df.unionByName(sales_df, allowMissingColumns=True)
        .filter("part_code IS NOT NULL AND day IS NOT NULL")
        .groupBy("part_code", "day")
        .agg(
            *alias_columns(
                is_purchase="bool_or(is_purchase)",
                qty_ordered="sum(qty_ordered)",
                qty_sold="sum(qty_sold)",
            )
        )
    )
    product_window = Window.partitionBy("part_code")
    purchases_df = (
        timeline_df.withColumn(
            "po_date",
            F.expr("max(IF(is_purchase, day, NULL))").over(
                product_window.orderBy("day")
            ),
        )
        .filter("po_date IS NOT NULL")
        .groupBy("part_code", "po_date")
        .agg(
            *alias_columns(
                qty_ordered=sum_or_zero("qty_ordered"),
                units_sold=sum_or_zero("qty_sold"),
            )
        )
    )
    return purchases_df.select(
        "part_code",
        "po_date",
        F.lead("po_date").over(product_window.orderBy("po_date")).alias("next_po_date"),
        "qty_ordered",
        "units_sold",
        *alias_columns(
            sell_through="IF(qty_ordered > 0, units_sold / qty_ordered, NULL)"
        ),
    )
