"""Inventory reconciliation, valuation, and stockout and overstock detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import as_money_total, last_non_null, sum_or_zero
from caskline.functions.columns import alias_columns
from caskline.functions.dates import DateRange
from caskline.functions.parsing import parse_code, parse_money
from caskline.operators.demand import compute_account_demand, filter_account_orders
from caskline.operators.joins import join_lookup
from caskline.operators.ordering import with_row_number
from caskline.operators.products import PRICES, with_part_code
from caskline.operators.purchase_orders import sum_outstanding_units
from caskline.operators.sales import get_current_salespeople
from caskline.settings import PurchasingPolicy

_LOCATION_DISPLAY_EXPR = "coalesce(location, 'N/A') AS location"
_ON_HAND_DISPLAY_EXPR = "zeroifnull(total_onhand) AS total_onhand"


def get_unposted_lines(lines: DataFrame, unposted_invoices: DataFrame) -> DataFrame:
    """Return the product lines of invoices not yet posted to inventory, joining on the parsed invoice number."""
    invoice_codes = (
        unposted_invoices.select(parse_code("invoice_number").alias("invoice_code"))
        .dropna()
        .distinct()
    )
    keyed_lines = lines.withColumn("invoice_code", parse_code("invoice_number"))
    return (
        join_lookup(keyed_lines, invoice_codes, "invoice_code", "left_semi")
        .filter("part_code IS NOT NULL")
        .drop("invoice_code")
    )


def sum_unposted_quantities(
    lines: DataFrame, unposted_invoices: DataFrame
) -> DataFrame:
    """Sum the units per product that have been invoiced but are still counted as on hand."""
    return (
        get_unposted_lines(lines, unposted_invoices)
        .groupBy("part_code")
        .agg(
            *alias_columns(
                up_qty=sum_or_zero("qty_sold"),
                line_count="count(*)",
                product_name=last_non_null("product_name"),
                invoice_date=last_non_null("invoice_date"),
            )
        )
    )


def reconcile_stock(
    stock_items: DataFrame, unposted: DataFrame, on_order: DataFrame
) -> DataFrame:
    """Add ``up_qty``, ``po_qty`` and ``real_qty`` to every active inventory row with a product name.

    ``real_qty`` is the on-hand quantity minus unposted sales. Open orders are reported but not added. Unlike the
    product listing, the audit does not deduplicate part codes, since each row is a location to count.
    """
    active_items = with_part_code(
        stock_items.filter("NOT discontinued AND product_name IS NOT NULL")
    )
    pending_quantities = unposted.select("part_code", "up_qty").join(
        on_order.select("part_code", "po_qty"), "part_code", "full"
    )
    return (
        join_lookup(active_items, pending_quantities, "part_code")
        .fillna(0, subset=["up_qty", "po_qty"])
        .withColumn("real_qty", F.expr("zeroifnull(total_onhand) - up_qty"))
    )


def build_count_sheet(stock: DataFrame) -> DataFrame:
    """Number the reconciled stock rows in location order and add two placeholder columns for the physical count."""
    product_columns = [
        "part_code",
        "product_name",
        "vendor_code",
        "vendor_name",
        "case_pack",
    ]
    sheet_rows = stock.select(
        "row_no",
        *product_columns,
        "location",
        "total_onhand",
        "up_qty",
        "po_qty",
        "real_qty",
    )
    sort_keys = [
        F.asc_nulls_last("location"),
        F.asc_nulls_last("total_onhand"),
        "row_no",
    ]
    return with_row_number(sheet_rows, sort_keys, "sheet_line").selectExpr(
        "sheet_line",
        *product_columns,
        _LOCATION_DISPLAY_EXPR,
        _ON_HAND_DISPLAY_EXPR,
        "up_qty",
        "0L AS s_qty",
        "po_qty",
        "real_qty",
        "0L AS count_entry",
    )


def compute_stock_valuation(stock: DataFrame, as_of: date) -> DataFrame:
    """Value the reconciled stock at cost, as a dated snapshot. A null cost gives a null ``total_cost``."""
    return (
        stock.withColumns({name: parse_money(name) for name in PRICES})
        .withColumns(
            {"total_cost": as_money_total("cost * real_qty"), "valued_on": F.lit(as_of)}
        )
        .selectExpr(
            "row_no",
            "part_code",
            "product_name",
            "weighted_cost",
            "total_cost",
            "price",
            "vendor_code",
            "vendor_name",
            "case_pack",
            _LOCATION_DISPLAY_EXPR,
            _ON_HAND_DISPLAY_EXPR,
            "up_qty",
            "po_qty",
            "real_qty",
            "valued_on",
            "cost",
        )
    )


def shelf_stock(unposted: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the remaining stock of each listed product with unposted sales, and flag oversold products."""
    return products.join(
        unposted.select("part_code", "up_qty"), "part_code"
    ).selectExpr(
        "part_code",
        "total_onhand",
        "up_qty",
        "total_onhand - up_qty AS real_qty",
        "total_onhand < up_qty AS oversold",
    )


def find_dead_stock(lines: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Return listed products whose stock exceeds their trailing 52-week sales, with the value of the excess."""
    trailing_year = DateRange.trailing_weeks(as_of, 52)
    sales = (
        lines.filter(DateRange(end=as_of).contains())
        .groupBy("part_code")
        .agg(
            sum_or_zero("qty_sold", trailing_year.contains()).alias("units_52w"),
            F.expr("max(IF(qty_sold > 0, invoice_date, NULL))").alias("last_sale"),
        )
    )
    kind = (
        F.when(F.isnull("last_sale"), "never_sold")
        .when(trailing_year.contains("last_sale"), "overstock")
        .otherwise("dead")
    )
    return (
        products.join(sales, "part_code", "left")
        .fillna(0, subset=["units_52w"])
        .withColumns(
            {
                "kind": kind,
                "excess_units": F.expr("total_onhand - greatest(units_52w, 0)"),
            }
        )
        .filter("excess_units > 0")
        .select(
            "part_code",
            "vendor_code",
            "total_onhand",
            "units_52w",
            "last_sale",
            "kind",
            "excess_units",
            as_money_total("excess_units * weighted_cost").alias("excess_value"),
        )
    )


def key_account_stockouts(
    lines: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
    open_orders: DataFrame,
    as_of: date,
    policy: PurchasingPolicy,
) -> DataFrame:
    """Return a call list of key accounts that recently bought a product that is now out of stock."""
    out_of_stock = (
        products.filter("total_onhand <= 0")
        .join(sum_outstanding_units(open_orders), "part_code", "left")
        .selectExpr("part_code", "zeroifnull(on_order) AS on_order")
    )
    account_salespeople = (
        get_current_salespeople(lines)
        .drop("account_lines")
        .join(accounts, "customer", "left_semi")
    )
    orders = filter_account_orders(lines, as_of, policy).filter("qty_sold > 0")
    affected_orders = join_lookup(
        orders.select("row_no", "customer", "part_code", "invoice_date", "qty_sold"),
        out_of_stock,
        "part_code",
        "inner",
    )
    return (
        join_lookup(
            affected_orders, account_salespeople, "customer", "inner", costly=True
        )
        .groupBy("customer", "part_code", "salesperson", "on_order")
        .agg(*alias_columns(units="sum(qty_sold)", last_order_date="max(invoice_date)"))
        .select(
            "customer",
            "part_code",
            "units",
            "last_order_date",
            "salesperson",
            "on_order",
        )
    )


def find_assortment_gaps(
    lines: DataFrame,
    products: DataFrame,
    assortments: DataFrame,
    as_of: date,
    policy: PurchasingPolicy,
) -> DataFrame:
    """Compare the chains' assortments with the product listing, on-hand stock and the main chain's orders."""
    chain_demand = compute_account_demand(lines, as_of, policy).filter(
        "chain_line_count > 0"
    )
    return (
        assortments.join(chain_demand, "part_code", "full")
        .join(products.select("part_code", "total_onhand"), "part_code", "left")
        .select(
            "part_code",
            *alias_columns(
                on_list_a="assortment_a IS NOT NULL",
                on_list_b="assortment_b IS NOT NULL",
                chain_line_count="zeroifnull(chain_line_count)",
                finding="""CASE WHEN total_onhand IS NULL THEN 'not_listed'
                                WHEN total_onhand <= 0 THEN 'out_of_stock'
                                WHEN assortment_a IS NOT NULL AND chain_line_count IS NULL THEN 'not_ordered'
                                WHEN assortment_a IS NULL AND chain_line_count IS NOT NULL THEN 'off_list'
                                ELSE 'ok' END""",
            ),
        )
    )
