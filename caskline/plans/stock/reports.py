"""Jobs that build the count sheet and other reports on actual and expected inventory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.functions.parsing import parse_code
from caskline.operators import stock
from caskline.operators.products import ASSORTMENTS, build_assortment_flags
from caskline.operators.purchase_orders import sum_open_orders
from caskline.plans.inputs import Inputs, Source
from caskline.settings import DEFAULTS, Settings
from caskline.sources.outputs import OutputStore, OutputTarget

COUNT_SHEET_FILE = "count_sheet.csv"
INVENTORY_TABLE = "inventory_listing"


def inventory_audit_sheet(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Build the count sheet of expected shelf quantities, net of unposted invoices.

    Overwrites the inventory table and the count sheet CSV, which is sorted across part files in warehouse walk order.
    """
    outputs = OutputStore.of(spark, target)
    count_sheet = outputs.replace_table(
        INVENTORY_TABLE, stock.build_count_sheet(_load_reconciled_stock(spark, source))
    )
    outputs.replace(COUNT_SHEET_FILE, count_sheet.orderBy("sheet_line"))
    return count_sheet


def inventory_valuation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value the reconciled on-hand stock at cost on the as-of date."""
    return stock.compute_stock_valuation(
        _load_reconciled_stock(spark, source), settings.as_of
    )


def unposted_quantity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the units per product that are invoiced but not yet posted to inventory."""
    inputs = Inputs.of(spark, source, "invoice_lines", "unposted_invoices")
    return stock.sum_unposted_quantities(inputs.lines, inputs.raw("unposted_invoices"))


def dead_stock_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the stock value of products that no longer sell or have more than a year of supply."""
    inputs = Inputs.of(spark, source, "invoice_lines", "stock_items")
    return stock.find_dead_stock(inputs.lines, inputs.products, settings.as_of)


def key_account_stockouts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find key accounts to contact because a product they recently bought is out of stock."""
    inputs = Inputs.of(
        spark, source, "invoice_lines", "stock_items", "customer_list", "open_pos"
    )
    return stock.key_account_stockouts(
        inputs.lines,
        inputs.products,
        inputs.accounts,
        inputs.open_orders,
        settings.as_of,
        settings.purchasing,
    )


def chain_assortment_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find mismatches between chain assortments, listed products, stock on hand and the main chain's orders."""
    inputs = Inputs.of(
        spark, source, "invoice_lines", "stock_items", "chain_assortments"
    )
    assortments = build_assortment_flags(inputs.raw("chain_assortments"))
    return stock.find_assortment_gaps(
        inputs.lines, inputs.products, assortments, settings.as_of, settings.purchasing
    )


def lookup_list_codes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the occurrences of each parseable code in each manually maintained lookup list."""
    inputs = Inputs.of(
        spark, source, "unposted_invoices", "chain_assortments", "monthly_specials"
    )
    assortments = inputs.raw("chain_assortments")
    lookup_lists = {
        "unposted": (inputs.raw("unposted_invoices"), "invoice_number"),
        "specials": (inputs.raw("monthly_specials"), "part_code"),
        **{
            name: (assortments.filter(F.col("list_name") == chain), "part_code")
            for name, chain in ASSORTMENTS.items()
        },
    }
    code_dfs = [
        df.select(F.lit(name).alias("source"), parse_code(column).alias("code"))
        for name, (df, column) in lookup_lists.items()
    ]
    return (
        reduce(DataFrame.union, code_dfs)
        .dropna()
        .groupBy("source", "code")
        .agg(F.count("*").alias("times_listed"))
    )


def _load_reconciled_stock(spark: SparkSession, source: Source) -> DataFrame:
    inputs = Inputs.of(
        spark, source, "stock_items", "invoice_lines", "unposted_invoices", "open_pos"
    )
    return stock.reconcile_stock(
        inputs.raw("stock_items"),
        unposted_quantity(spark, inputs),
        sum_open_orders(inputs.open_orders),
    )
