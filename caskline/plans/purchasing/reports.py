"""Jobs that build the purchasing product listing and a standalone report for each of its components."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caskline.functions.dates import WEEK
from caskline.operators import (
    demand,
    estimates,
    products,
    purchase_orders,
    replenishment,
)
from caskline.plans.inputs import Inputs, Source
from caskline.schemas import VENDOR_STATUS
from caskline.session import materialize, run_concurrently
from caskline.settings import DEFAULTS, Settings, hash_settings
from caskline.sources.outputs import OutputStore, OutputTarget
from caskline.sources.text import read_delimited

log = logging.getLogger(__name__)

LISTING_FILE = "product_listing.csv"
LISTING_TABLE = "purchase_report"
REGISTER_FILE = "vendor_status.csv"

BACKTEST_CUTOFFS = 3

REGISTER_SCHEMA = """
    part_code bigint, product_name string, status string, start_date date, end_date date, vs_notes string
"""
LISTING_SCHEMA = """
    tier int, vendor_code bigint, vendor_name string, priority_score bigint,
    part_code bigint, product_name string, case_pack bigint, category_name string, sub_category_name string,
    location string, total_onhand bigint, cost decimal(18,6), weighted_cost decimal(18,6),
    total_onhand_cost double, price decimal(18,6), margin double, weighted_margin double,
    date_last_sold date, status string, start_date date, end_date date, date_created date, vs_notes string,
    active_po string, date_ordered date, qty_on_order bigint, case_count double,
    purchase_qty bigint, po_cost decimal(38,6),
    weeks_remaining double, weeks_remaining_avg double, weeks_remaining_min double,
    average_movement_month double, average_movement_two_month double, average_movement_three_month double,
    average_movement_six_month double, average_movement_one_year double, average_movement_month_ly double,
    rolling_average double, qty_sold bigint, average_orders_week double, account_sprawl bigint,
    most_common_qty_sold bigint, most_qty_sold bigint, max_qty_account string,
    min_qty_sold bigint, sum_qty_sold bigint,
    key_account bigint, chain_line_count bigint, chain_last_order_date date,
    assortment_a string, assortment_b string,
    date_last_po date, last_po string, last_purchase_qty bigint, dealer string, shipper string,
    order_entry string
"""

_WEEKS_OF_SUPPLY_INPUTS = ("invoice_lines", "stock_items")
_REGISTER_INPUTS = ("stock_items", "vendor_status", "monthly_specials")
_LISTING_INPUTS = (
    "invoice_lines",
    "open_pos",
    "po_history",
    "customer_list",
    "chain_assortments",
    *_REGISTER_INPUTS,
)


def purchase_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
    *,
    merge_register: bool = True,
) -> DataFrame:
    """Build the product listing with reorder quantities, priorities and supporting metrics.

    Overwrites the listing table and the listing CSV read by downstream jobs. Also overwrites the availability
    register; pass ``merge_register=False`` if the caller has just refreshed it.
    """
    inputs = Inputs.of(spark, source, *_LISTING_INPUTS)
    outputs = OutputStore.of(spark, target)
    listing_version = _get_listing_version(inputs, settings)

    def load_register() -> DataFrame:
        if merge_register:
            return vendor_status_register(spark, inputs, settings, outputs)
        return outputs.read(REGISTER_FILE, REGISTER_SCHEMA)

    # These three expensive steps are independent, and each reduces to one row per product.
    register, last_purchases, product_supply = run_concurrently(
        spark,
        [
            load_register,
            lambda: materialize(last_purchase_order(spark, inputs)),
            lambda: materialize(
                _build_product_supply(inputs, settings, inputs.accounts)
            ),
        ],
    )
    listing = replenishment.build_product_listing(
        product_supply,
        open_orders=inputs.open_orders,
        last_purchases=last_purchases,
        assortments=assortment_flags(spark, inputs),
        register=register,
        as_of=settings.as_of,
        policy=settings.purchasing,
    )
    table = outputs.replace_table(
        LISTING_TABLE, listing.selectExpr(*StructType.fromDDL(LISTING_SCHEMA).names)
    )
    outputs.replace(LISTING_FILE, table, label=listing_version)
    return table


def get_or_refresh_listing(
    inputs: Inputs, settings: Settings, outputs: OutputStore
) -> DataFrame:
    """Return the published listing, rebuilding it first if it is missing or stale for these inputs and settings."""
    current_version = outputs.editions(LISTING_FILE).current()
    if current_version is None or current_version.label != _get_listing_version(
        inputs, settings
    ):
        purchase_report(inputs.spark, inputs, settings, outputs)
    return outputs.read(LISTING_FILE, LISTING_SCHEMA)


def load_listed_products(inputs: Inputs, outputs: OutputStore) -> DataFrame:
    """Load products from the published listing if it was built from this inventory, otherwise from the inventory."""
    current_version = outputs.editions(LISTING_FILE).current()
    if current_version is None or not current_version.label.startswith(
        inputs.version("stock_items")
    ):
        log.info(
            "%s has no listing of this inventory, so products are taken from the inventory",
            outputs.folder,
        )
        return inputs.products
    return outputs.read(LISTING_FILE, LISTING_SCHEMA).select(*products.PRODUCT_COLUMNS)


def vendor_status_register(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Merge the month's specials and newly listed products into the availability register and overwrite it.

    Buyers edit the published register, so each run starts from it; ``vendor_status`` seeds the first run.
    An explicit ``vendor_status`` path always takes precedence.
    """
    inputs = Inputs.of(spark, source, *_REGISTER_INPUTS)
    outputs = OutputStore.of(spark, target)
    current_version = outputs.editions(REGISTER_FILE).current()
    if current_version and "vendor_status" not in inputs.paths:
        log.info("Merging into the register published at %s", current_version.path)
        register = read_delimited(
            spark, current_version.path, VENDOR_STATUS, keep_empty_text=True
        )
    else:
        register = inputs.raw("vendor_status")
    return outputs.replace(
        REGISTER_FILE,
        products.merge_status_register(
            register, inputs.raw("monthly_specials"), inputs.products
        ),
    )


def listed_products(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned product master: active, named merchandise, deduplicated by code, with default case packs."""
    return Inputs.of(spark, source).products


def item_margins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each listed product's stock value and its list margin at current and weighted cost."""
    margins = products.with_margins(Inputs.of(spark, source).products)
    return margins.select("part_code", "margin", "weighted_margin", "total_onhand_cost")


def assortment_flags(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag which chain assortments include each product."""
    return products.build_assortment_flags(
        Inputs.of(spark, source).raw("chain_assortments")
    )


def movement_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute velocity tiers and weekly sales rates for five trailing windows and the upcoming month a year ago."""
    return demand.movement_rates(Inputs.of(spark, source).lines, settings.as_of)


def weekly_tier_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a year of weekly velocity tiers to show which products have rising or falling demand."""
    return demand.compute_tier_history(Inputs.of(spark, source).lines, settings.as_of)


def order_size_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's typical, minimum and maximum recent line quantity, and who ordered the maximum."""
    return demand.compute_order_size_profile(
        Inputs.of(spark, source).lines, settings.as_of, settings.purchasing
    )


def approx_order_size_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's median and peak line quantities over the full history."""
    return estimates.estimate_order_size_quantiles(
        Inputs.of(spark, source).lines, settings.purchasing
    )


def key_account_chain_demand(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's recent order frequency for key accounts and the main retail chain."""
    inputs = Inputs.of(spark, source, "invoice_lines", "customer_list")
    return demand.compute_account_demand(
        inputs.lines, settings.as_of, settings.purchasing, inputs.accounts
    )


def weeks_of_supply(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each listed product's weeks of supply at typical, peak and recent demand."""
    return _build_product_supply(
        Inputs.of(spark, source, *_WEEKS_OF_SUPPLY_INPUTS), settings
    ).select(
        "part_code",
        "total_onhand",
        "weekly_demand",
        "weeks_remaining",
        "weeks_remaining_min",
        "weeks_remaining_avg",
        "trend",
    )


def reorder_quantities(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the products to reorder and the units, in whole cases, needed to reach the target weeks of supply."""
    product_supply = _build_product_supply(
        Inputs.of(spark, source, *_WEEKS_OF_SUPPLY_INPUTS), settings
    )
    return replenishment.get_products_to_reorder(
        product_supply, settings.purchasing
    ).select(
        "part_code",
        "vendor_code",
        "product_name",
        "case_pack",
        "total_onhand",
        "weeks_remaining",
        "needed_units",
        "purchase_qty",
    )


def reorder_priority(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the reorder priority score for each listed product."""
    inputs = Inputs.of(spark, source, *_WEEKS_OF_SUPPLY_INPUTS, "customer_list")
    product_supply = _build_product_supply(inputs, settings, inputs.accounts)
    return replenishment.with_priority(product_supply, settings.purchasing).select(
        "part_code", "priority_score"
    )


def reorder_rule_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the reorder rule at past cutoff dates to check whether its targets led to stockouts or overstock."""
    inputs = Inputs.of(spark, source, *_WEEKS_OF_SUPPLY_INPUTS)
    policy = settings.purchasing
    cutoffs = [
        settings.as_of - periods_back * policy.target_weeks * WEEK
        for periods_back in range(BACKTEST_CUTOFFS, 0, -1)
    ]
    demand_before, demand_after = demand.compute_backtest_demand(
        inputs.lines, cutoffs, policy
    )
    return replenishment.backtest_reorder_rule(
        inputs.products, demand_before, demand_after, cutoffs, policy
    )


def vendor_purchase_plan(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build draft purchase orders per vendor, net of stock already on order."""
    inputs = Inputs.of(
        spark, source, *_WEEKS_OF_SUPPLY_INPUTS, "customer_list", "open_pos"
    )
    product_supply = _build_product_supply(inputs, settings, inputs.accounts)
    return replenishment.build_purchase_plan(
        product_supply, inputs.open_orders, settings.purchasing
    )


def open_po_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the open purchase order report, keeping each record's position in the file as ``record_no``."""
    lines = purchase_orders.parse_open_orders(
        Inputs.of(spark, source).raw("open_pos"), date_blanks=True
    )
    return lines.withColumnRenamed("row_no", "record_no")


def open_po_status(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's first open order, as shown in the listing, with its case count and cost."""
    inputs = Inputs.of(spark, source, "stock_items", "open_pos")
    return purchase_orders.with_first_open_order(
        inputs.products, inputs.open_orders, "inner"
    ).select(
        "part_code",
        "active_po",
        "date_ordered",
        "qty_on_order",
        "case_count",
        "po_cost",
    )


def open_po_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the units on order per product across all open purchase orders."""
    return purchase_orders.sum_open_orders(Inputs.of(spark, source).open_orders)


def open_po_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate outstanding purchase commitments by vendor and age."""
    inputs = Inputs.of(spark, source, "stock_items", "open_pos")
    return purchase_orders.compute_open_order_aging(
        inputs.open_orders, inputs.products, settings.as_of
    )


def po_history_fill(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill the header fields of the printed purchase order listing to produce complete rows."""
    return purchase_orders.fill_order_history(
        Inputs.of(spark, source).raw("po_history")
    )


def last_purchase_order(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's most recently listed purchase: PO number, date, quantity, dealer and shipper."""
    return purchase_orders.get_last_purchases(po_history_fill(spark, source))


def purchase_order_sell_through(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the sell-through of each past purchase up to the product's next purchase."""
    inputs = Inputs.of(spark, source, "invoice_lines", "po_history")
    return purchase_orders.compute_sell_through(
        po_history_fill(spark, inputs), inputs.lines
    )


def _get_listing_version(inputs: Inputs, settings: Settings) -> str:
    fingerprint = hash_settings(
        inputs.version(*_LISTING_INPUTS), settings.as_of, settings.purchasing
    )
    return f"{inputs.version('stock_items')}-{fingerprint}"


def _build_product_supply(
    inputs: Inputs, settings: Settings, accounts: DataFrame | None = None
) -> DataFrame:
    demand_aggregates = demand.aggregate_demand(
        inputs.lines, settings.as_of, settings.purchasing, accounts
    )
    return replenishment.with_weeks_of_supply(
        inputs.products, demand.compute_product_demand(demand_aggregates)
    )
