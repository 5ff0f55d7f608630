"""Jobs that report sales by customer, product and salesperson, with year-over-year comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.functions.dates import DateRange
from caskline.operators import baskets, estimates, sales
from caskline.operators.subtotals import Subtotals
from caskline.plans.inputs import Inputs, Source
from caskline.plans.invoices.reports import merge_exports, read_merged_history
from caskline.settings import DEFAULTS, Settings
from caskline.sources.outputs import OutputStore, OutputTarget

SALES_TABLE = "sales_invoice"
SCORECARD_TABLE = "customer_scorecard"
ACCOUNT_SKETCHES_TABLE = "vendor_month_summaries"


def sales_invoice_fact(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
    *,
    subtotals: Subtotals | None = None,
) -> DataFrame:
    """Overwrite the sales fact table, attributing each customer's history to their current salesperson."""
    fact = sales.build_sales_fact(
        Inputs.of(spark, source).spread_lines,
        subtotals.by_account if subtotals else None,
    )
    return OutputStore.of(spark, target).replace_table(SALES_TABLE, fact)


def customer_sales_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
    *,
    subtotals: Subtotals | None = None,
) -> DataFrame:
    """Overwrite the scorecard comparing each customer's revenue this year and month with the prior year."""
    lines = subtotals.by_account if subtotals else Inputs.of(spark, source).lines
    scorecard = sales.build_customer_scorecard(lines, settings.as_of)
    return OutputStore.of(spark, target).replace_table(SCORECARD_TABLE, scorecard)


def merged_history_scorecard(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Upsert the exports into the stored history and rebuild the customer scorecard from the result.

    The job is idempotent: a new or corrected invoice is counted exactly once, even after reruns or interruptions.
    """
    inputs = Inputs.of(spark, source, "invoice_lines", "invoice_exports")
    outputs = OutputStore.of(spark, target)
    merge_exports(inputs, outputs)
    scorecard = sales.build_customer_scorecard(
        read_merged_history(outputs),
        settings.as_of,
        line_count=F.lit(True),
        exported_lines=F.isnotnull("source_file"),
    )
    return outputs.replace_table(SCORECARD_TABLE, scorecard)


def price_volume_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each customer's year-over-year change into price, volume and products gained or lost."""
    return sales.price_volume_bridge(Inputs.of(spark, source).lines, settings.as_of)


def products_bought_together(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five products most often on the same invoice as each listed product, with confidence and lift."""
    inputs = Inputs.of(spark, source, "invoice_lines", "stock_items")
    return baskets.top_co_purchased_products(
        baskets.get_basket_items(inputs.lines, inputs.products)
    )


def current_salesperson(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each customer's current salesperson, along with who opened the account and when."""
    return sales.build_account_list(Inputs.of(spark, source).lines)


def salesperson_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each salesperson's book of business year over year, including accounts won and lost."""
    return sales.salesperson_scorecard(
        sales.build_customer_scorecard(Inputs.of(spark, source).lines, settings.as_of)
    )


def salesperson_handover_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's salesperson history, which is lost when attributing sales to the current salesperson."""
    return sales.build_salesperson_history(Inputs.of(spark, source).lines)


def lost_placements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the products an account bought last year but not this year, to help explain declining sales."""
    inputs = Inputs.of(spark, source, "invoice_lines", "stock_items")
    return sales.lost_placements(inputs.lines, inputs.products, settings.as_of)


def category_margin_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up monthly units, revenue and gross margin by category and sub-category, with subtotals."""
    inputs = Inputs.of(spark, source, "invoice_lines", "stock_items")
    return sales.compute_category_margins(inputs.lines, inputs.records)


def top_accounts_per_product(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's top five accounts year to date, to show customer concentration."""
    return sales.get_top_accounts(
        Inputs.of(spark, source).lines, DateRange.year_to_date(settings.as_of)
    )


def approx_account_reach(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customers and invoices per product, which the line-based ``account_sprawl`` overstates."""
    return estimates.estimate_account_reach(
        Inputs.of(spark, source).lines, settings.purchasing
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find products that appear on at least 1% of a year's lines, with approximate counts."""
    return estimates.estimate_frequent_products(Inputs.of(spark, source).lines)


def approx_active_accounts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Store a sketch per vendor and month, then use them to estimate active accounts by month, year and all time."""
    sketches = estimates.build_monthly_account_sketches(Inputs.of(spark, source).lines)
    return estimates.estimate_active_accounts(
        OutputStore.of(spark, target).replace(ACCOUNT_SKETCHES_TABLE, sketches)
    )
