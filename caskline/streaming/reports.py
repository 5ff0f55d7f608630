"""Streaming versions of the batch reports. ``lines`` is a stream of typed invoice lines, e.g. from ``read_line_stream``.

Each report converges to its batch equivalent regardless of batching, ordering or restarts. All other tables
are assumed to be static. Running aggregates are only valid for the settings they were computed with, so each
report stores its state in a directory named after them and reprocesses the whole stream when they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from caskline.operators import allowances, demand, replenishment, sales, series, stock
from caskline.operators.cleaning import LINE_FIELDS
from caskline.session import materialize
from caskline.settings import DEFAULTS, Settings, hash_settings
from caskline.sources.keyed_table import MergeOnReadTable
from caskline.sources.outputs import OutputStore
from caskline.streaming.live import (
    StreamingReport,
    maintain_aggregate,
    maintain_derived_table,
)

ALERT_SCHEMA = (
    "part_code bigint, vendor_code bigint, weeks_remaining double, purchase_qty bigint"
)
SHELF_SCHEMA = "part_code bigint, total_onhand bigint, up_qty bigint, real_qty bigint, oversold boolean"
SALE_SCHEMA = """invoice_number string, customer string, part_code bigint, product_name string,
                 invoice_date date, qty_sold bigint, sold_for decimal(18,6), invoice_count bigint"""


def weekly_revenue(lines: DataFrame, outputs: OutputStore) -> StreamingReport:
    """Maintain revenue and line count per week. Late-arriving lines update the week they belong to."""
    return maintain_aggregate(
        outputs, "live/weekly_revenue", series.aggregate_weekly_revenue(lines), ["ds"]
    )


def stream_customer_sales(
    lines: DataFrame, outputs: OutputStore, settings: Settings = DEFAULTS
) -> StreamingReport:
    """Maintain each customer's year-over-year totals and salesperson. An older line never reverts the salesperson."""
    scorecard = sales.build_customer_scorecard(lines, settings.as_of).select(
        "customer",
        "salesperson",
        "invoice_date",
        "extended_price",
        "year_to_date",
        "last_year_to_date",
        "difference_ytd",
    )
    return maintain_aggregate(
        outputs, f"live/customer_sales/{settings.as_of}", scorecard, ["customer"]
    )


def stream_reorder_alerts(
    lines: DataFrame,
    products: DataFrame,
    outputs: OutputStore,
    settings: Settings = DEFAULTS,
) -> StreamingReport:
    """Maintain reorder alerts for the listed ``products``. An alert is retracted if later sales invalidate it."""
    products = materialize(
        products.select("part_code", "vendor_code", "case_pack", "total_onhand")
    )

    def compute_alerts(demand_totals: DataFrame) -> DataFrame:
        supply_df = replenishment.with_weeks_of_supply(
            products, demand.compute_product_demand(demand_totals)
        )
        return replenishment.get_products_to_reorder(supply_df, settings.purchasing)

    demand_totals = demand.aggregate_demand(lines, settings.as_of, settings.purchasing)
    return maintain_derived_table(
        outputs,
        f"live/reorder_alerts/{settings.as_of}-{hash_settings(settings.purchasing)}",
        details=demand_totals,
        detail_keys=["part_code", "qty_sold"],
        derive=compute_alerts,
        schema=ALERT_SCHEMA,
        keys=["part_code"],
    )


def shelf_stock(
    lines: DataFrame,
    products: DataFrame,
    unposted_invoices: DataFrame,
    outputs: OutputStore,
) -> StreamingReport:
    """Maintain the remaining stock of each listed product as unposted invoice lines arrive."""
    output_name = "live/shelf_stock"
    products = materialize(products.select("part_code", "total_onhand"))
    table = MergeOnReadTable(
        outputs.editions(output_name), StructType.fromDDL(SHELF_SCHEMA), ["part_code"]
    )
    unposted_quantities = stock.sum_unposted_quantities(
        lines, unposted_invoices
    ).select("part_code", "up_qty")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize first: a join may skip partitions that cannot match, but aggregation state is only
        # committed for partitions that are read.
        table.upsert(stock.shelf_stock(materialize(batch_df), products))

    return StreamingReport(
        outputs, output_name, unposted_quantities, upsert_batch, table.read
    )


def stream_allowance_sales(
    lines: DataFrame,
    rules: DataFrame,
    outputs: OutputStore,
    settings: Settings = DEFAULTS,
) -> StreamingReport:
    """Maintain the claim period's sales that qualify under ``rules``, the output of ``join_listed_products``.

    Redelivered lines are deduplicated.
    """
    thresholds = materialize(rules.select("part_code", "da_qty"))
    return maintain_derived_table(
        outputs,
        f"live/allowance_sales/{settings.claim_period.start}-to-{settings.claim_period.end}",
        details=allowances.filter_qualifying_lines(
            lines, thresholds, settings.claim_period
        ),
        detail_keys=LINE_FIELDS,
        derive=allowances.aggregate_qualifying_sales,
        schema=SALE_SCHEMA,
        keys=allowances.SALE_FIELDS,
    )
