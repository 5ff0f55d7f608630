"""Streaming report jobs, connected to a landing directory and their static inputs.

``inbox`` receives Parquet files of invoice lines or, for export ingestion, export files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caskline.operators.allowance_rules import join_listed_products
from caskline.operators.history import (
    build_history_from_exports,
    assign_global_row_numbers,
)
from caskline.plans.inputs import Inputs
from caskline.settings import Settings
from caskline.sources.outputs import OutputStore
from caskline.streaming import reports
from caskline.streaming.exports import ingest_exports, read_ingested_exports
from caskline.streaming.live import StreamingReport, read_line_stream
from caskline.streaming.segments import customer_segments
from caskline.streaming.weekly_demand import stream_weekly_demand


def live_export_ingest(
    inbox: str, inputs: Inputs, settings: Settings, outputs: OutputStore
) -> StreamingReport:
    """Append the lines of each incoming export file to the history, exactly once."""
    return ingest_exports(inbox, outputs)


def read_ingested_history(outputs: OutputStore) -> DataFrame:
    """Read the output of ``live_export_ingest`` as typed lines for reports, using each invoice's latest export."""
    return assign_global_row_numbers(
        build_history_from_exports(read_ingested_exports(outputs))
    )


def live_weekly_revenue(
    inbox: str, inputs: Inputs, settings: Settings, outputs: OutputStore
) -> StreamingReport:
    """Incrementally update weekly revenue, correcting past weeks for late-arriving lines."""
    return reports.weekly_revenue(read_line_stream(inputs.spark, inbox), outputs)


def live_weekly_demand(
    inbox: str, inputs: Inputs, settings: Settings, outputs: OutputStore
) -> StreamingReport:
    """Incrementally update each product's gap-filled time series of weekly units."""
    return stream_weekly_demand(
        read_line_stream(inputs.spark, inbox), outputs, settings
    )


def live_customer_sales(
    inbox: str, inputs: Inputs, settings: Settings, outputs: OutputStore
) -> StreamingReport:
    """Incrementally update each customer's year-over-year totals and salesperson."""
    return reports.stream_customer_sales(
        read_line_stream(inputs.spark, inbox), outputs, settings
    )


def live_customer_segments(
    inbox: str, inputs: Inputs, settings: Settings, outputs: OutputStore
) -> StreamingReport:
    """Incrementally update segment centroids and customer assignments without refitting the model."""
    return customer_segments(read_line_stream(inputs.spark, inbox), outputs, settings)


def live_reorder_alerts(
    inbox: str, inputs: Inputs, settings: Settings, outputs: OutputStore
) -> StreamingReport:
    """Incrementally update the list of products to reorder, raising and clearing alerts."""
    return reports.stream_reorder_alerts(
        read_line_stream(inputs.spark, inbox), inputs.products, outputs, settings
    )


def live_shelf_stock(
    inbox: str, inputs: Inputs, settings: Settings, outputs: OutputStore
) -> StreamingReport:
    """Incrementally update expected shelf quantities and flag overselling."""
    lines = read_line_stream(inputs.spark, inbox)
    return reports.shelf_stock(
        lines, inputs.products, inputs.raw("unposted_invoices"), outputs
    )


def live_allowance_sales(
    inbox: str, inputs: Inputs, settings: Settings, outputs: OutputStore
) -> StreamingReport:
    """Collect the claim period's qualifying sales, deduplicating redelivered lines."""
    rules = join_listed_products(inputs.rules, inputs.products)
    return reports.stream_allowance_sales(
        read_line_stream(inputs.spark, inbox), rules, outputs, settings
    )
