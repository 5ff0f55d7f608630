"""Test that streaming reports match their batch equivalents despite late data, crashes and batch replays."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caskline.operators import series
from caskline.operators.allowance_rules import join_listed_products
from caskline.plans.inputs import Inputs
from caskline.plans.statements import build_statement
from caskline.settings import DEFAULTS
from caskline.sources.outputs import OutputStore
from caskline.streaming import reports
from caskline.streaming.exports import ingest_exports
from caskline.streaming.live import read_line_stream
from caskline.streaming.weekly_demand import merge_load, stream_weekly_demand
from tests.rough_data import generate_dirty_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    item,
    line,
    write_export_files,
)


class StreamInputDir:
    """Source directory for a file stream of invoice lines."""

    def __init__(self, spark, input_dir):
        self.folder = input_dir
        self.lines = read_line_stream(spark, str(input_dir))

    def receive(self, tables_dir, row_slice=slice(None)):
        lines = pq.read_table(f"{tables_dir}/invoice_lines.parquet")
        pq.write_table(
            lines[row_slice],
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path)


@pytest.fixture
def outputs(spark):
    return OutputStore.of(spark, None)


def crash_before_checkpoint_commit(report):
    """Fail the query after a micro-batch is written but before Spark commits it to the checkpoint."""

    def store_then_fail(batch_df, batch_id):
        report.store(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(report, store=store_then_fail).catch_up()


def ingest_with_crash_recovery(report, inbox, tables_dir):
    inbox.receive(tables_dir, slice(1, None, 2))
    report.catch_up()
    inbox.receive(tables_dir, slice(0, None, 2))
    crash_before_checkpoint_commit(report)
    return report.catch_up()


def assert_matches_report(result_df, tables_dir, report_name):
    assert_matches_sql(
        result_df,
        tables_dir,
        f"SELECT {', '.join(result_df.columns)} FROM ({build_statement(report_name)})",
    )


def test_weekly_revenue_matches_batch(spark, inbox, outputs, rough):
    result_df = ingest_with_crash_recovery(
        reports.weekly_revenue(inbox.lines, outputs), inbox, rough
    )
    assert_same_rows(
        result_df.collect(),
        series.aggregate_weekly_revenue(Inputs(spark, rough).lines).collect(),
    )


def test_customer_sales_matches_batch(inbox, outputs, rough):
    result_df = ingest_with_crash_recovery(
        reports.stream_customer_sales(inbox.lines, outputs), inbox, rough
    )
    assert_matches_report(result_df, rough, "customer_sales_report")


def test_totals_are_recomputed_when_as_of_date_changes(inbox, outputs, tables):
    inbox.receive(
        tables(
            invoice_lines=[line("2025-08-06", amount=1), line("2025-08-07", amount=2)]
        )
    )
    for as_of, expected in {date(2025, 8, 6): 1, date(2025, 8, 13): 3}.items():
        report = reports.stream_customer_sales(
            inbox.lines, outputs, replace(DEFAULTS, as_of=as_of)
        )
        assert report.catch_up().first().year_to_date == expected


def test_reorder_alerts_match_batch(spark, inbox, outputs, rough):
    report = reports.stream_reorder_alerts(
        inbox.lines, Inputs(spark, rough).products, outputs
    )
    assert_matches_report(
        ingest_with_crash_recovery(report, inbox, rough), rough, "reorder_quantities"
    )


def test_reorder_alert_is_retracted_when_typical_quantity_drops(
    spark, inbox, outputs, tables
):
    products_df = Inputs(spark, tables(stock_items=[item(1, 30), item(2)])).products
    report = reports.stream_reorder_alerts(inbox.lines, products_df, outputs)
    inbox.receive(tables(invoice_lines=[line(qty=48), line(part=2, qty=6)]))
    assert {alert.part_code for alert in report.catch_up().collect()} == {1, 2}
    inbox.receive(tables(invoice_lines=[line(qty=1), line(qty=1)]))
    assert {alert.part_code for alert in report.catch_up().collect()} == {2}


def test_shelf_stock_matches_batch_when_unposted_invoices_are_too_large_to_broadcast(
    spark, inbox, outputs, rough, as_if_large
):
    inputs = Inputs(spark, rough)
    unposted_df = inputs.raw("unposted_invoices")
    result_df = ingest_with_crash_recovery(
        reports.shelf_stock(inbox.lines, inputs.products, unposted_df, outputs),
        inbox,
        rough,
    )
    assert_matches_report(result_df, rough, "shelf_stock")


def test_allowance_sales_deduplicate_redelivered_lines(spark, inbox, outputs, rough):
    inputs = Inputs(spark, rough)
    report = reports.stream_allowance_sales(
        inbox.lines, join_listed_products(inputs.rules, inputs.products), outputs
    )
    inbox.receive(rough, slice(0, 600))
    assert_matches_report(
        ingest_with_crash_recovery(report, inbox, rough),
        rough,
        "allowance_qualifying_sales",
    )


def test_each_export_file_is_ingested_exactly_once(outputs, rough, tmp_path):
    rows = generate_dirty_tables(seed=1)["invoice_exports"]
    ingest = ingest_exports(str(tmp_path), outputs, files_per_batch=2)
    assert ingest.catch_up().collect() == []
    write_export_files(
        tmp_path, [row for row in rows if row["file_name"] >= "export 3"]
    )
    crash_before_checkpoint_commit(ingest)
    write_export_files(tmp_path, [row for row in rows if row["file_name"] < "export 3"])
    assert_matches_sql(
        ingest.catch_up(), rough, build_statement("consolidated_exports")
    )


def test_late_load_upserts_past_weeks_and_extends_series_idempotently(
    spark, outputs, tables
):
    def make_lines_df(*sales):
        lines = [line(date(2025, 3, day), part, qty) for part, day, qty in sales]
        return Inputs(spark, tables(invoice_lines=lines)).lines

    merge_load(make_lines_df((1, 16, 5), (1, 23, 6), (2, 2, 1)), "first", outputs)
    expected = [
        (1, 2, 3, "inserted"),
        (1, 9, 0, "inserted"),
        (1, 16, 7, "updated"),
        (1, 23, 6, "unchanged"),
        (2, 2, 1, "unchanged"),
        (3, 30, 0, "inserted"),
    ]
    for _ in range(2):
        merged_df = merge_load(
            make_lines_df((1, 2, 3), (1, 16, 2), (1, 23, 0), (3, 30, None)),
            "late",
            outputs,
        )
        assert_same_rows(
            merged_df.selectExpr("part_code", "day(ds)", "y", "change").collect(),
            expected,
        )


def test_weekly_demand_matches_batch(inbox, outputs, rough):
    result_df = ingest_with_crash_recovery(
        stream_weekly_demand(inbox.lines, outputs), inbox, rough
    )
    assert_matches_report(result_df, rough, "weekly_part_demand")
