"""Test the end-to-end back-office pipeline and its CLI."""

import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from caskline import cli
from caskline.functions.dates import DateRange
from caskline.plans.back_office import STAGES, back_office_run
from caskline.plans.forecasts.reports import PART_FORECAST_TABLE
from caskline.plans.sales.reports import SALES_TABLE, SCORECARD_TABLE
from caskline.plans.statements import build_statement
from caskline.schemas import InputError
from caskline.settings import DEFAULTS
from caskline.sources.outputs import OutputStore
from tests.support import assert_matches_sql, fetch_sql_records, write_export_files


class FailingOutputStore(OutputStore):
    """Output store that raises an error when the customer scorecard is published."""

    def replace_table(self, name, df):
        if name == SCORECARD_TABLE:
            raise ConnectionError("the catalog is down")
        return super().replace_table(name, df)


def run_until_publish_failure(spark, folder, store):
    with pytest.raises(ConnectionError):
        back_office_run(
            spark,
            folder,
            target=FailingOutputStore(spark, store.folder, store.table_prefix),
        )


def editions(store):
    return {
        job.output: len(store.editions(job.output).complete())
        for stage in STAGES
        for job in stage
    }


def test_failed_run_resumes_and_rerun_replaces_outputs(spark, tiny):
    statement_by_job = {
        "consolidate_invoice_exports": "consolidated_exports",
        "customer_segmentation": "customer_rfm",
        "scored_product_listing": "purchase_report",
        "purchase_report": "purchase_report",
        "vendor_status_register": "vendor_status_register",
        "sales_invoice_fact": "sales_invoice_fact",
        "customer_sales_report": "customer_sales_report",
        "inventory_audit_sheet": "inventory_audit_sheet",
        "allowance_claim_report": "allowance_claim_report",
    }
    expected_counts = {
        job: len(fetch_sql_records(tiny, name))
        for job, name in statement_by_job.items()
    }
    expected_counts["revenue_forecast_report"] = 52
    coverage = fetch_sql_records(tiny, "part_forecast_coverage")
    expected_counts["part_forecast_report"] = sum(
        product["forecast_weeks"] or product["listed"] for product in coverage
    )

    store = OutputStore.of(spark, None)
    run_until_publish_failure(spark, tiny, store)
    assert (editions(store)[SALES_TABLE], editions(store)[PART_FORECAST_TABLE]) == (
        1,
        0,
    )
    for run_count in (1, 2):
        assert (
            dict(back_office_run(spark, tiny, target=store).collect())
            == expected_counts
        )
        assert set(editions(store).values()) == {run_count}


def test_failed_run_is_not_resumed_with_different_settings(spark, empty):
    store = OutputStore.of(spark, None)
    run_until_publish_failure(spark, empty, store)
    back_office_run(spark, empty, replace(DEFAULTS, as_of=date(2025, 8, 13)), store)
    assert editions(store)[SALES_TABLE] == 2


def test_nothing_is_published_if_input_validation_fails(spark, empty, tmp_path):
    shutil.copytree(
        empty, tmp_path / "in", ignore=shutil.ignore_patterns("vendor_index.*")
    )
    with pytest.raises(InputError, match="vendor_index"):
        back_office_run(spark, str(tmp_path / "in"), target=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_publishes_report_from_typed_history(spark, tiny, empty, tmp_path):
    common_args = ["--output", str(tmp_path), "--as-of", "2025-08-06"]
    cli.main(["clean_invoice_lines", "--input", tiny, *common_args])
    input_override_args = [
        "--path",
        f"stock_items={tiny}/stock_items.parquet",
        "--typed-history",
    ]
    cli.main(
        ["reorder_quantities", "--input", empty, *input_override_args, *common_args]
    )
    published_df = (
        OutputStore(spark, str(tmp_path))
        .read("reorder_quantities.csv")
        .select("part_code", "purchase_qty")
    )
    expected = {
        str(row["part_code"]): str(row["purchase_qty"])
        for row in fetch_sql_records(tiny, "reorder_quantities")
    }
    assert expected and dict(published_df.collect()) == expected


@pytest.mark.parametrize(
    ("name", "stated_as", "columns"),
    [
        ("live_export_ingest", "consolidated_exports", "file_name, line_no, customer"),
        ("live_weekly_revenue", "weekly_revenue", "sum(y) AS y"),
        ("live_weekly_demand", "weekly_part_demand", "part_code, ds, y"),
        ("live_customer_sales", "customer_sales_report", "customer, year_to_date"),
        ("live_customer_segments", "customer_rfm", "customer, total_spent"),
        ("live_reorder_alerts", "reorder_quantities", "part_code, purchase_qty"),
        ("live_shelf_stock", "shelf_stock", "part_code, real_qty, oversold"),
        (
            "live_allowance_sales",
            "allowance_qualifying_sales",
            "invoice_number, part_code, invoice_count",
        ),
    ],
)
def test_cli_processes_backlog_and_publishes_streaming_report(
    spark, tiny, tmp_path, name, stated_as, columns
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    if name == "live_export_ingest":
        write_export_files(
            inbox,
            pq.read_table(f"{tiny}/invoice_exports.parquet")
            .sort_by("line_no")
            .to_pylist(),
        )
    else:
        shutil.copy(f"{tiny}/invoice_lines.parquet", inbox)
    path_args = [
        "--input",
        tiny,
        "--inbox",
        str(inbox),
        "--output",
        str(tmp_path / "out"),
    ]
    date_args = ["--as-of", "2025-08-06", "--claim-period", "2025-06-01", "2025-06-30"]
    cli.main([name, *path_args, *date_args, "--table-prefix", "from_cli_"])
    published_df = spark.sql(f"SELECT {columns} FROM from_cli_{name}")
    assert_matches_sql(
        published_df, tiny, f"SELECT {columns} FROM ({build_statement(stated_as)})"
    )


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "listed_products",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--as-of",
                "2025-08-06",
            ]
        )
    assert exc_info.value.code == 1 and "has no stock_items" in capsys.readouterr().err


def test_reporting_periods_are_derived_from_as_of_date():
    def parse_settings(as_of):
        args = ["customer_rfm", "--input=a", "--output=b", "--as-of", as_of]
        return cli.build_settings(cli.build_parser().parse_args(args))

    assert parse_settings("2025-08-06") == replace(
        DEFAULTS, claim_period=DateRange(date(2025, 7, 1), date(2025, 7, 31))
    )
    january_settings = parse_settings("2026-01-09")
    assert january_settings.claim_period == DateRange(
        date(2025, 12, 1), date(2025, 12, 31)
    )
    assert (january_settings.segments.first_year, january_settings.forecast.year) == (
        2026,
        2026,
    )
