"""Tests for physical plan properties the reports need at scale: pruning, predicate pushdown and join strategy."""

import re

import pytest

from caskline.cli import REPORTS
from caskline.plans.inputs import Inputs
from caskline.plans.invoices.reports import read_typed_history
from caskline.sources.outputs import OutputStore
from tests.support import override_spark_conf, get_physical_plan


def get_scanned_columns(plan, table):
    """Return the set of columns read by each Parquet scan of ``table``."""
    column_lists = re.findall(
        rf"FileScan parquet \[(.*?)\].*{table}", re.sub(r"#\d+L?", "", plan)
    )
    return [set(columns.split(",")) for columns in column_lists]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("weekly_part_demand", {"invoice_date", "part_code", "qty_sold"}),
        ("movement_rates", {"invoice_date", "part_code", "qty_sold", "invoice_number"}),
        (
            "reorder_priority",
            {
                "invoice_date",
                "part_code",
                "qty_sold",
                "invoice_number",
                "customer",
                "salesperson",
            },
        ),
        ("current_salesperson", {"row_no", "invoice_date", "customer", "salesperson"}),
        ("approx_order_size_quantiles", {"part_code", "qty_sold", "salesperson"}),
        (
            "monthly_allowance_accrual",
            {"invoice_date", "part_code", "qty_sold", "sold_for"},
        ),
    ],
)
def test_history_is_scanned_once_with_column_pruning(spark, sample, name, columns):
    assert get_scanned_columns(
        get_physical_plan(REPORTS[name](spark, sample)), "invoice_lines"
    ) == [columns]


def test_date_is_parsed_once_across_multiple_filters(spark, sample):
    assert (
        get_physical_plan(REPORTS["movement_rates"](spark, sample)).count(
            "END as date)"
        )
        == 1
    )


def test_filters_on_raw_string_columns_are_pushed_down(spark, sample):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        get_physical_plan(REPORTS["vendor_revenue_forecast"](spark, sample)),
    )[1]
    assert (
        "IsNotNull(vendor_code)" in pushed_filters
        and "Not(EqualTo(part_code,))" in pushed_filters
    )


def test_year_filter_is_pushed_down_on_string_dates(spark, sample):
    assert "StringEndsWith(invoice_date,/25)" in get_physical_plan(
        REPORTS["top_accounts_per_product"](spark, sample)
    )


def test_date_filters_are_pushed_down_and_prune_typed_history_partitions(spark, tiny):
    outputs = OutputStore.of(spark, None)
    REPORTS["clean_invoice_lines"](spark, tiny, target=outputs)
    plan = get_physical_plan(
        REPORTS["movement_rates"](
            spark, Inputs(spark, tiny).with_history(read_typed_history(outputs))
        )
    )
    assert "GreaterThanOrEqual(invoice_date,2024-08-07)" in plan and "RLIKE" not in plan
    assert re.search(r"PartitionFilters: \[.*invoice_month#\d+ >= 2024-08-01", plan)


@pytest.mark.parametrize(
    "name",
    [
        "enrich_invoice_lines",
        "reorder_priority",
        "vendor_purchase_plan",
        "purchase_order_sell_through",
        "key_account_stockouts",
        "allowance_rule_overlaps",
        "revenue_assortment_decisions",
        "salesperson_handover_history",
    ],
)
def test_large_inputs_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, tiny, as_if_large, name
):
    assert not re.search(
        "Broadcast|Cartesian|NestedLoop|Python|Arrow|Pandas",
        get_physical_plan(REPORTS[name](spark, tiny)),
    )
