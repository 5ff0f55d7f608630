"""Test that a larger invoice history increases the task count rather than the rows held in memory per task."""

import pytest

from caskline.cli import REPORTS
from caskline.operators import grouping
from caskline.plans.statements import build_statement
from tests.support import assert_matches_sql
from tests.test_history_scans import (
    capture_spark_events,
    iter_descendants,
    is_history_scan,
)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "_STORED_BYTES_PER_TASK", 2**11)


def get_plan_nodes(spark, report_name, tables_dir, log_dir, node_name):
    """Run a report, assert that it matches its SQL, and return its physical plan nodes named `node_name`."""
    with capture_spark_events(spark, log_dir) as events:
        assert_matches_sql(
            REPORTS[report_name](spark, tables_dir),
            tables_dir,
            build_statement(report_name),
        )
    nodes = [
        node
        for event in events
        if "sparkPlanInfo" in event
        for node in iter_descendants(event["sparkPlanInfo"])
    ]
    return [node for node in nodes if node["nodeName"] == node_name]


def has_unshuffled_input(node):
    """Return whether invoice lines reach this plan node without first being shuffled by grouping keys."""
    if (
        node["nodeName"] == "Exchange"
        and "hashpartitioning(row_no" not in node["simpleString"]
    ):
        return False
    return is_history_scan(node) or any(map(has_unshuffled_input, node["children"]))


def test_duplicate_lines_report_repartitions_before_aggregating(
    spark, rough, small_tasks, tmp_path
):
    aggregates = get_plan_nodes(
        spark, "repeated_invoice_lines", rough, tmp_path, "HashAggregate"
    )
    assert aggregates and not any(map(has_unshuffled_input, aggregates))


@pytest.mark.parametrize(
    "name",
    ["unfunded_discounts", "monthly_allowance_accrual", "net_margin_after_allowances"],
)
def test_allowance_reports_repartition_sales_before_joining_rules(
    spark, rough, as_if_large, small_tasks, tmp_path, name
):
    aggregates = get_plan_nodes(spark, name, rough, tmp_path, "HashAggregate")
    assert aggregates and not any(map(has_unshuffled_input, aggregates))


def test_partitioned_quarantine_write_does_not_sort_lines(spark, rough, tmp_path):
    sorts = get_plan_nodes(spark, "quarantine_invoice_lines", rough, tmp_path, "Sort")
    assert not any(map(has_unshuffled_input, sorts))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_write_partitioned_by_month_does_not_sort_lines(spark, rough, tmp_path):
    assert get_plan_nodes(spark, "clean_invoice_lines", rough, tmp_path, "Sort") == []
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_writes_one_zstd_file_per_month_when_partitions_exceed_writer_limit(
    spark, tables
):
    dates = [
        f"{month}/1/{year}" for year in range(2020, 2024) for month in range(1, 13)
    ]
    tables_dir = tables(
        invoice_lines=[{"invoice_date": raw_date} for raw_date in [*dates, None] * 2]
    )
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    stored_df = REPORTS["clean_invoice_lines"](spark, tables_dir)
    assert_matches_sql(stored_df, tables_dir, build_statement("clean_invoice_lines"))
    assert [file.endswith(".zstd.parquet") for file in stored_df.inputFiles()] == [
        True
    ] * (len(dates) + 1)
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
