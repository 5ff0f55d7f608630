"""Tests that every report with a reference ``.sql`` file returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import caskline.plans
from caskline.cli import REPORTS
from caskline.plans.statements import build_statement
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    override_spark_conf,
    run_sql,
)

REPORTS_WITH_SQL = sorted(
    {path.stem for path in Path(caskline.plans.__file__).parent.rglob("*.sql")}
    & set(REPORTS)
)

# Means and standard deviations use floating-point sums, so their last digits depend on row order.
TOLERANCES = {"customer_rfm_standardized": 1e-9}


def run_reports(spark, input_dir, report_names):
    """Run small reports concurrently and return futures by name, so each failure surfaces in that report's test."""

    def run_report(name):
        report_df = REPORTS[name](spark, input_dir)
        return report_df.columns, report_df.collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_report, name) for name in report_names}


@pytest.fixture(
    scope="module",
    params=[("sample", {}), ("rough", LARGE_DATA_SETTINGS)],
    ids=["sample", "rough"],
)
def results(spark, request):
    """Run the reports on ``sample`` for the small-data code paths and on ``rough`` for the large-data ones."""
    fixture_name, spark_conf = request.param
    input_dir = request.getfixturevalue(fixture_name)
    with override_spark_conf(spark, spark_conf):
        return input_dir, run_reports(spark, input_dir, REPORTS_WITH_SQL)


@pytest.fixture(scope="module")
def results_of_nothing(spark, empty):
    return run_reports(spark, empty, REPORTS)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(results, name):
    input_dir, futures = results
    (columns, rows), (expected_columns, expected_rows) = futures[
        name
    ].result(), run_sql(input_dir, build_statement(name))
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows, TOLERANCES.get(name, 0.0))


@pytest.mark.parametrize("name", REPORTS)
def test_empty_tables_give_empty_reports(results_of_nothing, name):
    _, rows = results_of_nothing[name].result()
    if name == "part_code_policy_totals":
        assert [tuple(row)[1:] for row in rows] == [(0, 0, 0, 0, 0)] * 4
    elif name == "back_office_run":
        assert [row.row_count for row in rows] == [0] * 11
    else:
        assert rows == []
