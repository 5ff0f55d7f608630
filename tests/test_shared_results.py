"""Tests that jobs in a full run share subtotals and the segment model, and match their standalone output."""

from datetime import date, timedelta
from functools import partial
from unittest.mock import Mock

import pytest

from caskline.cli import REPORTS
from caskline.functions.dates import DateRange
from caskline.operators import sales, segmentation, series
from caskline.operators.subtotals import compute_line_subtotals
from caskline.plans.back_office import STAGES, back_office_run
from caskline.plans.inputs import Inputs
from caskline.plans.invoices.reports import TYPED_HISTORY_TABLE
from caskline.session import memoize, run_concurrently
from caskline.sources.outputs import OutputStore
from tests.support import AS_OF, assert_same_rows, line
from tests.test_history_scans import capture_spark_events, iter_descendants


def count_output_scans(output_name, events):
    nodes = [
        node
        for event in events
        if "sparkPlanInfo" in event
        for node in iter_descendants(event["sparkPlanInfo"])
    ]
    metrics = [
        metric
        for node in nodes
        if output_name in node["metadata"].get("Location", "")
        for metric in node["metrics"]
    ]
    accumulator_ids = {
        metric["accumulatorId"]
        for metric in metrics
        if metric["name"] == "number of output rows"
    }
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    return sum(
        accumulator["ID"] in accumulator_ids
        for stage in stages
        for accumulator in stage["Accumulables"]
    )


def test_full_run_aggregates_and_fits_once_and_matches_standalone_jobs(
    spark, rough, tmp_path, monkeypatch
):
    fit_spy = Mock(wraps=segmentation.fit_kmeans)
    monkeypatch.setattr(segmentation, "fit_kmeans", fit_spy)
    full_run_outputs = OutputStore.of(spark, None)
    standalone_outputs = OutputStore.of(spark, None)
    with capture_spark_events(spark, tmp_path) as events:
        back_office_run(spark, rough, target=full_run_outputs)
    # At most one scan each for the subtotals, sales table, listing, count sheet, claims, scores and forecast.
    assert 0 < count_output_scans(TYPED_HISTORY_TABLE, events) <= 7
    assert fit_spy.call_count == 1

    sharing_jobs = [job for stage in STAGES for job in stage if job.shares]
    run_concurrently(
        spark,
        [
            partial(REPORTS[job.name], spark, rough, target=standalone_outputs)
            for job in sharing_jobs
        ],
    )
    for job in sharing_jobs:
        assert_same_rows(
            full_run_outputs.read(job.output).collect(),
            standalone_outputs.read(job.output).collect(),
        )


@pytest.mark.parametrize("as_of", [AS_OF, date(2024, 2, 29)])
def test_subtotals_match_line_level_results_with_boundary_dates_nulls_and_duplicates(
    spark, tables, as_of
):
    years, months = sales.get_scorecard_periods(as_of)
    scorecard_periods = [*years.values(), *months.values()]
    recent_period = DateRange.since_year(as_of.year - 2)
    boundaries = {
        recent_period.start,
        *(day for period in scorecard_periods for day in (period.start, period.end)),
    }
    days = sorted(
        {
            boundary + timedelta(days=offset)
            for boundary in boundaries
            for offset in (-1, 0, 1)
        }
    )
    rows = [
        line(day, amount=2.0**index + 0.005) for index, day in enumerate([None, *days])
    ]
    rows += [
        line(as_of, amount=1, customer="Tied", salesperson=name)
        for name in ("B", "A", "C", "B", None)
    ]
    rows += [
        line(None, amount=2, customer=name, salesperson="Late")
        for name in ("Tied", "Undated")
    ]
    rows += [line(as_of, amount=3, customer=name) for name in (None, "")]
    rows += [
        line(as_of, customer="Unpriced", salesperson=None),
        line(as_of),
        line(as_of, part=None, amount=4),
    ]
    lines_df = Inputs(
        spark,
        tables(
            invoice_lines=[{"row_no": row_no, **row} for row_no, row in enumerate(rows)]
            * 2
        ),
    ).lines

    by_account_df, by_day_df = compute_line_subtotals(
        lines_df, [*scorecard_periods, recent_period]
    )
    for operator, subtotals_df in [
        (sales.get_current_salespeople, by_account_df),
        (partial(sales.build_customer_scorecard, as_of=as_of), by_account_df),
        (
            partial(segmentation.customer_features, period=recent_period, as_of=as_of),
            by_account_df,
        ),
        (series.aggregate_weekly_revenue, by_day_df),
    ]:
        assert operator(subtotals_df).dtypes == operator(lines_df).dtypes
        assert_same_rows(operator(subtotals_df).collect(), operator(lines_df).collect())


def test_empty_input_gives_empty_subtotals(spark, empty):
    assert [
        df.count() for df in compute_line_subtotals(Inputs(spark, empty).lines, [])
    ] == [0, 0]


def test_memoized_result_is_computed_lazily_and_only_once(spark):
    action = Mock(side_effect=spark.range(3).count)
    memoized_action = memoize(action)
    assert action.call_count == 0
    assert (run_concurrently(spark, [memoized_action] * 4), action.call_count) == (
        [3] * 4,
        1,
    )
