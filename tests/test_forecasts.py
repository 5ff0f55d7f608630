"""Tests for forecasting: recovery of synthetic patterns, holdout accuracy and consistency across reports."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from caskline.operators.additive_model import fit_and_predict
from caskline.plans.forecasts import reports
from caskline.sources.outputs import OutputStore
from tests.support import (
    assert_same_rows,
    collect_by_key,
    item,
    line,
    fetch_sql_records,
    make_weekly_lines,
)


def make_seasonal_series(num_weeks):
    time = np.arange(num_weeks)
    return 1000 + 3 * time + 200 * np.sin(2 * np.pi * 7 * time / 365.25 + 1)


def predict(history, horizon=52):
    trend, yearly, half_width = fit_and_predict(
        np.array(history, dtype=float, ndmin=2), horizon
    )
    return trend[0], yearly[0], half_width[0]


def round_to_units(values):
    return np.maximum(np.rint(np.round(values, 6)), 0)


def predict_units(units_by_week, horizon=52):
    """Fit a weekly series, then shrink the fit towards the mean in 25% steps until it is no worse than the mean in 2025."""
    history = np.array(list(units_by_week.values()))
    eval_mask = np.array([ds.year == 2025 for ds in units_by_week])
    fitted = sum(predict(history, horizon)[:2])
    blends = [
        weight * fitted + (1 - weight) * history.mean()
        for weight in (1, 0.75, 0.5, 0.25, 0)
    ]
    errors = [
        ((history - round_to_units(blend[: len(history)]))[eval_mask] ** 2).sum()
        for blend in blends
    ]
    return next(blend for blend, error in zip(blends, errors) if error <= errors[-1])


def column_to_array(rows, name):
    return np.array([row[name] for row in rows], dtype=float)


@pytest.fixture(scope="module")
def forecast(spark, sample):
    return sorted(reports.revenue_forecast_components(spark, sample).collect())


@pytest.fixture(scope="module")
def report(spark, sample):
    return collect_by_key(
        reports.part_forecast_report(spark, sample), "part_code", "ds"
    )


@pytest.fixture(scope="module")
def series(sample):
    series_by_part = defaultdict(dict)
    for week in sorted(
        fetch_sql_records(sample, "weekly_part_demand"), key=lambda week: week["ds"]
    ):
        series_by_part[week["part_code"]][week["ds"]] = week["y"]
    return series_by_part


class TestModel:
    @pytest.mark.parametrize("weeks", [2, 3, 5, 31, 105, 106, 200])
    @pytest.mark.parametrize(("level", "slope"), [(0, 0), (7, 0), (50, -3)])
    def test_extrapolates_linear_series(self, weeks, level, slope):
        linear_series = level + slope * np.arange(weeks + 52)
        trend, yearly, _ = predict(linear_series[:weeks])
        assert trend + yearly == pytest.approx(linear_series, abs=1e-6)

    def test_extrapolates_linear_trend_with_yearly_seasonality(self):
        trend, yearly, _ = predict(make_seasonal_series(156))
        assert trend + yearly == pytest.approx(make_seasonal_series(208))

    def test_seasonality_requires_two_years_of_history(self):
        assert not predict(make_seasonal_series(105))[1].any()
        assert predict(make_seasonal_series(106))[1].any()

    def test_detects_seasonality_in_noisy_series_but_not_from_single_outlier(self):
        assert not predict([10] * 114 + [500] + [10] * 72)[1].any()
        trend, yearly, _ = predict(
            make_seasonal_series(156) + np.random.default_rng(0).normal(0, 100, 156)
        )
        assert trend + yearly == pytest.approx(make_seasonal_series(208), abs=80)

    def test_trend_fits_changepoint_but_ignores_noise(self):
        time = np.arange(152)
        noise = np.random.default_rng(0).normal(0, 5, 100)
        piecewise_trend = 500 + 10 * time - 12 * np.maximum(time - 50, 0)
        assert predict(piecewise_trend[:100] + noise)[0] == pytest.approx(
            piecewise_trend, abs=20
        )
        assert np.diff(predict(noise)[0], 2) == pytest.approx(0, abs=1e-9)

    @pytest.mark.parametrize("weeks", [3, 4, 7, 20, 60, 130, 200])
    def test_fit_is_no_worse_than_linear_and_independent_of_batch(self, weeks):
        rng = np.random.default_rng(weeks)
        batch = np.vstack(
            [
                rng.poisson(0.2, (20, weeks)) * 12,
                rng.normal(0, 1, (20, weeks)).cumsum(axis=1),
            ]
        )
        trend, yearly, half_width = fit_and_predict(batch, 52)
        assert np.isfinite([trend, yearly, half_width]).all()
        for history, batch_fit in zip(batch, trend + yearly):
            time = np.arange(weeks)
            linear_fit = np.polyval(np.polyfit(time, history, 1), time)
            assert ((history - batch_fit[:weeks]) ** 2).sum() <= (
                (history - linear_fit) ** 2
            ).sum() + 1e-9
            assert sum(predict(history)[:2]) == pytest.approx(batch_fit, abs=1e-6)
            assert sum(predict(history * 1e6)[:2]) / 1e6 == pytest.approx(
                batch_fit, abs=1e-6
            )


class TestRevenue:
    def test_weeks_start_on_monday_and_gaps_are_zero_filled(self, spark, tables):
        amounts = {"2025-01-05": 10, "2025-01-06": 20, "2025-01-20": 5}
        fee = line("2025-03-01", part=None, amount=9)
        lines = [*(line(day, amount=amount) for day, amount in amounts.items()), fee]
        expected = [
            (date(2025, 1, day), amount)
            for day, amount in {5: 10, 12: 20, 19: 0, 26: 5}.items()
        ]
        assert_same_rows(
            reports.weekly_revenue(spark, tables(invoice_lines=lines)).collect(),
            expected,
        )

    def test_forecast_extends_history_by_52_weeks(self, forecast, sample):
        history = sorted(
            (week["ds"], week["y"])
            for week in fetch_sql_records(sample, "weekly_revenue")
        )
        future = [
            (history[-1][0] + timedelta(weeks=offset), None) for offset in range(1, 53)
        ]
        assert [(week.ds, week.y) for week in forecast] == history + future

    def test_components_are_additive_and_changepoints_are_bounded(self, forecast):
        assert column_to_array(forecast, "yhat") == pytest.approx(
            column_to_array(forecast, "trend") + column_to_array(forecast, "yearly")
        )
        changepoints = (
            np.flatnonzero(
                np.abs(np.diff(column_to_array(forecast, "trend"), 2)) > 1e-6
            )
            + 1
        )
        assert len(changepoints) <= 25 and all(
            changepoints < 0.8 * (len(forecast) - 52)
        )

    def test_prediction_interval_covers_80_percent_of_history_and_widens_with_horizon(
        self, forecast
    ):
        in_interval = [
            week.yhat_lower <= week.y <= week.yhat_upper for week in forecast[:-52]
        ]
        assert np.mean(in_interval) == pytest.approx(0.8, abs=0.02)
        assert all(
            np.diff(
                (
                    column_to_array(forecast, "yhat_upper")
                    - column_to_array(forecast, "yhat_lower")
                )[-53:]
            )
            > 0
        )

    def test_report_returns_forecast_year_and_publishes_all_outputs(
        self, spark, sample, forecast, caplog
    ):
        outputs = OutputStore.of(spark, None)
        with caplog.at_level("INFO", "caskline"):
            report_df = reports.revenue_forecast_report(spark, sample, target=outputs)
        assert_same_rows(
            report_df.collect(),
            [(week.ds, week.yhat) for week in forecast if week.ds.year == 2025],
        )
        output_names = [
            reports.WEEKLY_REVENUE_FILE,
            reports.FULL_FORECAST_FILE,
            reports.YEAR_FORECAST_FILE,
        ]
        assert [outputs.read(name).count() for name in output_names] == [
            len(forecast) - 52,
            len(forecast),
            52,
        ]
        assert (
            caplog.text.count("week ending") == 12
            and "mean absolute error" in caplog.text
        )

    def test_outlook_returns_last_twelve_weeks(self, spark, sample, forecast):
        expected = [
            (week.ds, week.yhat, week.yhat_lower, week.yhat_upper)
            for week in forecast[-12:]
        ]
        assert [
            tuple(week)
            for week in reports.revenue_forecast_outlook(spark, sample).collect()
        ] == expected

    def test_error_metrics_match_numpy(self, spark, sample, forecast):
        actual = column_to_array(forecast[:-52], "y")
        time = np.arange(len(forecast) - 52)
        residuals = [
            actual - column_to_array(forecast[:-52], "yhat"),
            actual - np.polyval(np.polyfit(time, actual, 1), time),
        ]
        errors = [
            error
            for residual in residuals
            for error in (np.abs(residual).mean(), np.sqrt((residual**2).mean()))
        ]
        (metrics,) = reports.revenue_forecast_error(spark, sample).collect()
        assert list(metrics) == pytest.approx([len(actual), actual.mean(), *errors])

    def test_backtest_has_no_leakage_and_beats_seasonal_naive_baseline(
        self, spark, sample, forecast
    ):
        backtest = sorted(reports.revenue_forecast_backtest(spark, sample).collect())
        actual = {week.ds: week.y for week in forecast}
        cutoffs = [
            date(2024, 8, 4),
            date(2024, 11, 3),
            date(2025, 2, 2),
            date(2025, 5, 4),
        ]
        assert Counter(week.cutoff for week in backtest) == dict.fromkeys(cutoffs, 13)
        for week in backtest:
            assert (week.y, week.naive) == (
                actual[week.ds],
                actual[week.ds - timedelta(weeks=52)],
            )
        refitted = [
            sum(predict([y for ds, y in actual.items() if ds <= cutoff], 13)[:2])[-13:]
            for cutoff in cutoffs
        ]
        assert column_to_array(backtest, "yhat") == pytest.approx(
            np.concatenate(refitted)
        )
        model_error = np.abs(
            column_to_array(backtest, "y") - column_to_array(backtest, "yhat")
        ).mean()
        naive_error = np.abs(
            column_to_array(backtest, "y") - column_to_array(backtest, "naive")
        ).mean()
        assert model_error < naive_error

    def test_single_week_of_history_yields_no_forecast(self, spark, tables):
        input_dir = tables(
            invoice_lines=[line("2025-01-06", amount=5), line("2025-01-12", amount=6)]
        )
        assert reports.revenue_forecast_components(spark, input_dir).collect() == []
        assert reports.revenue_forecast_error(spark, input_dir).collect() == []

    def test_vendors_are_forecast_independently(self, spark, tables):
        lines = [
            *make_weekly_lines(make_seasonal_series(120), vendor_code=1),
            *make_weekly_lines([30, 20], date(2024, 1, 14), vendor_code=2),
            *make_weekly_lines([5], vendor_code=3),
            *make_weekly_lines([5, 6], vendor_code=None),
        ]
        forecasts = collect_by_key(
            reports.vendor_revenue_forecast(spark, tables(invoice_lines=lines)),
            "vendor_code",
            "ds",
        )
        assert Counter(vendor for vendor, _ in forecasts) == {1: 172, 2: 54}
        assert forecasts[1, date(2026, 8, 2)].yhat == pytest.approx(
            make_seasonal_series(172)[-1]
        )
        assert forecasts[2, date(2024, 2, 4)].yhat == pytest.approx(-10)


class TestUnits:
    def test_products_are_forecast_independently(self, report, series):
        expected = {}
        for part, weeks in series.items():
            if len(weeks) > 1:
                for offset, value in enumerate(predict_units(weeks)):
                    expected[part, min(weeks) + timedelta(weeks=offset)] = (
                        round_to_units(value)
                    )
        actual = {key: row.forecasted_sales for key, row in report.items() if row.ds}
        assert actual == {
            key: units for key, units in expected.items() if key[1].year == 2025
        }

    def test_in_sample_fit_beats_product_mean_baseline(self, report, series):
        fitted = [
            (row, series[part])
            for (part, ds), row in report.items()
            if ds in series.get(part, {})
        ]
        model_error = sum(
            (weeks[row.ds] - row.forecasted_sales) ** 2 for row, weeks in fitted
        )
        baseline_error = sum(
            (weeks[row.ds] - max(round(np.mean(list(weeks.values()))), 0)) ** 2
            for row, weeks in fitted
        )
        assert model_error < baseline_error

    def test_fit_is_no_worse_than_mean_for_outlier_or_sparse_series(
        self, spark, tables
    ):
        rng = np.random.default_rng(4)
        lines = make_weekly_lines([10] * 114 + [500] + [10] * 72)
        for part in range(2, 400):
            day_offsets = rng.integers(
                rng.choice([30, 400, 1300]), size=rng.integers(2, 13)
            ).tolist()
            lines += [
                line(
                    date(2025, 8, 6) - timedelta(offset),
                    part,
                    int(rng.integers(-6, 60)),
                )
                for offset in day_offsets
            ]
        input_dir = tables(invoice_lines=lines)
        report = collect_by_key(
            reports.part_forecast_report(spark, input_dir), "part_code", "ds"
        )
        series = defaultdict(dict)
        for week in fetch_sql_records(input_dir, "weekly_part_demand"):
            series[week["part_code"]][week["ds"]] = week["y"]
        for part, weeks in series.items():
            fitted = [
                (y, report[part, ds].forecasted_sales)
                for ds, y in weeks.items()
                if (part, ds) in report
            ]
            mean = round_to_units(np.mean(list(weeks.values())))
            assert sum((y - units) ** 2 for y, units in fitted) <= sum(
                (y - mean) ** 2 for y, _ in fitted
            )
        assert (
            max(row.forecasted_sales for (part, _), row in report.items() if part == 1)
            <= 13
        )

    def test_report_includes_unlisted_and_unforecast_products_and_publishes_skip_reasons(
        self, spark, tables
    ):
        lines = [
            *make_weekly_lines([30, 20], part=1),
            *make_weekly_lines([4], part=2),
            *make_weekly_lines([1, 2], date(2023, 1, 1), part=3),
        ]
        outputs = OutputStore.of(spark, None)
        input_dir = tables(invoice_lines=lines, stock_items=[item(2), item(4)])
        report = collect_by_key(
            reports.part_forecast_report(spark, input_dir, target=outputs),
            "part_code",
            "ds",
        )
        forecast_units = [
            row.forecasted_sales
            for _, row in sorted(pair for pair in report.items() if pair[1].ds)
        ]
        assert forecast_units == [30, 20, 10] + [0] * 20
        product_names = {(row.part_code, row.product_name) for row in report.values()}
        assert product_names == {(1, None), (2, "Product 2"), (4, "Product 4")}
        skipped = (
            outputs.read(reports.SKIPPED_PRODUCTS_FILE)
            .select("part_code", "outcome")
            .collect()
        )
        assert dict(skipped) == {"2": "too_short", "3": "outside_year", "4": "no_sales"}

    def test_matrix_matches_report_after_rounding(self, spark, sample, report):
        matrix = collect_by_key(
            reports.part_forecast_matrix(spark, sample), "part_code"
        )
        assert set(matrix) == {part for part, ds in report if ds}
        for part, cells in matrix.items():
            for week in range(52):
                cell = cells[f"week_{week + 1:02d}"]
                row = report.get((part, date(2025, 1, 5) + timedelta(weeks=week)))
                assert max(round(cell), 0) == row.forecasted_sales if row else cell == 0

    def test_backtest_trains_only_on_data_up_to_cutoff(self, spark, sample, series):
        cutoff, expected = date(2025, 5, 4), []
        sale_weeks_by_part = defaultdict(list)
        for sale in fetch_sql_records(sample, "typed_lines"):
            if (
                sale["invoice_date"]
                and date(2022, 1, 1) <= sale["invoice_date"] <= cutoff
            ):
                day = sale["invoice_date"]
                sale_weeks_by_part[sale["part_code"]].append(
                    day + timedelta(6 - day.weekday())
                )
        for part, weeks in series.items():
            last_sale_week = max(sale_weeks_by_part[part], default=date.min)
            train_series = {ds: y for ds, y in weeks.items() if ds <= last_sale_week}
            if len(train_series) > 1 and last_sale_week >= date(2024, 8, 4):
                forecast = np.maximum(
                    predict_units(
                        train_series, (cutoff - last_sale_week).days // 7 + 13
                    )[-13:],
                    0,
                ).sum()
                actual = sum(
                    y for ds, y in weeks.items() if cutoff < ds <= date(2025, 8, 3)
                )
                baseline = (
                    sum(
                        y
                        for ds, y in weeks.items()
                        if date(2025, 2, 10) <= ds <= cutoff
                    )
                    * 13
                    / 12
                )
                expected.append(
                    (
                        part,
                        actual,
                        baseline,
                        float(forecast),
                        float(abs(forecast - actual)),
                    )
                )
        assert_same_rows(
            reports.part_forecast_backtest(spark, sample).collect(),
            expected,
            tolerance=1e-5,
        )

    def test_stockout_is_first_week_cumulative_demand_exceeds_stock(
        self, spark, sample, report
    ):
        on_hand_by_part = {
            row["part_code"]: row["total_onhand"]
            for row in fetch_sql_records(sample, "listed_products")
        }
        adjustments = Counter(
            {
                row["part_code"]: -row["up_qty"]
                for row in fetch_sql_records(sample, "unposted_quantity")
            }
        )
        for order in fetch_sql_records(sample, "open_orders"):
            adjustments[order["part_code"]] += order["outstanding"] or 0
        expected = []
        for part, on_hand in on_hand_by_part.items():
            weeks = [
                ds
                for ds in (date(2025, 8, 17) + timedelta(weeks=n) for n in range(20))
                if (part, ds) in report
            ]
            if weeks:
                cumulative_demand = np.cumsum(
                    [report[part, ds].forecasted_sales for ds in weeks]
                ).tolist()
                stock = on_hand + adjustments[part]
                stockout_week = next(
                    (
                        ds
                        for ds, units in zip(weeks, cumulative_demand)
                        if units > stock
                    ),
                    None,
                )
                expected.append(
                    (
                        part,
                        len(weeks),
                        stock,
                        cumulative_demand[-1],
                        stockout_week,
                        max(cumulative_demand[-1] - stock, 0),
                    )
                )
        assert_same_rows(
            reports.forecast_stockout_weeks(spark, sample).collect(), expected
        )
