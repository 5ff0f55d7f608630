"""Forecasts of company revenue, vendor revenue and product units, with their input time series and backtests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caskline.functions.dates import WEEK, DateRange, get_last_full_week_end
from caskline.operators import revenue_forecast, series, unit_forecast
from caskline.operators.forecasting import forecast_series
from caskline.operators.selection import get_last_rows, value_counts
from caskline.operators.stock import sum_unposted_quantities
from caskline.operators.subtotals import Subtotals
from caskline.plans.inputs import Inputs, Source
from caskline.plans.purchasing.reports import load_listed_products
from caskline.session import materialize, run_concurrently
from caskline.settings import DEFAULTS, Settings
from caskline.sources.outputs import OutputStore, OutputTarget

log = logging.getLogger(__name__)

WEEKLY_REVENUE_FILE = "weekly_revenue.csv"
FULL_FORECAST_FILE = "revenue_forecast_full.csv"
YEAR_FORECAST_FILE = "revenue_forecast.csv"
REVENUE_FORECAST_TABLE = "revenue_forecast"
PART_FORECAST_TABLE = "part_forecast"
SKIPPED_PRODUCTS_FILE = "part_forecast_skipped.csv"

OUTLOOK_WEEKS = 12


def weekly_revenue(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Overwrite the CSV of weekly company revenue, with missing weeks filled in."""
    return _publish_weekly_revenue(
        OutputStore.of(spark, target),
        series.aggregate_weekly_revenue(Inputs.of(spark, source).lines),
    )


def revenue_forecast_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
    *,
    subtotals: Subtotals | None = None,
) -> DataFrame:
    """Predict company revenue for every week of the forecast year, and overwrite its CSV and table.

    Also publishes the weekly history and the full forecast, and logs the outlook and the in-sample error.
    """
    outputs = OutputStore.of(spark, target)
    policy = settings.forecast
    lines = subtotals.by_day if subtotals else Inputs.of(spark, source).lines
    history = materialize(series.aggregate_weekly_revenue(lines))
    forecast = materialize(forecast_series(history, [], policy.horizon))
    year_forecast = forecast.filter(
        DateRange.calendar_year(policy.year).contains("ds")
    ).selectExpr("ds AS weeks", "yhat AS predicted_sales")
    table, *_ = run_concurrently(
        spark,
        [
            lambda: outputs.replace_table(REVENUE_FORECAST_TABLE, year_forecast),
            lambda: outputs.replace(YEAR_FORECAST_FILE, year_forecast),
            lambda: outputs.replace(FULL_FORECAST_FILE, forecast),
            lambda: _publish_weekly_revenue(outputs, history),
            lambda: _log_summary(forecast),
        ],
    )
    return table


def revenue_forecast_components(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full revenue forecast with its trend, yearly seasonality and 80% prediction interval."""
    return revenue_forecast.forecast_revenue(
        Inputs.of(spark, source).lines, settings.forecast.horizon
    )


def revenue_forecast_outlook(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last twelve weeks of the revenue forecast, where it is least certain, with prediction intervals."""
    return _select_outlook(revenue_forecast_components(spark, source, settings))


def revenue_forecast_error(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the revenue model's in-sample error with that of a linear baseline."""
    return revenue_forecast.compute_forecast_error(
        revenue_forecast_components(spark, source, settings)
    )


def revenue_forecast_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the revenue model on holdout weeks, using rolling cutoffs up to the last full week."""
    holdout_weeks = settings.forecast.backtest_weeks
    num_cutoffs = settings.forecast.backtest_cutoffs
    cutoffs = [
        get_last_full_week_end(settings.as_of) - offset * holdout_weeks * WEEK
        for offset in range(num_cutoffs, 0, -1)
    ]
    return revenue_forecast.backtest_revenue_forecast(
        Inputs.of(spark, source).lines, cutoffs, holdout_weeks
    )


def vendor_revenue_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly revenue per vendor with its forecast and prediction interval, for supplier planning."""
    lines = Inputs.of(spark, source).lines
    return revenue_forecast.forecast_revenue(
        lines, settings.forecast.horizon, ["vendor_code"]
    ).drop("trend", "yearly")


def weekly_part_demand(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return units per product and week, filling in missing weeks between each product's first and last sale."""
    return series.fill_missing_weeks(
        _load_demand_history(spark, source, settings), ["part_code"]
    )


def part_forecast_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Predict each product's weekly units for the forecast year and join them to the published listing.

    Overwrites the forecast table and a CSV of skipped products with the reason each was skipped.
    """
    inputs = Inputs.of(spark, source, "invoice_lines", "stock_items")
    outputs = OutputStore.of(spark, target)
    year = DateRange.calendar_year(settings.forecast.year)
    horizon = settings.forecast.horizon
    history = materialize(_load_demand_history(spark, inputs, settings))
    products = load_listed_products(inputs, outputs)

    def publish_forecast() -> DataFrame:
        forecast = unit_forecast.unit_forecast(history, year, horizon)
        return outputs.replace_table(
            PART_FORECAST_TABLE, unit_forecast.build_forecast_report(forecast, products)
        )

    def publish_skipped_products() -> None:
        coverage = unit_forecast.compute_forecast_coverage(
            history, products, year, horizon
        )
        skipped_products = outputs.replace(
            SKIPPED_PRODUCTS_FILE, coverage.filter("forecast_weeks = 0")
        )
        log.info(
            "Products without a forecast: %s",
            dict(value_counts(skipped_products, "outcome").collect()),
        )

    table, _ = run_concurrently(spark, [publish_forecast, publish_skipped_products])
    return table


def part_forecast_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each product has a forecast for the year, with the reason if it does not."""
    inputs = Inputs.of(spark, source, "invoice_lines", "stock_items")
    policy = settings.forecast
    history = _load_demand_history(spark, inputs, settings)
    year = DateRange.calendar_year(policy.year)
    return unit_forecast.compute_forecast_coverage(
        history, inputs.products, year, policy.horizon
    )


def part_forecast_matrix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the year's unit forecast to one row per product and one column per week, for planning."""
    year = DateRange.calendar_year(settings.forecast.year)
    forecast = unit_forecast.unit_forecast(
        _load_demand_history(spark, source, settings), year, settings.forecast.horizon
    )
    return unit_forecast.pivot_forecast(forecast, year)


def part_forecast_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each product's model against the trailing-average baseline, holding out the last full weeks."""
    policy = settings.forecast
    cutoff = get_last_full_week_end(settings.as_of) - policy.backtest_weeks * WEEK
    history = _load_demand_history(spark, source, settings)
    return unit_forecast.backtest_unit_forecast(
        history, cutoff, policy.backtest_weeks, policy.horizon
    )


def forecast_stockout_weeks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the week of the forecast year in which demand exhausts each product's stock and open orders."""
    inputs = Inputs.of(
        spark, source, "invoice_lines", "stock_items", "unposted_invoices", "open_pos"
    )
    year = DateRange.calendar_year(settings.forecast.year)
    forecast = unit_forecast.unit_forecast(
        _load_demand_history(spark, inputs, settings), year, settings.forecast.horizon
    )
    unposted = sum_unposted_quantities(inputs.lines, inputs.raw("unposted_invoices"))
    return unit_forecast.project_stockout_weeks(
        forecast, inputs.products, unposted, inputs.open_orders, settings.as_of
    )


def _load_demand_history(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return unit_forecast.build_demand_history(
        Inputs.of(spark, source).lines, settings.forecast
    )


def _publish_weekly_revenue(outputs: OutputStore, history: DataFrame) -> DataFrame:
    return outputs.replace(WEEKLY_REVENUE_FILE, series.fill_missing_weeks(history))


def _select_outlook(forecast: DataFrame) -> DataFrame:
    return get_last_rows(forecast, "ds", OUTLOOK_WEEKS).select(
        "ds", "yhat", "yhat_lower", "yhat_upper"
    )


def _log_summary(forecast: DataFrame) -> None:
    for row in _select_outlook(forecast).collect():
        log.info("Revenue in the week ending %s: %.2f (%.2f to %.2f)", *row)
    log.info(
        "In-sample mean absolute error: %s",
        forecast.selectExpr("avg(abs(y - yhat))").first()[0],
    )
