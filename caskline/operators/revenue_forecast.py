"""Revenue forecasts, with in-sample error metrics and out-of-sample backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns
from caskline.operators.forecasting import forecast_series
from caskline.operators.series import fill_missing_weeks, aggregate_weekly_revenue
from caskline.session import materialize


def forecast_revenue(
    lines: DataFrame, horizon: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Forecast weekly revenue, overall or by ``keys``, with fitted values, prediction intervals and components."""
    return forecast_series(aggregate_weekly_revenue(lines, keys), keys, horizon)


def compute_forecast_error(forecast: DataFrame) -> DataFrame:
    """Compute the in-sample MAE and RMSE of a single series' forecast and of a linear regression baseline."""
    history = materialize(
        forecast.filter("y IS NOT NULL").selectExpr(
            "unix_date(ds) AS day", "double(y) AS y", "yhat"
        )
    )
    linear_fit = history.selectExpr(
        "struct(regr_slope(y, day) AS slope, avg(day) AS day, avg(y) AS y)"
    ).scalar()
    return (
        history.withColumn("line", linear_fit)
        .selectExpr(
            "y",
            "y - yhat AS miss",
            "y - line.y - line.slope * (day - line.day) AS line_miss",
        )
        .agg(
            *alias_columns(
                weeks="count(*)",
                mean_revenue="avg(y)",
                mae="avg(abs(miss))",
                rmse="sqrt(avg(miss * miss))",
                line_mae="avg(abs(line_miss))",
                line_rmse="sqrt(avg(line_miss * line_miss))",
            )
        )
        .filter("weeks > 0")
    )


def backtest_revenue_forecast(
    lines: DataFrame, cutoffs: Sequence[date], horizon: int
) -> DataFrame:
    """Forecast ``horizon`` weeks past each cutoff, training only on the history up to that cutoff.

    ``naive`` is the seasonal naive baseline: revenue in the same week of the previous year.
    """
    series = materialize(fill_missing_weeks(aggregate_weekly_revenue(lines)))
    training = series.withColumn("cutoff", F.explode(F.lit(list(cutoffs)))).filter(
        "ds <= cutoff"
    )
    predictions = (
        forecast_series(training, ["cutoff"], horizon)
        .filter("ds > cutoff")
        .select("cutoff", "ds", "yhat")
    )
    baseline = series.selectExpr("date_add(ds, 7 * 52) AS ds", "y AS naive")
    return (
        predictions.join(series, "ds")
        .join(baseline, "ds", "left")
        .select("cutoff", "ds", "y", "naive", "yhat")
    )
