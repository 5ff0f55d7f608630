"""Weekly unit forecasts per product, and the purchasing projections derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.aggregates import sum_or_zero
from caskline.functions.columns import alias_columns
from caskline.functions.dates import WEEK, DateRange, get_week_end
from caskline.functions.numeric import clip_lower
from caskline.operators.additive_model import ROUNDING_TOLERANCE
from caskline.operators.forecasting import MIN_SERIES_WEEKS, forecast_series
from caskline.operators.joins import join_all
from caskline.operators.series import aggregate_weekly_units
from caskline.session import materialize
from caskline.settings import ForecastPolicy

LISTING_ATTRIBUTES = (
    "product_name",
    "case_pack",
    "vendor_code",
    "vendor_name",
    "category_name",
    "sub_category_name",
    "price",
)
# Window length of the trailing average that buyers use as their baseline forecast.
BASELINE_WEEKS = 12


def build_demand_history(lines: DataFrame, policy: ForecastPolicy) -> DataFrame:
    """Aggregate weekly units as training data for the product models. Weeks with no invoice lines are omitted."""
    return aggregate_weekly_units(lines, DateRange.since_year(policy.first_year))


def unit_forecast(history: DataFrame, period: DateRange, horizon: int) -> DataFrame:
    """Forecast each product's weekly units for the period, as ``yhat`` and as integer ``forecasted_sales``.

    On the training weeks in the period's year, no product's squared error exceeds that of predicting its mean.
    """
    nearest_half_sql = "rint(2 * yhat) / 2 + 0"
    year = DateRange.calendar_year(period.start.year)
    return (
        forecast_series(history, ["part_code"], horizon, period, judged=year)
        .select(
            "part_code",
            "ds",
            *alias_columns(
                yhat=f"IF(abs(yhat - ({nearest_half_sql})) < {ROUNDING_TOLERANCE}, {nearest_half_sql}, yhat)"
            ),
        )
        .withColumn("forecasted_sales", clip_lower(F.rint("yhat")).cast("bigint"))
    )


def build_forecast_report(forecast: DataFrame, products: DataFrame) -> DataFrame:
    """Full outer join the forecast to the listing, keeping unlisted products and products without a forecast."""
    return forecast.drop("yhat").join(
        products.select("part_code", *LISTING_ATTRIBUTES), "part_code", "full"
    )


def pivot_forecast(forecast: DataFrame, period: DateRange) -> DataFrame:
    """Pivot the unrounded forecast to one column per week of the period, filling missing predictions with 0."""
    sundays = period.sundays()
    week_columns = [
        f"week_{week_number:02d}" for week_number in range(1, len(sundays) + 1)
    ]
    week_index = F.expr(f"int(datediff(ds, DATE '{sundays[0]}') / 7)")
    pivoted = (
        forecast.withColumn("week", week_index)
        .groupBy("part_code")
        .pivot("week", list(range(len(sundays))))
        .sum("yhat")
    )
    return pivoted.toDF("part_code", *week_columns).fillna(0.0)


def compute_forecast_coverage(
    history: DataFrame, products: DataFrame, period: DateRange, horizon: int
) -> DataFrame:
    """Count the period's forecast weeks for each sold or listed product, with a reason when there are none."""
    sundays = period.sundays()
    forecast_start_sql = f"greatest(first_week, DATE '{sundays[0]}')"
    forecast_end_sql = (
        f"least(date_add(last_week, {7 * horizon}), DATE '{sundays[-1]}')"
    )
    series_bounds = history.groupBy("part_code").agg(
        *alias_columns(first_week="min(ds)", last_week="max(ds)")
    )
    return series_bounds.join(
        products.selectExpr("part_code", "true AS is_listed"), "part_code", "full"
    ).select(
        "part_code",
        *alias_columns(listed="is_listed IS TRUE"),
        "first_week",
        "last_week",
        *alias_columns(
            series_weeks="int(zeroifnull(datediff(last_week, first_week) / 7 + 1))",
            forecast_weeks=f"""IF(series_weeks < {MIN_SERIES_WEEKS}, 0,
                                  int(greatest(datediff({forecast_end_sql}, {forecast_start_sql}) / 7 + 1, 0)))""",
            outcome=f"""CASE WHEN series_weeks = 0 THEN 'no_sales'
                             WHEN series_weeks < {MIN_SERIES_WEEKS} THEN 'too_short'
                             WHEN forecast_weeks = 0 THEN 'outside_year'
                             ELSE 'forecast' END""",
        ),
    )


def backtest_unit_forecast(
    history: DataFrame, cutoff: date, holdout_weeks: int, horizon: int
) -> DataFrame:
    """Compare each product's forecast with actuals and the baseline over the ``holdout_weeks`` after ``cutoff``.

    ``cutoff`` must be a Sunday. Products whose horizon ends before the last holdout week are excluded.
    """
    holdout_period = DateRange.trailing_weeks(
        cutoff + holdout_weeks * WEEK, holdout_weeks
    )
    baseline_period = DateRange.trailing_weeks(cutoff, BASELINE_WEEKS)
    history = materialize(history)
    predictions = (
        unit_forecast(
            history.filter(DateRange(end=cutoff).contains("ds")),
            holdout_period,
            horizon,
        )
        .groupBy("part_code")
        .agg(
            *alias_columns(
                predicted_weeks="count(*)", forecast_units=F.sum(clip_lower("yhat"))
            )
        )
        .filter(f"predicted_weeks = {holdout_weeks}")
    )
    actuals = history.groupBy("part_code").agg(
        *alias_columns(
            actual_units=sum_or_zero("y", holdout_period.contains("ds")),
            baseline_units=sum_or_zero("y", baseline_period.contains("ds"))
            * holdout_weeks
            / BASELINE_WEEKS,
        )
    )
    return actuals.join(predictions, "part_code").selectExpr(
        *actuals.columns,
        "forecast_units",
        "abs(forecast_units - actual_units) AS abs_error",
    )


def project_stockout_weeks(
    forecast: DataFrame,
    products: DataFrame,
    unposted: DataFrame,
    open_orders: DataFrame,
    as_of: date,
) -> DataFrame:
    """Find the first week each listed product's cumulative forecast exceeds its shelf stock plus open orders.

    The week containing ``as_of`` is excluded, since some of its sales have already been deducted from stock.
    """
    future_forecast = forecast.filter(
        DateRange(start=get_week_end(as_of) + WEEK).contains("ds")
    )
    inbound_units = open_orders.groupBy("part_code").agg(
        F.sum("outstanding").alias("arriving")
    )
    available_stock = join_all(
        products, [unposted.select("part_code", "up_qty"), inbound_units], "part_code"
    ).selectExpr(
        "part_code",
        "total_onhand - zeroifnull(up_qty) + zeroifnull(arriving) AS available_units",
    )
    return (
        future_forecast.withColumn(
            "used_up",
            F.sum("forecasted_sales").over(
                Window.partitionBy("part_code").orderBy("ds")
            ),
        )
        .join(available_stock, "part_code")
        .groupBy("part_code", "available_units")
        .agg(
            *alias_columns(
                weeks_ahead="int(count(*))",
                forecast_units="sum(forecasted_sales)",
                stockout_week="min(IF(used_up > available_units, ds, NULL))",
            )
        )
        .selectExpr(
            "part_code",
            "weeks_ahead",
            "available_units",
            "forecast_units",
            "stockout_week",
            "greatest(forecast_units - available_units, 0) AS shortfall_units",
        )
    )
