"""Weekly time series. ``ds`` is the week-ending Sunday and ``y`` is the weekly total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import sum_money, sum_or_zero
from caskline.functions.columns import all_not_null, alias_columns
from caskline.functions.dates import DateRange, week_ending
from caskline.operators.cleaning import apply_code_policy, filter_by_period
from caskline.operators.subtotals import count_lines_sql
from caskline.session import materialize


def aggregate_weekly_revenue(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate merchandise revenue and line count by week, omitting weeks with no lines. Supports streaming input."""
    return (
        apply_code_policy(lines, "purchasing")
        .filter(all_not_null(*keys, "invoice_date"))
        .groupBy(*keys, week_ending().alias("ds"))
        .agg(
            *alias_columns(
                y=sum_money("extended_price"), line_count=count_lines_sql(lines)
            )
        )
    )


def aggregate_weekly_units(lines: DataFrame, period: DateRange) -> DataFrame:
    """Aggregate net units by product and week, omitting weeks in which the product has no lines."""
    return (
        apply_code_policy(filter_by_period(lines, period), "forecast")
        .groupBy("part_code", week_ending().alias("ds"))
        .agg(sum_or_zero("qty_sold").alias("y"))
    )


def pack_series(weekly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect each series into one row, with ``weeks`` as a sorted array of ``(ds, y)`` structs.

    The array size is bounded by the number of calendar weeks, regardless of the number of invoice lines.
    """
    packed = weekly.groupBy(*keys).agg(
        *alias_columns(weeks="sort_array(collect_list(struct(ds, y)))")
    )
    return packed.filter("size(weeks) > 0")


def fill_missing_weeks(weekly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill the missing weeks between the first and the last week of each series."""
    return (
        pack_series(weekly, keys)
        .withColumn("next_ds", F.expr("slice(weeks.ds, 2, size(weeks))"))
        .selectExpr(*keys, "inline(arrays_zip(weeks, next_ds)) AS (week, next_ds)")
        .withColumn(
            "days_after",
            F.expr(
                "explode(sequence(0, zeroifnull(datediff(next_ds, week.ds) - 7), 7))"
            ),
        )
        .selectExpr(
            *keys,
            "date_add(week.ds, days_after) AS ds",
            "IF(days_after = 0, week.y, 0) AS y",
        )
    )


def compute_weekly_upserts(
    existing: DataFrame, increments: DataFrame, key: str
) -> DataFrame:
    """Return the rows to upsert in order to add the weekly ``increments`` to the gap-filled ``existing`` series.

    Only series present in ``increments`` are recomputed. ``change`` is ``inserted`` or ``updated``.
    """
    increments = materialize(increments)
    affected = materialize(
        existing.join(increments.select(key).distinct(), key, "left_semi").select(
            key, "ds", "y"
        )
    )
    merged = (
        affected.unionByName(increments).groupBy(key, "ds").agg(F.sum("y").alias("y"))
    )
    return (
        fill_missing_weeks(merged, [key])
        .join(affected.withColumnRenamed("y", "stored_y"), [key, "ds"], "left")
        .filter("y IS DISTINCT FROM stored_y")
        .selectExpr(
            key, "ds", "y", "IF(stored_y IS NULL, 'inserted', 'updated') AS change"
        )
    )
