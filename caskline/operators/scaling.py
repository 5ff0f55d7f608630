"""Feature scaling: z-score standardization and min-max normalization."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums depend on row order. Rounding the standard deviation to this many significant digits,
# and the mean to the same number of decimal places as it, makes scores independent of input partitioning.
_STABLE_DIGITS = 12
# Relative tolerance for treating doubles such as 0.1 and 0.3 / 3 as equal. Scaling would amplify their difference.
_FLOAT_EPSILON = 1e-15


class ColumnStats(NamedTuple):
    """The mean and the population standard deviation of a column, ignoring nulls."""

    mean: float
    deviation: float

    def z_score(self, column: str) -> Column:
        """Return the z-score of each value, or 0 if the value is null or the column is constant."""
        if self.deviation == 0:
            return F.lit(0.0)
        return F.expr(
            f"zeroifnull((double({column}) - {self.mean!r}D) / {self.deviation!r}D)"
        )


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the ``ColumnStats`` of each of the given columns in a single pass."""
    agg_exprs = [f"""struct(avg(double({name})) AS mean,
                   IF(max({name}) - min({name}) > {_FLOAT_EPSILON} * abs(max({name})), stddev_pop({name}), 0)
                       AS deviation) AS {name}""" for name in columns]
    stats_row = df.selectExpr(*agg_exprs).first()
    return {
        name: _round_stats(stats_row[name].mean or 0.0, stats_row[name].deviation)
        for name in columns
    }


def with_min_max_scaled(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with ``input_col`` min-max scaled to [0, 1], or 0 if all values are equal."""
    bounds = df.selectExpr(
        f"struct(double(min({input_col})) AS least, double(max({input_col})) AS greatest)"
    ).scalar()
    scaled = f"""IF(_bounds.least = _bounds.greatest, 0 * double({input_col}) + 0,
                   (double({input_col}) - _bounds.least) / (_bounds.greatest - _bounds.least))"""
    return (
        df.withColumn("_bounds", bounds)
        .withColumn(output_col, F.expr(scaled))
        .drop("_bounds")
    )


def _round_stats(mean: float, stddev: float) -> ColumnStats:
    if stddev == 0:
        return ColumnStats(mean, 0.0)
    decimals = _STABLE_DIGITS - math.ceil(math.log10(stddev))
    return ColumnStats(round(mean, decimals), round(stddev, decimals))
