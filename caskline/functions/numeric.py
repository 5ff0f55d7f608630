"""Rounding and division rules used by the reports. Results are never infinite or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskline.functions.columns import Expression, as_column

# Sentinel values that the buyers' report shows in place of positive and negative infinity.
POSITIVE_INF_SENTINEL = -999.0
NEGATIVE_INF_SENTINEL = -100.0


def round_half_even(value: Expression, decimals: int = 2) -> Column:
    """Round a double by scaling it, rounding half to even and scaling back.

    This differs from ``bround``, which uses the decimal representation of the double: for 1.015,
    ``bround`` gives 1.02 and this gives 1.01. Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale + 0.0


def zero_division_sentinel(numerator: Expression) -> Column:
    """Return the sentinel for ``numerator`` divided by zero, based on its sign. Zero divided by zero gives 0."""
    column = as_column(numerator)
    return (
        F.when(column > 0, POSITIVE_INF_SENTINEL)
        .when(column < 0, NEGATIVE_INF_SENTINEL)
        .otherwise(0.0)
    )


def divide_with_sentinels(numerator: Expression, divisor: Expression) -> Column:
    """Divide two expressions, falling back to ``zero_division_sentinel`` when the divisor is zero."""
    return F.coalesce(
        F.try_divide(as_column(numerator), as_column(divisor)),
        zero_division_sentinel(numerator),
    )


def safe_divide(numerator: str, divisor: str) -> Column:
    """Divide two SQL expressions as doubles without rounding, returning null when the divisor is zero."""
    return F.expr(f"try_divide(double({numerator}), double({divisor})) + 0")


def full_cases(units: str, case_pack: str = "case_pack") -> Column:
    """Convert units to whole cases, rounding down. Exact at any magnitude; null if the case pack is zero."""
    return F.expr(
        f"IF({case_pack} > 0, (({units}) - pmod({units}, {case_pack})) DIV {case_pack}, NULL)"
    )


def cases_to_cover(units: str, case_pack: str = "case_pack") -> Column:
    """Convert units to whole cases, rounding up. Null if the case pack is zero."""
    return full_cases(f"({units}) + {case_pack} - 1", case_pack)


def clip_lower(value: Expression, lower_bound: int = 0) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    column = as_column(value)
    return F.when(column < lower_bound, lower_bound).otherwise(column)
