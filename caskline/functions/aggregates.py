"""Aggregate functions with the reports' null semantics: an empty sum is 0, and "last" ignores nulls.

All of them support map-side partial aggregation, so skewed keys add no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskline.functions.columns import Expression, as_column

MONEY_TOTAL_TYPE = "decimal(38,6)"


def sum_or_zero(value: Expression, where: Expression | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    filtered_value = (
        as_column(value)
        if where is None
        else F.when(as_column(where), as_column(value))
    )
    return F.zeroifnull(F.sum(filtered_value))


def sum_money(value: Expression, where: Expression | None = None) -> Column:
    """Apply ``sum_or_zero`` to monetary amounts. The sum is exact, so it does not depend on row order."""
    return as_money_total(sum_or_zero(value, where))


def as_money_total(value: Expression) -> Column:
    """Cast an amount to the decimal type used for all reported totals."""
    return as_column(value).cast(MONEY_TOTAL_TYPE)


def first_non_null(name: str, order_by: str = "row_no") -> Column:
    """Return the first non-null value of a column, ordered by the SQL expression ``order_by``."""
    return F.expr(f"min_by({name}, {order_by}) FILTER (WHERE {name} IS NOT NULL)")


def last_non_null(name: str, order_by: str = "row_no") -> Column:
    """Return the last non-null value of a column, ordered by the SQL expression ``order_by``."""
    return F.expr(f"max_by({name}, {order_by}) FILTER (WHERE {name} IS NOT NULL)")
