"""Helpers for expressions given either as a ``Column`` or as a Spark SQL string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert a SQL expression string to a ``Column``. A ``Column`` is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: Expression) -> list[Column]:
    """Convert keyword arguments to aliased columns for ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{value} AS {quote_identifier(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in columns.items()
    ]


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark cannot inline it into downstream filters or joins."""
    return F.explode(F.array(column))


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this predicate can be pushed down to the scan."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
    )
