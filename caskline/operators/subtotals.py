"""Pre-aggregate the invoice history once for reports that do not need line-level detail.

A subtotal row resembles an invoice line with a null ``part_code``, holding its group's units, revenue and latest date.
Operators that count and sort rows with these helpers return the same result for invoice lines and subtotals.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns
from caskline.functions.dates import DateRange
from caskline.session import materialize

# Encode (date, row number) as one decimal. Null dates sort first, so an undated line never overrides a dated one in
# account assignment. Unlike a struct or string, the key is fixed-width, which lets Spark avoid a sort-based aggregate.
LINE_SORT_KEY = (
    "coalesce(unix_date(invoice_date), -9999999) * 100000000000000000000BD + row_no"
)


class Subtotals(NamedTuple):
    """Invoice lines aggregated at two grains. Both group merchandise separately from fees."""

    by_account: DataFrame
    """Grouped by customer, salesperson and period bucket."""
    by_day: DataFrame


def compute_line_subtotals(lines: DataFrame, periods: Sequence[DateRange]) -> Subtotals:
    """Materialize both grains in one pass. Date filters on the account subtotals are only valid for ``periods``."""
    # Bucket dates at the period boundaries. A date's bucket index is the number of boundaries before it.
    bucket_terms = [
        f"int(invoice_date >= DATE '{period.start}') + int(invoice_date > DATE '{period.end}')"
        for period in periods
    ]
    account_keys = ["customer", "salesperson", "_stretch", "has_part_code"]
    day_keys = ["_day", "has_part_code"]
    subtotals = materialize(
        lines.select(
            "*",
            *alias_columns(
                _stretch=" + ".join(["0", *bucket_terms]), _day="invoice_date"
            ),
        )
        .groupingSets([account_keys, day_keys], *account_keys, "_day")
        .agg(
            *alias_columns(
                qty_sold="sum(qty_sold)",
                extended_price="sum(extended_price)",
                invoice_date="max(invoice_date)",
                _lines="count(*)",
                _priced_lines="count(extended_price)",
                _place=f"max({LINE_SORT_KEY})",
                _is_day="grouping(_day) = 0",
            )
        )
        .drop("_stretch", "_day")
    ).withColumn("part_code", F.lit(None).cast("bigint"))
    return Subtotals(
        subtotals.filter("NOT _is_day"),
        subtotals.filter("_is_day").drop("customer", "salesperson"),
    )


def is_preaggregated(lines: DataFrame) -> bool:
    return "_lines" in lines.columns


def line_weight_sql(lines: DataFrame) -> str:
    """Return a SQL expression for the number of invoice lines that a row represents."""
    return "_lines" if is_preaggregated(lines) else "1"


def count_lines_sql(lines: DataFrame) -> str:
    """Return a SQL aggregate that counts invoice lines, whether or not the input is pre-aggregated."""
    return "sum(_lines)" if is_preaggregated(lines) else "count(*)"


def count_priced_lines_sql(lines: DataFrame) -> str:
    """Like ``count_lines_sql``, but count only lines with a non-null ``extended_price``."""
    return "sum(_priced_lines)" if is_preaggregated(lines) else "count(extended_price)"


def line_sort_key_sql(lines: DataFrame) -> str:
    """Return a SQL expression for the ``LINE_SORT_KEY`` of a line, or of the latest line in a subtotal."""
    return "_place" if is_preaggregated(lines) else LINE_SORT_KEY
