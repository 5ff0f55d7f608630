"""Parse the raw invoice history into typed lines and enrich them with master data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns, quote_identifier
from caskline.functions.dates import DateRange
from caskline.functions.parsing import (
    MONEY_TYPE,
    is_blank,
    may_be_in_years,
    parse_code,
    parse_date,
    parse_money,
)
from caskline.operators.joins import HotKeyStats, join_lookup
from caskline.operators.selection import get_first_per_key

AMOUNT_COLUMNS = (
    "base_price",
    "sold_for",
    "cost",
    "extended_price",
    "extended_cost",
    "total_gross_profit",
)

# Lines that match on all of these columns are duplicates.
LINE_FIELDS = (
    "invoice_number",
    "invoice_date",
    "customer",
    "salesperson",
    "part_code",
    "product_name",
    "vendor_code",
    "qty_sold",
    *AMOUNT_COLUMNS,
    "margin",
)

TYPED_LINE_SCHEMA = f"""
    row_no bigint, invoice_number string, invoice_date date, customer string, salesperson string,
    part_code bigint, product_name string, vendor_code bigint, qty_sold bigint,
    {", ".join(f"{name} {MONEY_TYPE}" for name in AMOUNT_COLUMNS)}, margin string, has_part_code boolean, is_credit boolean
"""

# The raw code of allowance credits, and the sentinel codes that sales reports use for fees and credits.
CREDIT_MARKER = "DA"
FEE_CODE = 9999
CREDIT_CODE = 99999

# Optional columns of typed lines, used only to speed up date range filters.
MONTH_PARTITION_COLUMN = "invoice_month"
_RAW_DATE_COLUMN = "printed_date"


class CodePolicy(NamedTuple):
    """SQL expressions over typed lines that define how a report handles blank and unparseable product codes."""

    keeps: str
    code: str = "part_code"


CODE_POLICIES = {
    "purchasing": CodePolicy(keeps="has_part_code"),
    "forecast": CodePolicy(keeps="part_code IS NOT NULL"),
    "sales": CodePolicy(
        keeps="true",
        code=f"CASE WHEN NOT has_part_code THEN {FEE_CODE} WHEN is_credit THEN {CREDIT_CODE} ELSE part_code END",
    ),
    "allowances": CodePolicy(keeps="true", code="coalesce(part_code, 0)"),
}


def parse_invoice_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse each line's date, code and amounts. No rows are dropped, and other columns pass through unchanged.

    Fees, credits and malformed codes all get a null ``part_code``. The added ``has_part_code`` and
    ``is_credit`` flags distinguish them.
    """
    flags = {
        "has_part_code": ~is_blank("part_code"),
        "is_credit": f"part_code <=> '{CREDIT_MARKER}'",
    }
    lines = parse_column_once(raw_lines, "invoice_date", parse_date).select(
        "*", *alias_columns(**flags)
    )
    lines = parse_column_once(lines, "part_code", parse_code)
    typed_lines = lines.withColumns(
        {name: parse_money(name) for name in AMOUNT_COLUMNS}
    )
    return typed_lines.selectExpr(*map(quote_identifier, raw_lines.columns), *flags)


def parse_column_once(
    df: DataFrame, name: str, parse: Callable[[str], Column]
) -> DataFrame:
    """Replace a string column with its parsed value, which becomes the last column.

    Spark inlines a column's expression into every filter and join condition on it, so a date range filter
    would parse each date three times. Unpivoting one column leaves the rows unchanged, but blocks predicate
    pushdown on that column. Other filters are still pushed to the scan, and the column is still pruned if unused.
    """
    other_columns = [
        quote_identifier(column) for column in df.columns if column != name
    ]
    return (
        df.withColumn(name, parse(name))
        .unpivot(other_columns, name, "_parsed", name)
        .drop("_parsed")
    )


def with_raw_date(raw_lines: DataFrame) -> DataFrame:
    """Add a copy of the unparsed date string, which speeds up ``filter_by_period`` on the typed lines."""
    return raw_lines.withColumn(_RAW_DATE_COLUMN, F.col("invoice_date"))


def filter_by_period(lines: DataFrame, period: DateRange) -> DataFrame:
    """Return the lines with an invoice date within ``period``.

    Uses partition pruning if the lines are partitioned by month. If the raw date column is present,
    other years are filtered out before parsing.
    """
    if MONTH_PARTITION_COLUMN in lines.columns:
        lines = lines.filter(
            DateRange(period.start.replace(day=1), period.end).contains(
                MONTH_PARTITION_COLUMN
            )
        )
    if _RAW_DATE_COLUMN in lines.columns:
        lines = lines.filter(
            may_be_in_years(_RAW_DATE_COLUMN, period.start.year, period.end.year)
        )
    return lines.filter(period.contains())


def apply_code_policy(lines: DataFrame, policy: str) -> DataFrame:
    """Filter the lines and map their product codes according to one of the ``CODE_POLICIES``."""
    filter_expr, code_expr = CODE_POLICIES[policy]
    return lines.filter(filter_expr).withColumn("part_code", F.expr(code_expr))


def get_key_accounts(customer_list: DataFrame) -> DataFrame:
    """Return the customers whose first row has any non-null ``key_account`` marker, along with that marker."""
    return (
        get_first_per_key(customer_list, "customer")
        .filter("key_account IS NOT NULL")
        .select("customer", "key_account")
    )


def enrich_invoice_lines(
    lines: DataFrame, accounts: DataFrame, product_records: DataFrame
) -> DataFrame:
    """Join the key-account marker and product attributes to every merchandise line."""
    attributes = ["case_pack", "vendor_name", "category_name", "sub_category_name"]
    merchandise = apply_code_policy(lines, "purchasing").select(
        "row_no",
        "invoice_number",
        "invoice_date",
        "customer",
        "salesperson",
        "part_code",
        "qty_sold",
        "extended_price",
    )
    hot_key_stats = HotKeyStats(merchandise, "customer", "part_code")
    with_accounts = join_lookup(merchandise, accounts, "customer", census=hot_key_stats)
    enriched = join_lookup(
        with_accounts,
        product_records.select("part_code", *attributes),
        "part_code",
        census=hot_key_stats,
    )
    return enriched.select(*merchandise.columns, "key_account", *attributes)
