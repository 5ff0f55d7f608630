"""Data quality checks for invalid invoice lines, duplicate lines and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import as_money_total, sum_money, sum_or_zero
from caskline.functions.columns import as_column, alias_columns
from caskline.functions.parsing import is_blank, parse_code
from caskline.operators.cleaning import (
    AMOUNT_COLUMNS,
    CODE_POLICIES,
    LINE_FIELDS,
    parse_invoice_lines,
)
from caskline.operators.grouping import estimate_partition_count, repartition_and_group

# Maximum rounding difference allowed between quantity times price and the line's extended price.
EXTENSION_TOLERANCE = "0.01"


class ForeignKey(NamedTuple):
    """A foreign key from the referencing tables in ``users`` to the ``master`` table."""

    problem: str
    key: str
    master: str
    users: tuple[str, ...]
    is_code: bool = False
    is_unique: bool = True


FOREIGN_KEYS = (
    ForeignKey(
        "unknown_product",
        "part_code",
        "stock_items",
        (
            "invoice_lines",
            "open_pos",
            "po_history",
            "allowance_rules",
            "chain_assortments",
            "vendor_status",
            "monthly_specials",
        ),
        is_code=True,
    ),
    ForeignKey("unknown_customer", "customer", "customer_list", ("invoice_lines",)),
    ForeignKey(
        "unknown_vendor",
        "vendor_code",
        "vendor_index",
        ("invoice_lines", "stock_items", "allowance_rules"),
    ),
    ForeignKey(
        "unknown_invoice",
        "invoice_number",
        "invoice_lines",
        ("unposted_invoices",),
        is_code=True,
        is_unique=False,
    ),
)
FOREIGN_KEY_TABLES = tuple(
    dict.fromkeys(table for fk in FOREIGN_KEYS for table in (fk.master, *fk.users))
)


def validate_invoice_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse the lines and list their failed checks in ``reasons``. Invalid lines keep their raw values in ``stored``.

    Returns, zero quantities and duplicate lines are considered valid.
    """
    raw_columns = alias_columns(
        stored="struct(*)", **{f"stored_{name}": name for name in AMOUNT_COLUMNS}
    )
    lines = parse_invoice_lines(raw_lines.select("*", *raw_columns))
    checks = {
        "no_invoice_number": is_blank("invoice_number"),
        "no_customer": is_blank("customer"),
        "no_part_code": "NOT has_part_code",
        "bad_part_code": "has_part_code AND part_code IS NULL AND NOT is_credit",
        "bad_date": "invoice_date IS NULL",
        "no_quantity": "qty_sold IS NULL",
        "bad_amount": reduce(
            or_,
            [F.isnull(name) & ~is_blank(f"stored_{name}") for name in AMOUNT_COLUMNS],
        ),
        "extension_mismatch": f"abs(qty_sold * sold_for - extended_price) > {EXTENSION_TOLERANCE}",
    }
    failed_checks = F.concat_ws(
        ",",
        *[F.when(as_column(condition), reason) for reason, condition in checks.items()],
    )
    return (
        lines.withColumn("reasons", F.nullif(failed_checks, F.lit("")))
        .withColumns(
            {
                "reasons": F.split("reasons", ","),
                "stored": F.expr("IF(reasons IS NULL, NULL, stored)"),
            }
        )
        .drop(*[f"stored_{name}" for name in AMOUNT_COLUMNS])
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per duplicated invoice line, with the excess units and revenue from its duplicates."""
    return (
        repartition_and_group(
            lines, {name: name for name in LINE_FIELDS}, estimate_partition_count(lines)
        )
        .agg(
            *alias_columns(
                first_row_no="min(row_no)", last_row_no="max(row_no)", copies="count(*)"
            )
        )
        .filter("copies > 1")
        .select(
            "first_row_no",
            "last_row_no",
            "copies",
            "invoice_number",
            "part_code",
            *alias_columns(
                excess_units="qty_sold * (copies - 1)",
                excess_revenue=as_money_total("extended_price * (copies - 1)"),
            ),
        )
    )


def compute_code_policy_totals(lines: DataFrame) -> DataFrame:
    """Compute totals under each of the ``CODE_POLICIES``, to reconcile differences between reports."""
    by_code = lines.groupBy("part_code", "has_part_code", "is_credit").agg(
        *alias_columns(
            lines="count(*)", units="sum(qty_sold)", revenue="sum(extended_price)"
        )
    )
    totals = [
        F.struct(
            *alias_columns(
                policy=F.lit(name),
                line_count=sum_or_zero("lines", filter_sql),
                null_code_lines=sum_or_zero(
                    "lines", f"{filter_sql} AND ({code_sql}) IS NULL"
                ),
                products=f"count(DISTINCT IF({filter_sql}, {code_sql}, NULL))",
                units=sum_or_zero("units", filter_sql),
                revenue=sum_money("revenue", filter_sql),
            )
        )
        for name, (filter_sql, code_sql) in CODE_POLICIES.items()
    ]
    return by_code.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def find_key_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys and duplicate primary keys in the ``FOREIGN_KEY_TABLES``."""
    return reduce(
        DataFrame.unionByName,
        [_check_foreign_key(fk, raw_tables) for fk in FOREIGN_KEYS],
    )


def _check_foreign_key(
    fk: ForeignKey, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find violations by counting each key across the union of the tables, which takes one shuffle and no join."""
    tables = (fk.master, *fk.users)
    key = (parse_code(fk.key) if fk.is_code else F.col(fk.key)).alias("key")
    key_dfs = [
        raw_tables[table].select(key, *alias_columns(source=str(i)))
        for i, table in enumerate(tables)
    ]
    counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("key")
        .agg(
            *alias_columns(
                **{
                    table: f"count(key) FILTER (WHERE source = {i})"
                    for i, table in enumerate(tables)
                }
            )
        )
    )
    checks = [
        f"'{fk.problem}', '{child_table}', IF({fk.master} = 0, {child_table}, 0)"
        for child_table in fk.users
    ]
    if fk.is_unique:
        checks.append(
            f"'repeated_key', '{fk.master}', IF({fk.master} > 1, {fk.master}, 0)"
        )
    return (
        counts.selectExpr(
            "key",
            f"stack({len(checks)}, {', '.join(checks)}) AS (problem, source_table, row_count)",
        )
        .filter("row_count > 0")
        .selectExpr("problem", "source_table", "string(key) AS key_text", "row_count")
    )
