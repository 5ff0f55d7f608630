"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from caskline.plans.statements import build_statement
from caskline.schemas import INPUT_SCHEMAS

AS_OF = date(2025, 8, 6)

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def override_spark_conf(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_tables(folder, **tables):
    """Write every input table as Parquet.

    Rows are dicts. ``row_no`` defaults to the row's 1-based position and other columns default to null.
    """
    for name, table_spec in INPUT_SCHEMAS.items():
        rows = [
            {"row_no": row_no, **row}
            for row_no, row in enumerate(tables.get(name, []), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table_spec.schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def line(day=AS_OF, part=1, qty=1, amount=None, **overrides):
    """Build a raw invoice line with the fields that every report requires."""
    return {
        "invoice_number": "1000",
        "invoice_date": day and str(day),
        "customer": "Corner Shop",
        "salesperson": "Rep 1",
        "part_code": part and str(part),
        "product_name": f"Product {part}",
        "vendor_code": 7,
        "qty_sold": qty,
        "sold_for": "9.50",
        "extended_price": None if amount is None else f"{amount:f}",
        **overrides,
    }


def item(part=1, on_hand=0, **overrides):
    """Build a raw inventory row for a listed product."""
    return {
        "part_code": str(part),
        "product_name": f"Product {part}",
        "case_pack": "12",
        "vendor_code": 7,
        "category_name": "Still Wine",
        "total_onhand": on_hand,
        "cost": "6.00",
        "weighted_cost": "5.00",
        "price": "10.00",
        "discontinued": False,
        "date_created": "1/2/20",
        **overrides,
    }


def rule(**overrides):
    """Build a raw rebate rule that by default pays 5 per case of product 1 throughout 2025."""
    validity = {"date_active": "2025-01-01", "expiration": "2025-12-31"}
    defaults = {"da_qty": 12, "da_amount": "5", "sell_price": "10.00", **validity}
    return {
        "part_code": "1.0",
        "vendor_code": 7,
        "case_pack": "99",
        **defaults,
        **overrides,
    }


def make_weekly_lines(values, last_week=date(2025, 8, 3), **overrides):
    """Build one invoice line per week, ending at ``last_week``.

    Each value is used as the line's amount and, after rounding, as its quantity.
    """
    first_week = last_week - timedelta(weeks=len(values) - 1)
    return [
        line(
            first_week + timedelta(weeks=week),
            qty=round(value),
            amount=value,
            **overrides,
        )
        for week, value in enumerate(values)
    ]


def make_export_lines(file_name, header, *data_lines):
    """Build the rows of one export file: a six-line preamble, the header and the data lines."""
    lines = ["Invoice line detail", "", "", "", "", "", header, *data_lines]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB over the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_records(folder, statement_name):
    """Run one of the library's SQL statements and return its rows as dicts."""
    columns, rows = run_sql(folder, build_statement(statement_name))
    return [dict(zip(columns, row)) for row in rows]


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows indexed by ``keys``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_matches_sql(df, folder, sql, tolerance=0.0):
    columns, rows = run_sql(folder, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows, tolerance)


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that two collections of rows are equal, ignoring order. Only floats may differ, within ``tolerance``."""

    def sort_rows(rows):
        def sort_key(row):
            floats_last = sorted(row, key=lambda value: isinstance(value, float))
            return [
                (type(value).__name__, 0 if value is None else value)
                for value in floats_last
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_export_files(folder, rows):
    """Write ``invoice_exports`` rows to text files. The rows must already be in line order."""
    folder.mkdir(exist_ok=True)
    for row in rows:
        with open(folder / row["file_name"], "a", encoding="utf-8", newline="") as file:
            file.write(row["line_text"] + "\n")
