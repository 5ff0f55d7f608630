"""Upsert invoice exports into the stored history, replacing whole invoices.

Stored lines are typed lines with two extra columns: ``source_file``, the export they came from, and
``was_booked``, whether their invoice was in the history before any export. For an exported line, ``row_no``
is its line number in the source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import sum_money
from caskline.functions.columns import alias_columns
from caskline.functions.parsing import parse_integer
from caskline.operators.cleaning import (
    LINE_FIELDS,
    TYPED_LINE_SCHEMA,
    parse_invoice_lines,
)
from caskline.operators.joins import join_lookup
from caskline.operators.ordering import with_row_number, with_running_total

STORED_LINE_SCHEMA = f"{TYPED_LINE_SCHEMA}, source_file string, was_booked boolean"


def build_initial_history(lines: DataFrame) -> DataFrame:
    """Convert the booked lines to the stored line schema."""
    typed_columns = ("row_no", *LINE_FIELDS, "has_part_code", "is_credit")
    return lines.selectExpr(
        *typed_columns, "string(NULL) AS source_file", "true AS was_booked"
    )


def get_replacement_lines(history: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Return the full set of lines to upsert for each exported invoice.

    Each invoice is taken from the latest export that contains it, and is skipped if the stored version is from
    a later export. This makes the merge idempotent and independent of the order in which exports are applied.
    """
    exported_lines = _parse_export_lines(export_rows)
    incoming_versions = exported_lines.selectExpr(
        "invoice_number", "source_file", "false AS was_booked"
    )
    existing_lines = join_lookup(
        history,
        incoming_versions.select("invoice_number").distinct(),
        "invoice_number",
        "left_semi",
    )
    latest_versions = (
        incoming_versions.unionByName(existing_lines.select(*incoming_versions.columns))
        .groupBy("invoice_number")
        .agg(
            *alias_columns(
                source_file="max(source_file)", was_booked="bool_or(was_booked)"
            )
        )
    )
    return join_lookup(
        exported_lines, latest_versions, ["invoice_number", "source_file"], "inner"
    ).select(*history.columns)


def build_history_from_exports(export_rows: DataFrame) -> DataFrame:
    """Build the stored history from exports alone, taking each invoice from its latest export."""
    exported_lines = _parse_export_lines(export_rows)
    latest_versions = exported_lines.groupBy("invoice_number").agg(
        *alias_columns(source_file="max(source_file)", was_booked="false")
    )
    return join_lookup(
        exported_lines, latest_versions, ["invoice_number", "source_file"], "inner"
    )


def assign_global_row_numbers(history: DataFrame) -> DataFrame:
    """Assign the globally unique ``row_no`` that reports need: booked lines first, then each export in order.

    Each export's row numbers are offset past those of the preceding files, which avoids shuffling the lines. If the
    offsets would overflow, this falls back to sorting and renumbering the lines.
    """
    file_ranges = history.groupBy("source_file").agg(
        *alias_columns(
            last="CAST(max(row_no) AS DECIMAL(20))",
            span="CAST(max(row_no) AS DECIMAL(20)) - min(row_no) + 1",
        )
    )
    offsets = with_running_total(
        file_ranges, "span", ["source_file"], "reach"
    ).selectExpr(
        "struct(source_file) AS file",
        "try_cast(reach - last AS BIGINT) AS shift",
        "try_cast(reach AS BIGINT) AS reach",
    )
    if offsets.filter("shift IS NULL OR reach IS NULL").isEmpty():
        numbered = join_lookup(
            history.withColumn("file", F.struct("source_file")), offsets, "file"
        )
        numbered = numbered.withColumn("place", F.expr("row_no + shift"))
    else:
        numbered = with_row_number(history, ["source_file", "row_no"], "place")
    return numbered.withColumn("row_no", F.col("place")).select(*history.columns)


def summarize_invoices(history: DataFrame) -> DataFrame:
    """Return one row per non-null invoice number in the history, with its merge action, line count and revenue."""
    action_expr = "CASE WHEN source_file IS NULL THEN 'kept' WHEN was_booked THEN 'replaced' ELSE 'inserted' END"
    return (
        history.filter("invoice_number IS NOT NULL")
        .groupBy("invoice_number", F.expr(action_expr).alias("action"), "source_file")
        .agg(*alias_columns(line_count="count(*)", revenue=sum_money("extended_price")))
    )


def _parse_export_lines(export_rows: DataFrame) -> DataFrame:
    return parse_invoice_lines(
        export_rows.filter("invoice_number IS NOT NULL")
        .withColumnsRenamed({"file_name": "source_file", "line_no": "row_no"})
        .withColumns(
            {name: parse_integer(name) for name in ("vendor_code", "qty_sold")}
        )
    )
