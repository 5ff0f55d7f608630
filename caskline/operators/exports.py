"""Parse and audit invoice exports: tab-separated files that each have their own preamble and header.

``export_lines`` has one row per line of text, with ``file_name``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import as_money_total, sum_or_zero
from caskline.functions.columns import alias_columns
from caskline.functions.parsing import parse_date, parse_money
from caskline.functions.text import split_tab_separated
from caskline.operators.cleaning import LINE_FIELDS
from caskline.operators.joins import join_lookup
from caskline.schemas import INVOICE_LINES

PREAMBLE_LINES = 6
INVOICE_HEADERS = {column: INVOICE_LINES.header(column) for column in LINE_FIELDS}


def parse_export_rows(
    export_lines: DataFrame,
    headers: Mapping[str, str] = INVOICE_HEADERS,
    preamble: int = PREAMBLE_LINES,
) -> DataFrame:
    """Return one row per data line, with a string column for each of ``headers``, matched against its file's header."""
    return _align_fields_to_headers(export_lines, headers, preamble).select(
        "file_name", "line_no", *headers
    )


def parse_export_rows_with_extra_fields(
    export_lines: DataFrame, preamble: int = PREAMBLE_LINES
) -> DataFrame:
    """Like ``parse_export_rows``, plus ``further_fields``: a JSON object of values under other named headers, or null.

    Extra headers are stored as data rather than in the schema, so there can be any number of them.
    """
    return _align_fields_to_headers(export_lines, INVOICE_HEADERS, preamble).drop(
        "_surplus_fields"
    )


def audit_exports(export_lines: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Return one row per file with its missing columns, ragged row counts, date range and control total."""
    audited_headers = {
        column: INVOICE_HEADERS[column] for column in ("invoice_date", "extended_price")
    }
    file_stats = (
        _align_fields_to_headers(export_lines, audited_headers, preamble)
        .withColumn("invoice_date", parse_date("invoice_date"))
        .groupBy("file_name")
        .agg(
            *alias_columns(
                data_rows="count(*)",
                short_rows="count_if(_surplus_fields < 0)",
                long_rows="count_if(_surplus_fields > 0)",
                first_date="min(invoice_date)",
                last_date="max(invoice_date)",
                revenue=sum_or_zero(parse_money("extended_price")),
            )
        )
    )
    missing_columns_sql = ", ".join(
        f"IF(array_contains(header, '{header}'), NULL, '{column}')"
        for column, header in sorted(INVOICE_HEADERS.items())
    )
    unknown_headers = F.filter(
        "header", lambda name: ~name.isin("", *INVOICE_HEADERS.values())
    )
    return (
        export_lines.select("file_name")
        .distinct()
        .join(_parse_file_headers(export_lines, preamble), "file_name", "left")
        .join(file_stats, "file_name", "left")
        .fillna(0, subset=["data_rows", "short_rows", "long_rows"])
        .select(
            "file_name",
            *alias_columns(has_header="header IS NOT NULL"),
            "data_rows",
            "short_rows",
            "long_rows",
            *alias_columns(
                missing_columns=f"concat_ws(',', {missing_columns_sql})",
                unknown_headers=F.zeroifnull(F.array_size(unknown_headers)),
            ),
            "first_date",
            "last_date",
            *alias_columns(revenue=as_money_total("zeroifnull(revenue)")),
        )
    )


def _align_fields_to_headers(
    export_lines: DataFrame, headers: Mapping[str, str], preamble: int
) -> DataFrame:
    """Map the fields of each data line to columns by header. Positions are resolved once per file, not per line."""
    positions = F.array(
        *[F.array_position("header", header).cast("int") for header in headers.values()]
    )
    extra_headers = F.array_except("header", F.lit(["", *INVOICE_HEADERS.values()]))
    extra_positions = F.map_from_arrays(
        extra_headers,
        F.transform(
            extra_headers, lambda name: F.array_position("header", name).cast("int")
        ),
    )
    layouts = _parse_file_headers(export_lines, preamble).select(
        "file_name",
        *alias_columns(places=positions, further=extra_positions, width="size(header)"),
    )
    data_lines = export_lines.filter(
        rf"line_no > {preamble + 1} AND line_text NOT IN ('', '\r')"
    )
    field_exprs = {
        column: f"nullif(get(fields, places[{index}] - 1), '')"
        for index, column in enumerate(headers)
    }
    extra_fields_sql = "map_filter(transform_values(further, (_, place) -> get(fields, place - 1)), (_, field) -> field != '')"
    return _with_fields(
        join_lookup(data_lines, layouts, "file_name", "inner", spread_by="line_no")
    ).select(
        "file_name",
        "line_no",
        *alias_columns(
            **field_exprs,
            further_fields=f"IF(size(further) > 0, nullif(to_json({extra_fields_sql}), '{{}}'), NULL)",
            _surplus_fields="size(fields) - width",
        ),
    )


def _parse_file_headers(export_lines: DataFrame, preamble: int) -> DataFrame:
    header_lines = _with_fields(export_lines.filter(f"line_no = {preamble + 1}"))
    return header_lines.selectExpr(
        "file_name", "transform(fields, name -> upper(name)) AS header"
    )


def _with_fields(export_lines: DataFrame) -> DataFrame:
    strip_cr_sql = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return export_lines.withColumn("line_text", F.expr(strip_cr_sql)).withColumn(
        "fields", split_tab_separated("line_text")
    )
