"""Read text files in parallel as numbered lines or delimited records, preserving file order."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from caskline.filesystem import qualify_path
from caskline.functions.columns import evaluate_once, alias_columns
from caskline.functions.parsing import parse_integer
from caskline.functions.text import (
    ends_inside_quotes,
    has_runaway_quote,
    split_raw_fields,
    unquote_field,
)
from caskline.schemas import FLAG, NUMBER, InputError, InputSchema
from caskline.session import materialize
from caskline.sources.blocks import (
    collect_block_stats,
    with_block_values,
    with_block_metadata,
    with_block_positions,
)

# These files are edited by hand, which invalidates the checksum files that Hadoop keeps next to local files.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files under ``path`` and apply ``add_line_numbers``. Only LF terminates a line."""
    return add_line_numbers(
        with_block_metadata(
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        ),
        path,
    )


def add_line_numbers(df: DataFrame, base_dir: str) -> DataFrame:
    """Number the lines of a text scan that has block metadata.

    Returns ``file_name`` (the path relative to ``base_dir``), ``line_no`` and ``line_text``.
    """
    lines_df = with_block_positions(df)
    depth = len(_split_path(qualify_path(df.sparkSession, base_dir)))
    block_values = []
    for file, blocks in collect_block_stats(lines_df).items():
        file_name = "/".join(
            _split_path(unquote(file))[depth:] or _split_path(unquote(file))[-1:]
        )
        line_no = 1
        for block in blocks:
            block_values.append((block["_block"], file_name, line_no - block.first))
            line_no += block.rows
    return with_block_values(
        lines_df, block_values, file_name=pa.string(), shift=pa.int64()
    ).selectExpr("file_name", "_place + shift AS line_no", "value AS line_text")


def read_delimited(
    spark: SparkSession,
    path: str,
    input_schema: InputSchema,
    separator: str | None = None,
    *,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read one or more delimited files with a common header into the columns of ``input_schema``.

    Headers are matched case-insensitively by column name or source header; extra columns are ignored. Outside
    quotes, CR, LF and CRLF each terminate a record, and empty lines and byte-order marks are skipped. An unclosed
    quote raises ``InputError``. Empty fields and unparseable numbers become null. ``row_no`` is the record's
    position across all files, unless the files provide that column. This behavior is independent of file size.
    """
    separator = separator or input_schema.separator
    lines_df = with_block_positions(
        with_block_metadata(
            spark.read.options(**_NO_CHECKSUM_OPTIONS).text(path)
        ).filter("value != ''")
    )
    header = _read_header(lines_df, separator)
    column_indexes = _match_headers(header.names, input_schema, path)

    is_header = (F.length("value") == len(header.value)) & (
        F.upper("value") == F.upper(F.lit(header.value))
    )
    blocks_by_file = collect_block_stats(
        lines_df,
        header=F.min(F.when(is_header, F.col("_place"))),
        has_open_quote=F.bool_or(ends_inside_quotes(F.col("value"), separator)),
    )
    for file, blocks in blocks_by_file.items():
        if blocks[0].header != blocks[0].first:
            raise InputError(
                f"The files in {path} differ in their headers; {unquote(file)} lacks {header.value!r}"
            )
    if any(
        block.has_open_quote for blocks in blocks_by_file.values() for block in blocks
    ):
        records_df = _read_multiline_records(spark, path, separator)
    else:
        records_df = _get_single_line_records(lines_df, blocks_by_file)

    def extract_field(index: int) -> Column:
        field = F.get("fields", index)
        return F.when(
            ~field.isin([""] if keep_empty_text else ["", '""']), unquote_field(field)
        )

    parsers = {
        NUMBER: parse_integer,
        FLAG: lambda column: f"try_cast({column} AS BOOLEAN)",
    }
    string_cols = {"row_no": "row_no"} | {
        column: extract_field(index) for column, index in column_indexes.items()
    }
    typed_cols = {"row_no": "row_no"} | {
        column: parsers.get(input_schema.columns[column], F.col)(column)
        for column in column_indexes
    }
    fields_df = records_df.select(
        "row_no",
        evaluate_once(split_raw_fields(F.col("value"), separator)).alias("fields"),
    )
    return (
        fields_df.select(*alias_columns(**string_cols))
        .select(*alias_columns(**typed_cols))
        .select(*input_schema.columns)
    )


def _read_header(lines_df: DataFrame, separator: str) -> Row:
    """Return the first line of one of the files as ``value``, with its parsed column ``names``."""
    columns = "value", F.transform(
        split_raw_fields(F.col("value"), separator), unquote_field
    ).alias("names")
    return (
        lines_df.filter("_start = 0").select(*columns).first()
        or lines_df.orderBy("_file", "_start", "_place").select(*columns).first()
        or Row(value="", names=[])
    )


def _get_single_line_records(
    lines_df: DataFrame, blocks_by_file: dict[str, list[Row]]
) -> DataFrame:
    """Number each line after its file's header as one record. Assumes that no quoted field contains a line break."""
    block_values, last_row = [], 0
    for blocks in blocks_by_file.values():
        header_row, last_row = last_row, last_row - 1
        for block in blocks:
            block_values.append(
                (block["_block"], last_row + 1 - block.first, header_row)
            )
            last_row += block.rows
    offsets_df = with_block_values(
        lines_df, block_values, shift=pa.int64(), header_row=pa.int64()
    )
    return offsets_df.withColumn("row_no", F.expr("_place + shift")).filter(
        "row_no > header_row"
    )


def _read_multiline_records(
    spark: SparkSession, path: str, separator: str
) -> DataFrame:
    """Reassemble records that span multiple lines while still reading blocks in parallel.

    A block's initial quote state is unknown, so it is parsed speculatively as starting both outside and inside
    quotes. The driver then iterates over the blocks' end states in order to select the correct parse for each.
    """
    lines_df = _read_lines_with_quote_states(spark, path, separator)
    blocks_by_file = collect_block_stats(lines_df, outcomes="max_by(ways, _place)")
    block_values, last_row = [], 0
    for file, blocks in blocks_by_file.items():
        header_row = last_row
        next_row = last_row
        in_quotes = False
        for block in blocks:
            block_values.append((block["_block"], int(in_quotes), next_row, header_row))
            end_state = block.outcomes[in_quotes]
            in_quotes = end_state.is_inside
            next_row = next_row + end_state.earlier_records + end_state.ends_record
        if in_quotes:
            raise _unclosed_quote_error(file)
        last_row = max(header_row, next_row - 1)

    records_df = materialize(
        with_block_values(
            lines_df,
            block_values,
            way=pa.int32(),
            shift=pa.int64(),
            header_row=pa.int64(),
        )
        .withColumn("row_no", F.expr("ways[way].earlier_records + shift"))
        .filter(
            "row_no > header_row AND (ways[way].is_inside OR ways[way].ends_record)"
        )
        .groupBy("_file", "row_no")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list((_start, _place, line))).line, '') AS value"
            )
        )
        .withColumn("value", F.rtrim("value", F.lit("\r\n")))
    )
    if (
        malformed_row := records_df.filter(has_runaway_quote(F.col("value"), separator))
        .select("_file")
        .first()
    ):
        raise _unclosed_quote_error(malformed_row["_file"])
    return records_df


def _read_lines_with_quote_states(
    spark: SparkSession, path: str, separator: str
) -> DataFrame:
    """Read each ``line`` with its terminator and its quote states (``ways``) for a block starting outside or inside quotes.

    A line either sets the quote state regardless of the previous state, preserves it, or toggles it. The state after
    any line is therefore the last state that was set, inverted once for each toggle since then.
    """
    raw_df = with_block_metadata(
        spark.read.options(**_NO_CHECKSUM_OPTIONS).text(path, lineSep="\n")
    )
    line = F.explode(
        F.regexp_extract_all(
            F.concat("value", F.lit("\n")), F.lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0
        )
    )
    content = F.rtrim("line", F.lit("\r\n"))
    block_window = Window.partitionBy("_block").orderBy("_place")
    running_window, preceding_window = (
        block_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )

    def build_quote_state(starts_in_quotes: bool) -> Column:
        in_quotes = F.coalesce("settled", F.lit(starts_in_quotes)) != F.col("flipped")
        ends_record = ~in_quotes & (content != "")
        preceding_records = F.count_if(ends_record).over(preceding_window)
        return F.struct(
            *alias_columns(
                is_inside=in_quotes,
                ends_record=ends_record,
                earlier_records=preceding_records,
            )
        )

    return (
        with_block_positions(raw_df.select("_file", "_start", line.alias("line")))
        .withColumn("opens", ends_inside_quotes(content, separator))
        .withColumn(
            "stays_open", ends_inside_quotes(F.concat(F.lit('"'), content), separator)
        )
        .withColumn(
            "flipped",
            F.count_if(F.expr("opens AND NOT stays_open")).over(running_window) % 2
            == 1,
        )
        .withColumn(
            "settled",
            F.last(F.expr("IF(opens = stays_open, opens != flipped, NULL)"), True).over(
                running_window
            ),
        )
        .withColumn("ways", F.array(build_quote_state(False), build_quote_state(True)))
    )


def _unclosed_quote_error(file: str) -> InputError:
    return InputError(f"{unquote(file)} has a quote that is not closed")


def _split_path(path: str) -> list[str]:
    return [segment for segment in path.split("/") if segment]


def _match_headers(
    headers: list[str], input_schema: InputSchema, path: str
) -> dict[str, int]:
    """Map each schema column to the index of its matching header."""

    def normalize(header: str) -> str:
        return header.strip("\ufeff ").replace("_", " ").upper()

    header_indexes = {
        normalize(header): index for index, header in reversed(list(enumerate(headers)))
    }
    column_indexes = {
        column: header_indexes.get(
            normalize(column),
            header_indexes.get(normalize(input_schema.header(column))),
        )
        for column in input_schema.columns
    }
    missing = [
        input_schema.header(column)
        for column, index in column_indexes.items()
        if index is None and column != "row_no"
    ]
    if missing:
        raise InputError(
            f"{path} lacks the headers {', '.join(missing)}; it has {', '.join(headers) or 'none'}"
        )
    return {
        column: index for column, index in column_indexes.items() if index is not None
    }
