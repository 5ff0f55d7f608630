"""Tests for reading inputs from Parquet and delimited text."""

import csv
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caskline.plans.inputs import Inputs
from caskline.plans.purchasing import reports as purchasing
from caskline.plans.statements import build_statement
from caskline.schemas import (
    INPUT_SCHEMAS,
    MONTHLY_SPECIALS,
    OPEN_POS,
    UNPOSTED_INVOICES,
    VENDOR_INDEX,
    InputError,
)
from caskline.session import get_shared_dir
from caskline.sources.text import read_delimited, read_lines
from tests.support import assert_matches_sql, assert_same_rows, override_spark_conf

SMALL_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
}


def write_delimited(path, rows, separator=","):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=separator, lineterminator="\n").writerows(rows)
    return str(path)


def export_table_as_text(source_dir, name, target_dir):
    schema = INPUT_SCHEMAS[name]
    columns = [column for column in schema.columns if column != "row_no"]
    rows = sorted(
        pq.read_table(f"{source_dir}/{name}.parquet").to_pylist(),
        key=lambda row: row.get("row_no", 0),
    )
    output_rows = [
        map(schema.header, columns),
        *([row[column] for column in columns] for row in rows),
    ]
    write_delimited(
        target_dir / f"{name}.{'csv' if schema.separator == ',' else 'txt'}",
        output_rows,
        schema.separator,
    )


def read_specials(spark, path, content, block_bytes):
    path.write_bytes(content.encode())
    with override_spark_conf(
        spark,
        {**SMALL_BLOCK_SETTINGS, "spark.sql.files.maxPartitionBytes": str(block_bytes)},
    ):
        return read_delimited(spark, str(path), MONTHLY_SPECIALS)


def test_purchase_report_from_text_files_matches_parquet(spark, tiny, tmp_path):
    for name in INPUT_SCHEMAS:
        export_table_as_text(tiny, name, tmp_path)
    assert_matches_sql(
        purchasing.purchase_report(spark, str(tmp_path)),
        tiny,
        build_statement("purchase_report"),
    )


@pytest.mark.parametrize("line_end", ["\r", "\n", "\r\n"])
@pytest.mark.parametrize(
    "blocks", [{}, SMALL_BLOCK_SETTINGS], ids=["whole", "in blocks"]
)
def test_accepts_byte_order_marks_and_all_line_endings(
    spark, tmp_path, line_end, blocks
):
    numbers = [str(number) for number in range(1000, 1200)]
    for name, file_numbers in {"a.txt": numbers[:120], "b.txt": numbers[120:]}.items():
        (tmp_path / name).write_bytes(
            line_end.join(["\ufeffORDER_NUMBER", *file_numbers]).encode()
        )
    with override_spark_conf(spark, blocks):
        records = read_delimited(spark, str(tmp_path), UNPOSTED_INVOICES).collect()
    assert sorted(row.invoice_number for row in records) == numbers


@pytest.mark.parametrize(
    "pieces",
    [['"', ",", "a", " "], ['"', ",", "a", "\r", "\n"]],
    ids=["one line", "line breaks"],
)
@pytest.mark.parametrize("block_bytes", [41, 2**27])
def test_mixed_line_endings_parse_the_same_at_any_split_size(
    spark, tmp_path, pieces, block_bytes
):
    rng = random.Random(1)
    content = "\r\npart_code,status\r"
    expected = []
    for number in range(1, 81):
        status = "".join(
            rng.choices(pieces, k=120 if number == 40 else rng.randint(1, 5))
        )
        line_end = rng.choice(["\r", "\n", "\r\n", "\n\n", "\r\r\n"])
        content += '{}" pipe,"{}"{}'.format(number, status.replace('"', '""'), line_end)
        expected.append((number, f'{number}" pipe', status))
    assert_same_rows(
        read_specials(spark, tmp_path / "mixed.csv", content, block_bytes).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "rest", ["3,c\n", '3,c\n4,"d"\n'], ids=["to the end", "to the next quote"]
)
def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path, rest):
    with pytest.raises(InputError, match="edited by hand.csv has a quote"):
        read_specials(
            spark,
            tmp_path / "edited by hand.csv",
            f'part_code,status\n1,a\n2,"late\n{rest}',
            12,
        )


def test_file_with_whitespace_only_line_stays_splittable(spark, tmp_path):
    records_df = read_specials(
        spark,
        tmp_path / "spaces.csv",
        "part_code,status\n" + "1,abcdefg\n" * 40 + " \n",
        100,
    )
    assert records_df.select(F.spark_partition_id()).distinct().count() >= 4
    assert records_df.filter("row_no = 41").first().part_code == " "


def test_report_on_text_history_writes_no_intermediate_copy(spark, tiny, tmp_path):
    export_table_as_text(tiny, "invoice_lines", tmp_path)
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    paths_before = set(shared_dir.rglob("*"))
    assert_matches_sql(
        purchasing.movement_rates(spark, str(tmp_path)),
        tiny,
        build_statement("movement_rates"),
    )
    assert set(shared_dir.rglob("*")) <= paths_before


@pytest.mark.parametrize(
    "status", [' say "hi",\\ ', "two\nlines"], ids=["one line each", "line breaks"]
)
def test_row_numbers_are_sequential_across_files_and_splits(spark, tmp_path, status):
    for name, numbers in [
        ("b.csv", range(61, 100)),
        ("a.csv", range(1, 61)),
        ("c.csv", []),
    ]:
        write_delimited(
            tmp_path / name,
            [("Part_Code", "STATUS"), *((number, status) for number in numbers)],
        )
    with override_spark_conf(spark, SMALL_BLOCK_SETTINGS):
        records = read_delimited(spark, str(tmp_path), MONTHLY_SPECIALS).collect()
    assert_same_rows(
        records, [(number, str(number), status) for number in range(1, 100)]
    )


def test_record_with_all_empty_fields_keeps_its_row_number(spark, tmp_path):
    header = [
        OPEN_POS.header(column) for column in OPEN_POS.columns if column != "row_no"
    ]
    rows = [
        header,
        [""] * 8,
        *([number, *"abc", 1, 2, 3, "d"] for number in range(2, 50)),
    ]
    with override_spark_conf(spark, SMALL_BLOCK_SETTINGS):
        records = read_delimited(
            spark, write_delimited(tmp_path / "open.txt", rows, "\t"), OPEN_POS
        ).collect()
    assert {row.row_no: row.part_code for row in records} == {1: None} | {
        n: str(n) for n in range(2, 50)
    }


def test_open_po_lines_keep_record_numbers_and_default_only_blank_dates(
    spark, tmp_path
):
    header = [
        OPEN_POS.header(column).title()
        for column in OPEN_POS.columns
        if column != "row_no"
    ]
    records = [("7.0", ""), ("", "1/2/25"), ("8", "soon"), ("7", "1/2/25")]
    rows = [
        header,
        *(
            [code, "Rosé", "007", order_date, 24, 12, 3, "a"]
            for code, order_date in records
        ),
    ]
    write_delimited(tmp_path / "open_pos.txt", rows, "\t")
    lines_df = purchasing.open_po_lines(spark, str(tmp_path)).select(
        "record_no", "part_code", "active_po", "date_ordered"
    )
    expected = [
        (1, 7, "007", date(2001, 1, 1)),
        (3, 8, "007", None),
        (4, 7, "007", date(2025, 1, 2)),
    ]
    assert_same_rows(lines_df.collect(), expected)


def test_columns_are_resolved_by_header_and_invalid_numbers_become_null(
    spark, tmp_path
):
    rows = [
        ("", "Vendor Name", "notes", "vendor_code"),
        (0, "Ash", "x", "7.0"),
        (1, "", "y", "seven"),
        (2, "Short"),
    ]
    records_df = read_delimited(
        spark, write_delimited(tmp_path / "vendors.csv", rows), VENDOR_INDEX
    )
    assert_same_rows(
        records_df.collect(), [(1, 7, "Ash"), (2, None, None), (3, None, "Short")]
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_delimited(tmp_path / "a.csv", [("part_code", "status"), (1, "Close-out")])
    write_delimited(tmp_path / "b.csv", [("status", "part_code"), ("Close-out", 2)])
    with pytest.raises(InputError, match="differ in their headers"):
        read_delimited(spark, str(tmp_path), MONTHLY_SPECIALS).collect()


def test_assortment_file_format_can_differ_per_chain(spark, tmp_path):
    write_delimited(tmp_path / "assortment_a.csv", [["part_code"], [1]])
    write_delimited(
        tmp_path / "assortment_b.tsv",
        [("product_name", "part_code"), ("Rosé", "2.0")],
        "\t",
    )
    assert_same_rows(
        purchasing.assortment_flags(spark, str(tmp_path)).collect(),
        [(1, "A", None), (2, None, "B")],
    )


def test_narrow_integers_are_widened(spark, tmp_path):
    vendors = {
        "row_no": pa.array([1], pa.int8()),
        "VENDOR_CODE": pa.array([7], pa.int32()),
        "vendor_name": ["Ash"],
    }
    pq.write_table(pa.table(vendors), tmp_path / "vendor_index.parquet")
    assert_same_rows(
        Inputs(spark, str(tmp_path)).raw("vendor_index").collect(), [(1, 7, "Ash")]
    )


def test_read_lines_preserves_file_name_and_carriage_returns(spark, tmp_path):
    (tmp_path / "week 1+2 100%é.txt").write_bytes(b"a\rb\r\n\nlast")
    expected = [
        ("week 1+2 100%é.txt", number, content)
        for number, content in enumerate(["a\rb\r", "", "last"], 1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).collect(), expected)


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    write_delimited(tmp_path / "open_pos.txt", [("product#", "Product Name")], "\t")
    pq.write_table(
        pa.table({"row_no": [1], "customer": ["A"]}), tmp_path / "customer_list.parquet"
    )
    pq.write_table(
        pa.table({"invoice_number": [1.0]}), tmp_path / "unposted_invoices.parquet"
    )
    expected_errors = {
        "unposted_invoices": "stores invoice_number as double instead of string",
        "open_pos": "lacks the headers P.O. REFERENCE, DATE ORDERED",
        "customer_list": "lacks the columns key_account",
        "stock_items": "has no stock_items",
    }
    for name, message in expected_errors.items():
        with pytest.raises(InputError, match=message):
            Inputs.of(spark, str(tmp_path), name)
