"""Tests for consolidating, parsing, validating and upserting the invoice history."""

import json
from datetime import date

import pytest

from caskline import cli
from caskline.functions.dates import DateRange
from caskline.operators import exports
from caskline.operators.cleaning import filter_by_period, parse_invoice_lines
from caskline.plans.inputs import Inputs
from caskline.plans.invoices import reports
from caskline.plans.sales import reports as sales
from caskline.plans.statements import build_statement
from caskline.schemas import INVOICE_LINES
from caskline.sources.outputs import OutputStore
from caskline.sources.text import read_delimited
from caskline.streaming.exports import ingest_exports
from tests.rough_data import generate_dirty_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    override_spark_conf,
    make_export_lines,
    line,
    get_physical_plan,
    write_export_files,
)

HEADER = "INVOICE#\tEXTENDED PRICE"


def test_consolidation_is_independent_of_input_splits(spark, rough, tmp_path):
    write_export_files(
        tmp_path / "invoice_exports", generate_dirty_tables(seed=1)["invoice_exports"]
    )
    with override_spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        consolidated_df = reports.consolidate_invoice_exports(spark, str(tmp_path))
    assert_matches_sql(consolidated_df, rough, build_statement("consolidated_exports"))


def test_consolidated_history_preserves_named_columns_and_is_readable_as_invoice_lines(
    spark, tables
):
    export_lines = [
        *make_export_lines("a", "\tRoute\tPart#\tQTY SOLD\r", "x\tNorth\t5\t-2\r"),
        *make_export_lines("b", "PART#\tPART#", "6\t7"),
    ]
    outputs = OutputStore.of(spark, None)
    result_df = reports.consolidate_invoice_exports(
        spark, tables(invoice_exports=export_lines), target=outputs
    )
    assert "ROUTE" not in result_df.columns
    published_df = outputs.read(reports.CONSOLIDATED_EXPORTS_FILE)
    assert published_df.columns[2:] == [
        *exports.INVOICE_HEADERS.values(),
        reports.EXTRA_FIELDS_HEADER,
    ]
    extra_fields = published_df.select("PART#", reports.EXTRA_FIELDS_HEADER).collect()
    assert_same_rows(extra_fields, [("5", '{"ROUTE":"North"}'), ("6", None)])
    history_df = read_delimited(
        spark,
        outputs.editions(reports.CONSOLIDATED_EXPORTS_FILE).current().path,
        INVOICE_LINES,
    )
    assert_same_rows(
        history_df.select("part_code", "qty_sold").collect(), [("5", -2), ("6", None)]
    )


def test_extra_columns_allow_arbitrary_headers(spark, tables):
    headers = [" ", "A`B", "A\rB", "P.O. #", 'SAY "HI"', "_C0"]
    export_lines = make_export_lines(
        "a", "\t".join([*headers, "PART#"]), "\t".join(map(str, range(7)))
    )
    outputs = OutputStore.of(spark, None)
    result_df = reports.consolidate_invoice_exports(
        spark, tables(invoice_exports=export_lines), target=outputs
    )
    assert [row.part_code for row in result_df.collect()] == ["6"]
    published_row = outputs.read(reports.CONSOLIDATED_EXPORTS_FILE).first()
    assert json.loads(published_row[reports.EXTRA_FIELDS_HEADER]) == dict(
        zip(headers, "012345")
    )


def test_headerless_files_are_consolidated_without_data_loss(spark, tmp_path):
    extra_fields = {
        f"bad{file}": {f"FIELD {file}-{field}": str(field) for field in range(15)}
        for file in range(100)
    }
    export_lines = make_export_lines("good", HEADER, "1\t10")
    for name, fields in extra_fields.items():
        export_lines += make_export_lines(
            name, "\t".join(fields), "\t".join(fields.values())
        )
    write_export_files(tmp_path / "invoice_exports", export_lines)
    outputs = OutputStore.of(spark, None)
    consolidated_rows = reports.consolidate_invoice_exports(
        spark, str(tmp_path), target=outputs
    ).collect()
    assert len(consolidated_rows) == 101
    assert_same_rows(
        consolidated_rows,
        ingest_exports(str(tmp_path / "invoice_exports"), outputs).catch_up().collect(),
    )
    assert {
        row[0]: json.loads(row[-1])
        for row in outputs.read(reports.CONSOLIDATED_EXPORTS_FILE).collect()
        if row[-1]
    } == extra_fields


def test_period_filter_prunes_typed_history_partitions(spark, tiny):
    outputs = OutputStore.of(spark, None)
    period = DateRange(date(2025, 6, 10), date(2025, 7, 5))
    history_df = reports.clean_invoice_lines(spark, tiny, target=outputs)
    filtered_df = filter_by_period(reports.read_typed_history(outputs), period)
    assert "PartitionFilters: [isnotnull(invoice_month" in get_physical_plan(
        filtered_df
    )
    assert_same_rows(
        filtered_df.select(history_df.columns).collect(),
        history_df.filter(period.contains()).collect(),
    )


def test_every_input_line_is_either_accepted_or_quarantined(spark, rough):
    outputs = OutputStore.of(spark, None)
    invalid_row_nos = {
        row.row_no
        for row in reports.quarantine_invoice_lines(
            spark, rough, target=outputs
        ).collect()
    }
    raw_df = Inputs(spark, rough).raw("invoice_lines")
    quarantined = reports.read_quarantined_lines(outputs).drop("reasons").collect()
    accepted = reports.read_accepted_lines(outputs).collect()
    assert accepted and quarantined
    assert_same_rows(
        quarantined, [row for row in raw_df.collect() if row.row_no in invalid_row_nos]
    )
    assert_same_rows(
        accepted,
        [
            row
            for row in parse_invoice_lines(raw_df).collect()
            if row.row_no not in invalid_row_nos
        ],
    )


@pytest.mark.parametrize(
    "order",
    [["ab"], ["a", "b", "b"], ["b", "a"]],
    ids=["at once", "in turn", "out of order"],
)
def test_upsert_replaces_whole_invoices_regardless_of_arrival_order(
    spark, tables, order
):
    existing_lines = [
        line(invoice_number=number, amount=1) for number in ("1", "2", "2", "2", None)
    ]
    files = {
        "a": make_export_lines("a", HEADER, "2\t10", "3\t20", "3\t20", "4\t1", "4\t1"),
        "b": make_export_lines("b", HEADER, "3\t30", "\t99"),
    }
    outputs = OutputStore.of(spark, None)
    for batch in order:
        input_dir = tables(
            invoice_lines=existing_lines,
            invoice_exports=[row for name in batch for row in files[name]],
        )
        merged_df = reports.upsert_invoice_history(spark, input_dir, target=outputs)
        assert outputs.read(reports.REJECTED_EXPORT_LINES_TABLE).count() == batch.count(
            "b"
        )
    assert_same_rows(
        merged_df.collect(),
        [
            ("1", "kept", None, 1, 1),
            ("2", "replaced", "a", 1, 10),
            ("3", "inserted", "b", 1, 30),
            ("4", "inserted", "a", 2, 2),
        ],
    )


@pytest.mark.parametrize("last_row", [3, 2**63 - 1])
def test_corrected_invoice_updates_scorecard_exactly_once(spark, tables, last_row):
    header = f"{HEADER}\tBILL-TO\tINVOICE DATE\tSALESPERSON"
    existing_lines = [
        line(invoice_number="1", amount=100),
        line(invoice_number="2", amount=7, customer="Mistyped"),
        line(invoice_number=None, amount=1, row_no=last_row),
    ]
    first_export = make_export_lines(
        "a", header, "\t999\tCorner Shop", "1\t80\tCorner Shop\t8/6/25\tRep 2"
    )
    second_export = make_export_lines("b", header, "2\t7\tCorner Shop\t8/6/25\tRep 3")
    outputs = OutputStore.of(spark, None)
    for export_lines, expected in [
        (
            first_export,
            [("Corner Shop", 81, "Rep 2", 2, 1), ("Mistyped", 7, "Rep 1", 1, 0)],
        ),
        (first_export + second_export, [("Corner Shop", 88, "Rep 3", 3, 2)]),
    ]:
        input_dir = tables(invoice_lines=existing_lines, invoice_exports=export_lines)
        scorecard_df = sales.merged_history_scorecard(spark, input_dir, target=outputs)
        actual_df = scorecard_df.select(
            "customer", "year_to_date", "salesperson", "line_count", "exported_lines"
        )
        assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize(
    ("job", "history", "revenue"),
    [
        ("upsert_invoice_history", "merged", 21),
        ("consolidate_invoice_exports", "consolidated", 30),
        ("live_export_ingest", "ingested", 20),
    ],
)
def test_report_reads_history_built_by_upstream_job(
    spark, tables, tmp_path, job, history, revenue
):
    write_export_files(
        tmp_path / "in",
        make_export_lines("a", HEADER, "1\t10")
        + make_export_lines("b", HEADER, "1\t20"),
    )
    common_args = [
        "--output",
        str(tmp_path / "out"),
        "--as-of",
        "2025-08-06",
        "--table-prefix",
        "built_",
    ]
    exports_arg = (
        f"--inbox={tmp_path}/in"
        if job in cli.LIVE_REPORTS
        else f"--path=invoice_exports={tmp_path}/in"
    )
    cli.main(
        [
            job,
            "--input",
            tables(invoice_lines=[line(amount=1)]),
            exports_arg,
            *common_args,
        ]
    )
    cli.main(
        [
            "part_code_policy_totals",
            "--input",
            str(tmp_path),
            "--history",
            history,
            *common_args,
        ]
    )
    totals_df = OutputStore(spark, str(tmp_path / "out")).read(
        "part_code_policy_totals.csv"
    )
    assert float(totals_df.filter("policy = 'sales'").first().revenue) == revenue
