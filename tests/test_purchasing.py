"""Tests for the purchasing reports, using hand-calculated examples."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from caskline.operators.demand import assign_velocity_tier
from caskline.plans.inputs import Inputs
from caskline.plans.purchasing import reports
from caskline.settings import DEFAULTS, PurchasingPolicy
from caskline.sources.outputs import OutputStore
from tests.support import AS_OF, assert_same_rows, collect_by_key, item, line

EXAMPLE_LINES = [
    line("2025-08-06", qty=12, customer="A"),
    line("2025-07-20", qty=6, customer="B", salesperson=None),
    line("2025-07-09", qty=12, customer="B"),
    line("2025-07-01", qty=6, customer="A", salesperson="House Account"),
    line("2025-06-20", qty=24, customer="C", salesperson="Bill Back"),
]
KEY_ACCOUNT_ROWS = [
    {"customer": "A", "key_account": "N"},
    {"customer": "A", "key_account": "Y"},
]


@pytest.fixture
def worked_example(tables):
    return tables(
        invoice_lines=EXAMPLE_LINES,
        stock_items=[item(on_hand=30)],
        customer_list=KEY_ACCOUNT_ROWS,
    )


def test_purchase_report_for_single_product(spark, worked_example):
    expected = {
        "average_movement_month": 4.5,
        "average_movement_two_month": 7.5,
        "average_movement_three_month": 5.0,
        "average_movement_six_month": 2.5,
        "average_movement_one_year": 1.15,
        "rolling_average": 5.67,
        "tier": 3,
        "average_orders_week": 0.62,
        "most_common_qty_sold": 6,
        "most_qty_sold": 12,
        "max_qty_account": "A",
        "account_sprawl": 4,
        "key_account": 1,
        "weeks_remaining": 8.06,
        "weeks_remaining_min": 4.03,
        "weeks_remaining_avg": 6.67,
        "status": "+",
        "purchase_qty": 36,
        "priority_score": 25,
        "margin": 0.4,
        "total_onhand_cost": 150,
        "start_date": AS_OF,
        "date_last_sold": date(2001, 1, 1),
        "order_entry": "",
    }
    (row,) = reports.purchase_report(spark, worked_example).collect()
    assert len(row) == 58
    assert {name: row[name] for name in expected} == expected


def test_target_weeks_and_as_of_date_are_configurable(spark, worked_example):
    def get_purchase_quantities(**overrides):
        orders_df = reports.reorder_quantities(
            spark, worked_example, replace(DEFAULTS, **overrides)
        )
        return [row.purchase_qty for row in orders_df.collect()]

    assert get_purchase_quantities(purchasing=PurchasingPolicy(target_weeks=10)) == [12]
    assert get_purchase_quantities(as_of=date(2026, 8, 6)) == []


def test_numeric_columns_get_defaults_for_product_without_data(spark, tables):
    minimal_item = {"part_code": "1", "product_name": "New", "date_created": "8/1/25"}
    listing_df = reports.purchase_report(spark, tables(stock_items=[minimal_item]))
    numeric_columns = [
        name for name, dtype in listing_df.dtypes if dtype not in ("string", "date")
    ]
    expected = dict.fromkeys(numeric_columns, 0) | {
        "part_code": 1,
        "case_pack": 12,
        "tier": 6,
    }
    assert listing_df.select(numeric_columns).first().asDict() == expected


def test_weeks_remaining_and_priority_with_zero_demand_or_stock(spark, tables):
    before_month_window = AS_OF - timedelta(40)
    before_order_rate_window = AS_OF - timedelta(70)
    input_dir = tables(
        stock_items=[
            item(part, on_hand)
            for part, on_hand in enumerate([5, -5, 0, 0, 6, 0, -6], start=1)
        ],
        invoice_lines=[
            line(before_order_rate_window, part=4, qty=8, customer="A"),
            *(line(before_month_window, part, qty=25) for part in (5, 6, 7)),
        ],
        customer_list=KEY_ACCOUNT_ROWS,
    )
    columns = [
        "part_code",
        "weeks_remaining",
        "weeks_remaining_avg",
        "purchase_qty",
        "priority_score",
    ]
    assert_same_rows(
        reports.purchase_report(spark, input_dir).select(columns).collect(),
        [
            (1, -999.0, 0.0, 0, 0),
            (2, -100.0, -999.0, 0, 0),
            (3, 0.0, 0.0, 0, 0),
            (4, 0.0, 0.0, 0, 100),
            (5, 2.0, -999.0, 48, -999),
            (6, 0.0, 0.0, 48, 0),
            (7, -2.0, -100.0, 0, 0),
        ],
    )


def test_each_movement_rate_uses_its_own_lookback_window(spark, tables):
    qty_by_age = {100: 24, 336: 520, 337: 52, 364: 4, 365: 1000}
    input_dir = tables(
        invoice_lines=[
            line(AS_OF - timedelta(age), qty=qty) for age, qty in qty_by_age.items()
        ]
    )
    rates = reports.movement_rates(spark, input_dir).first()
    assert rates.average_movement_three_month == 0
    assert rates.average_movement_six_month == 1
    assert rates.average_movement_one_year == 11.46
    assert rates.average_movement_month_ly == 14


def test_tier_boundaries(spark):
    rates_df = spark.sql(
        "SELECT explode(array(12, 6, 3.01, 3, 1, 0.99, 0, -1)) AS rolling_average"
    )
    assert [row[0] for row in rates_df.select(assign_velocity_tier()).collect()] == [
        1,
        2,
        3,
        4,
        4,
        5,
        6,
        0,
    ]


def test_default_case_packs(spark, tables):
    packs = [
        (None, "Craft Beer"),
        ("0", "Wine"),
        ("6", "Cider"),
        ("keg", "Wine"),
        ("", None),
        ("0.0", "Cider"),
    ]
    rows = [
        item(part, case_pack=pack, category_name=category)
        for part, (pack, category) in enumerate(packs)
    ]
    products = collect_by_key(
        reports.listed_products(spark, tables(stock_items=rows)), "part_code"
    )
    assert [products[part].case_pack for part in range(6)] == [1, 12, 6, 0, 12, 1]


def test_later_duplicate_does_not_replace_discontinued_record(spark, tables):
    rows = [
        item(1, discontinued=True),
        item(1),
        item(2, 5, date_created=None),
        item(2, 9),
        item(3, discontinued=None),
    ]
    products_df = reports.listed_products(spark, tables(stock_items=rows)).select(
        "part_code", "total_onhand"
    )
    assert_same_rows(products_df.collect(), [(2, 9), (3, 0)])


def test_forward_fill_does_not_carry_older_date_past_unparseable_po_date(spark, tables):
    po_rows = [
        {"part_code": "1"},
        {"po_number": "10", "po_date": "1/2/25", "shipper": "Barge", "part_code": "1"},
        {"po_number": "11", "po_date": "soon", "shipper": ""},
        {"part_code": "2"},
    ]
    input_dir = tables(po_history=po_rows)
    filled_df = reports.po_history_fill(spark, input_dir).select(
        "row_no", "po_number", "po_date", "shipper"
    )
    assert_same_rows(
        filled_df.collect(),
        [
            (1, None, None, None),
            (2, "10", date(2025, 1, 2), "Barge"),
            (3, "11", None, "Barge"),
            (4, "11", None, "Barge"),
        ],
    )


def test_published_listing_round_trips(spark, rough):
    outputs = OutputStore.of(spark, None)
    listing_df = reports.purchase_report(spark, rough, target=outputs)
    assert_same_rows(
        outputs.read(reports.LISTING_FILE, reports.LISTING_SCHEMA).collect(),
        listing_df.collect(),
    )


def test_register_merge_is_idempotent(spark, rough, tmp_path):
    first_run = reports.vendor_status_register(
        spark, rough, target=str(tmp_path)
    ).collect()
    assert_same_rows(
        reports.vendor_status_register(spark, rough, target=str(tmp_path)).collect(),
        first_run,
    )


def test_rerun_preserves_manual_register_edits(spark, tables, tmp_path):
    input_dir = tables(
        stock_items=[item(1)],
        monthly_specials=[{"part_code": "1.0", "status": "Close-out"}],
    )
    assert (
        reports.vendor_status_register(spark, input_dir, target=str(tmp_path))
        .first()
        .status
        == "Close-out"
    )
    for part_file in Path(tmp_path, reports.REGISTER_FILE).glob("*/part-*"):
        part_file.write_text(
            part_file.read_text().replace("Close-out", '"Late, strike at the port"')
        )
    merged_df = reports.vendor_status_register(spark, input_dir, target=str(tmp_path))
    assert merged_df.first().status == "Late, strike at the port"


def test_explicit_register_path_overrides_published_register(spark, tables, tmp_path):
    input_dir = tables(stock_items=[item(1)])
    reports.vendor_status_register(spark, input_dir, target=str(tmp_path))
    override_dir = tables(
        vendor_status=[
            {"part_code": code, "product_name": "Rosé", "status": "Late"}
            for code in "12"
        ]
    )
    inputs = Inputs(
        spark, input_dir, {"vendor_status": f"{override_dir}/vendor_status.parquet"}
    )
    merged_df = reports.vendor_status_register(spark, inputs, target=str(tmp_path))
    assert dict(merged_df.select("part_code", "status").collect()) == {
        1: "Late",
        2: "Late",
    }


def test_input_version_changes_only_when_its_files_change(spark, tmp_path):
    (tmp_path / "stock_items").mkdir()
    (tmp_path / "stock_items" / "monday.txt").write_text("before")
    initial_version = Inputs(spark, str(tmp_path)).version("stock_items")
    (tmp_path / "open_pos.txt").write_text("another input")
    assert Inputs(spark, str(tmp_path)).version("stock_items") == initial_version
    (tmp_path / "stock_items" / "monday.txt").write_text("and after")
    assert Inputs(spark, str(tmp_path)).version("stock_items") != initial_version
