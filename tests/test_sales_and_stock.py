"""Tests for the sales and stock reports, using hand-calculated examples."""

import csv
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

from caskline.operators.baskets import get_basket_items, top_co_purchased_products
from caskline.plans.inputs import Inputs
from caskline.plans.purchasing import reports as purchasing
from caskline.plans.sales import reports as sales
from caskline.plans.statements import build_statement
from caskline.plans.stock import reports as stock
from caskline.settings import DEFAULTS
from tests.support import assert_matches_sql, assert_same_rows, item, line

AMOUNTS_BY_DATE = {
    "2025-08-06": 100,
    "2025-01-01": 50,
    "2024-08-06": 40,
    "2024-08-07": 30,
    "2025-08-07": 5,
}


def test_scorecard_period_bounds_are_inclusive(spark, tables):
    input_dir = tables(
        invoice_lines=[
            line(day, amount=amount) for day, amount in AMOUNTS_BY_DATE.items()
        ]
    )
    scorecard_df = sales.customer_sales_report(spark, input_dir)
    expected = (
        "Corner Shop",
        225,
        date(2025, 8, 7),
        "Rep 1",
        150,
        40,
        70,
        100,
        40,
        110,
        60,
    )
    assert_same_rows(scorecard_df.collect(), [expected])
    next_year = sales.customer_sales_report(
        spark, input_dir, replace(DEFAULTS, as_of=date(2026, 1, 1))
    ).first()
    assert (
        next_year.year_to_date,
        next_year.last_year_to_date,
        next_year.last_year_total,
    ) == (0, 50, 155)


def test_month_totals_round_half_to_even(spark, tables):
    input_dir = tables(
        invoice_lines=[
            line("2025-08-01", amount=0.125),
            line("2024-08-01", amount=0.135),
        ]
    )
    row = sales.customer_sales_report(spark, input_dir).first()
    assert (row.current_month, row.month_previous_year) == (
        Decimal("0.12"),
        Decimal("0.14"),
    )
    assert row.year_to_date == Decimal("0.125")


def test_history_is_attributed_to_salesperson_of_latest_dated_line(spark, tables):
    lines = [
        line("2025-03-01", part=None, salesperson="Ash"),
        line("2025-03-01", part="DA", salesperson="Bo"),
        line("2025-04-01", part="da", salesperson=None),
        line("2024-01-01", part=5, salesperson="Late entry"),
        line(None, part=6, salesperson="Undated"),
        line(customer=None),
    ]
    fact_df = sales.sales_invoice_fact(spark, tables(invoice_lines=lines)).select(
        "row_no", "salesperson", "part_code"
    )
    assert_same_rows(
        fact_df.collect(),
        [
            (1, "Bo", 9999),
            (2, "Bo", 99999),
            (3, "Bo", None),
            (4, "Bo", 5),
            (5, "Bo", 6),
        ],
    )


def test_returning_salesperson_starts_new_assignment_period(spark, tables):
    lines = [
        line(f"2025-01-0{day}", salesperson=name)
        for day, name in [(4, "Ash"), (1, "Ash"), (2, "Ash"), (2, "Bo")]
    ]
    assignments_df = sales.salesperson_handover_history(
        spark, tables(invoice_lines=lines)
    )
    assert_same_rows(
        assignments_df.select(
            "spell_no", "salesperson", "line_count", "is_current"
        ).collect(),
        [(1, "Ash", 2, False), (2, "Bo", 1, False), (3, "Ash", 1, True)],
    )


def test_unposted_sales_reduce_stock_and_open_orders_do_not_affect_it(spark, tables):
    input_dir = tables(
        stock_items=[item(on_hand=100), item(2, discontinued=None)],
        invoice_lines=[
            line(qty=12, invoice_number="7"),
            line(qty=-2, invoice_number=" 8"),
            line(qty=50),
        ],
        unposted_invoices=[
            {"invoice_number": number} for number in ("7", "7.0", "8", "VOID", None)
        ],
        open_pos=[
            {"part_code": "1.0", "qty_on_order": 24},
            {"part_code": "1", "qty_on_order": 48},
        ],
    )
    valuation_df = stock.inventory_valuation(spark, input_dir).select(
        "part_code", "up_qty", "real_qty", "po_qty", "total_cost"
    )
    assert_same_rows(valuation_df.collect(), [(1, 10, 90, 72, 540)])
    assert purchasing.open_po_status(spark, input_dir).first().qty_on_order == 24


def test_count_sheet_is_sorted_across_part_files(spark, rough, tmp_path, as_if_large):
    sheet_df = stock.inventory_audit_sheet(spark, rough, target=str(tmp_path))
    part_files = sorted((tmp_path / stock.COUNT_SHEET_FILE).glob("*/part-*"))
    line_numbers = [
        int(row["sheet_line"])
        for path in part_files
        for row in csv.DictReader(path.open(newline=""))
    ]
    assert len(part_files) > 1
    assert line_numbers == list(range(1, sheet_df.count() + 1))


def test_large_baskets_are_fully_counted_without_pair_expansion(spark, tables):
    rng = random.Random(7)
    baskets = [
        rng.sample(range(1, 61), size)
        for size in (55, 30, 12, *rng.choices(range(1, 5), k=40))
    ]
    lines = [
        line(part=part, invoice_number=str(number))
        for number, parts in enumerate(baskets)
        for part in parts
    ]
    inputs = Inputs(
        spark,
        tables(invoice_lines=lines, stock_items=[item(part) for part in range(1, 61)]),
    )
    co_purchases_df = top_co_purchased_products(
        get_basket_items(inputs.lines, inputs.products), ordinary_basket=10
    )
    assert_matches_sql(
        co_purchases_df, inputs.folder, build_statement("products_bought_together")
    )
