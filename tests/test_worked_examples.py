"""Test reports against hand-computed results on small inputs, covering ties, nulls and date boundaries."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from caskline.cli import REPORTS
from tests.support import AS_OF, assert_same_rows, make_export_lines, item, line, rule

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)


@pytest.fixture
def check(spark, tables):
    def assert_report_rows(report_name, expected, **rows_by_table):
        assert_same_rows(
            REPORTS[report_name](spark, tables(**rows_by_table)).collect(),
            expected,
            tolerance=1e-12,
        )

    return assert_report_rows


def days_ago(days):
    return AS_OF - timedelta(days)


def make_open_order(part, outstanding, age_days=0, po_number="A"):
    date_ordered = None if age_days is None else str(days_ago(age_days))
    return {
        "part_code": f"{part}.0",
        "outstanding": outstanding,
        "date_ordered": date_ordered,
        "active_po": po_number,
    }


def make_purchase_line(part, qty, **overrides):
    return {
        "part_code": part and str(part),
        "product_name": f"Product {part}",
        "qty_ordered": qty,
        **overrides,
    }


class TestInvoices:
    def test_enrichment_joins_first_master_record_without_fan_out(self, check):
        product_attrs = ("keg", None, "Beer", None)
        null_attrs = (None,) * 4
        check(
            "enrich_invoice_lines",
            [
                (1, "1000", AS_OF, "Ash", "Rep 1", 1, 1, 5, "N", *product_attrs),
                (2, "1000", AS_OF, "ash", "Rep 1", None, 1, None, None, *null_attrs),
                (4, "1000", AS_OF, "Elm", "Rep 1", 2, 1, None, None, *null_attrs),
                (5, "1000", AS_OF, None, "Rep 1", 1, 1, None, None, *product_attrs),
            ],
            invoice_lines=[
                line(part="001.0", customer="Ash", amount=5),
                line(part="DA", customer="ash"),
                line(part="", customer="Ash"),
                line(part=2, customer="Elm"),
                line(customer=None),
            ],
            customer_list=[
                {"customer": name, "key_account": flag}
                for name, flag in [
                    ("Ash", "N"),
                    ("Ash", "Y"),
                    ("Elm", None),
                    ("Elm", "Y"),
                    (None, "Y"),
                ]
            ],
            stock_items=[
                item(date_created="00/00/00"),
                item(case_pack="keg", category_name="Beer", discontinued=True),
                item(),
                item(2, product_name=None),
            ],
        )

    def test_export_audit_reports_malformed_rows_and_missing_columns(self, check):
        header = "invoice date\tExtended Price\t\tRoute"
        data_lines = [
            "1/2/25\t$1,000.50\t\tx",
            "\r",
            "12/31/24\tn/c",
            "02/30/25\t-0.5\t\t\t",
        ]
        missing_cols = "base_price,cost,customer,extended_cost,{}invoice_number,margin,part_code,product_name,qty_sold,"
        missing_cols += "salesperson,sold_for,total_gross_profit,vendor_code"
        check(
            "export_file_audit",
            [
                (
                    "a",
                    True,
                    3,
                    1,
                    1,
                    missing_cols.format(""),
                    1,
                    date(2024, 12, 31),
                    date(2025, 1, 2),
                    1000,
                ),
                (
                    "cut",
                    False,
                    0,
                    0,
                    0,
                    missing_cols.format("extended_price,invoice_date,"),
                    0,
                    None,
                    None,
                    0,
                ),
            ],
            invoice_exports=make_export_lines("a", header, *data_lines)
            + make_export_lines("cut", header)[:6],
        )

    def test_each_part_code_policy_applies_its_own_filter(self, check):
        codes = ["5", "5.0", None, "DA", "12-B"]
        check(
            "part_code_policy_totals",
            [
                ("purchasing", 4, 2, 1, 27, 270),
                ("forecast", 2, 0, 1, 3, 30),
                ("sales", 5, 1, 3, 31, 310),
                ("allowances", 5, 0, 2, 31, 310),
            ],
            invoice_lines=[
                line(part=code, qty=2**i, amount=10 * 2**i)
                for i, code in enumerate(codes)
            ],
        )

    def test_integrity_audit_reports_orphaned_and_duplicate_keys(self, check):
        check(
            "key_integrity_audit",
            [
                ("unknown_product", "invoice_lines", "2", 2),
                ("unknown_product", "monthly_specials", "3", 1),
                ("unknown_customer", "invoice_lines", "Corner Shop ", 1),
                ("unknown_vendor", "stock_items", "8", 1),
                ("unknown_invoice", "unposted_invoices", "1001", 1),
                ("repeated_key", "stock_items", "1", 2),
                ("repeated_key", "vendor_index", "7", 2),
            ],
            invoice_lines=[
                line(),
                line(part="02"),
                line(part="2.0", customer="Corner Shop "),
                line(part="DA"),
            ],
            stock_items=[item(product_name=None), item("1.0", vendor_code=8)],
            monthly_specials=[{"part_code": "3"}, {"part_code": None}],
            customer_list=[
                {"customer": "Corner Shop"},
                {"customer": None},
                {"customer": None},
            ],
            vendor_index=[{"vendor_code": 7}] * 2,
            unposted_invoices=[
                {"invoice_number": number} for number in ("1000.0", "1001", "VOID")
            ],
        )

    def test_duplicate_lines_are_detected_on_parsed_values(self, check):
        check(
            "repeated_invoice_lines",
            [(1, 4, 3, "1000", 1, 6, 10), (5, 6, 2, None, None, None, None)],
            invoice_lines=[
                line(qty=3, amount=5),
                line(
                    "8/6/25",
                    part="1.0",
                    product_name="Product 1",
                    qty=3,
                    extended_price="$5.00",
                ),
                line(qty=3, amount=5, customer="corner shop"),
                line(qty=3, amount=5),
                {},
                {"part_code": "DA"},
            ],
        )


class TestPurchasing:
    def test_sale_affects_twelve_weekly_tier_snapshots(self, check):
        averages = [7.33] * 4 + [3.33] * 4 + [1.33] * 4
        tiers = [2] * 4 + [3] * 4 + [4] * 4
        dates = [days_ago(7 * weeks) for weeks in range(13, 1, -1)]
        check(
            "weekly_tier_history",
            [
                *zip([1] * 12, dates, averages, tiers, [None, *tiers]),
                (2, days_ago(357), -0.33, 0, None),
            ],
            invoice_lines=[
                line(days_ago(91), qty=48),
                line(days_ago(357 + 83), part=2, qty=-12),
                line(days_ago(357 + 84), part=3),
                line(days_ago(-1), part=4),
            ],
        )

    def test_purchase_plan_subtracts_open_orders_and_breaks_ties_by_part_code(
        self, check
    ):
        # Eight lines of 6 units over eight weeks average 6 per week, so 96 are needed. The unrounded priority is 36.09.
        check(
            "vendor_purchase_plan",
            [
                (1, 7, 1, 36, 96, 26, 72, 6, 432, 1008),
                (2, 7, 2, 36, 96, 0, 96, 8, 576, 1008),
            ],
            invoice_lines=[
                line(part=part, qty=6) for part in (3, 2, 1) for _ in range(8)
            ],
            stock_items=[item(3), item(2), item(1)],
            open_pos=[
                make_open_order(1, 13),
                make_open_order(1, 13),
                make_open_order(1, -50),
                make_open_order(2, None),
                make_open_order(3, 96),
            ],
        )

    def test_open_order_aging_buckets_have_inclusive_bounds(self, check):
        check(
            "open_po_aging",
            [
                (7, "unknown", 1, 0, 2, 12, None),
                (7, "to_4_weeks", 2, 1, 2, 12, days_ago(28)),
                (7, "to_16_weeks", 2, 1, 2, 12, days_ago(112)),
                (7, "to_52_weeks", 2, 1, 2, 12, days_ago(364)),
                (7, "stale", 1, 1, 1, 6, days_ago(365)),
            ],
            stock_items=[item()],
            open_pos=[
                *(
                    make_open_order(1, 1, days)
                    for days in (-3, 28, 29, 112, 113, 364, 365)
                ),
                *(
                    make_open_order(1, 2, None, None),
                    make_open_order(1, 0),
                    make_open_order(2, 5),
                ),
            ],
        )

    def test_last_purchase_takes_last_non_null_value_per_column_in_file_order(
        self, check
    ):
        check(
            "last_purchase_order",
            [
                (9, None, None, 1, None, None),
                (1, "C", JUNE, 5, "Ash", "Sea"),
                (2, "B", JUNE, 7, "Ash", "Sea"),
            ],
            po_history=[
                make_purchase_line(9, 1),
                make_purchase_line(
                    1, 4, po_number="A", po_date="7/1/25", shipper="Air", dealer="Ash"
                ),
                make_purchase_line(
                    None,
                    None,
                    po_number="B",
                    po_date="6/1/25",
                    shipper="Sea",
                    dealer="",
                ),
                make_purchase_line(1, 5, product_name="Renamed"),
                make_purchase_line(2, 7),
                make_purchase_line(1, None, po_number="C", po_date="soon"),
                make_purchase_line(2, 8, product_name=None),
            ],
        )

    def test_sale_is_attributed_to_latest_purchase_as_of_sale_date(self, check):
        qty_by_date = {
            "2025-05-31": 100,
            "2025-06-01": 6,
            "2025-06-30": -1,
            "2025-07-01": 3,
            "2030-01-01": 4,
            None: 50,
        }
        check(
            "purchase_order_sell_through",
            [
                (1, JUNE, JULY, 20, 5, 0.25),
                (1, JULY, None, 0, 7, None),
                (2, JUNE, None, 8, 0, 0.0),
            ],
            po_history=[
                make_purchase_line(1, None, po_date="7/1/25"),
                make_purchase_line(2, 8, po_date="6/1/25"),
                *[make_purchase_line(1, 10)] * 2,
            ],
            invoice_lines=[line(day, qty=qty) for day, qty in qty_by_date.items()],
        )

    def test_reorder_backtest_uses_sixteen_week_horizon_after_each_cutoff(self, check):
        cutoff = date(2025, 4, 16)
        sales = [
            (-112, 9),
            (-112, 9),
            (-111, 2),
            (-55, 2),
            (0, 7),
            (1, 8),
            (2, 5),
            (2, -5),
            (3, 1),
            (112, 1),
            (113, 9),
        ]
        check(
            "reorder_rule_backtest",
            [
                (cutoff, 1, 0.5, 8, 10, date(2025, 4, 19), -2),
                (date(2024, 12, 25), 2, 0.0, 0, 0, None, 0),
                (cutoff, 2, 0.0, 0, 0, None, 0),
            ],
            invoice_lines=[
                line(cutoff + timedelta(offset_days), qty=qty)
                for offset_days, qty in sales
            ],
            stock_items=[
                item(case_pack="4", date_created="4/16/25"),
                item(2, date_created="9/5/24"),
                item(3, case_pack="keg"),
            ],
        )


class TestSales:
    def test_current_salesperson_is_latest_by_date_then_row_number(self, check):
        assignments = [
            (JULY, "Bo"),
            (JULY, "Cy"),
            (JUNE, "Al"),
            (None, "Di"),
            (AS_OF, None),
            ("1/1/69", None),
        ]
        check(
            "current_salesperson",
            [
                ("Corner Shop", "Cy", "Al", date(1969, 1, 1)),
                ("Elm", "Di", "Di", None),
                ("Oak", None, None, AS_OF),
            ],
            invoice_lines=[
                *(line(day, salesperson=name) for day, name in assignments),
                line(None, customer="Elm", salesperson="Di"),
                line(customer="Oak", salesperson=None),
                line(customer=None),
            ],
        )

    def test_salespeople_with_equal_revenue_share_a_rank(self, check):
        check(
            "salesperson_scorecard",
            [
                ("Al", 2, 1, 1, 30, 20, 10, 10, 0.5, 1),
                (None, 1, 1, 0, 30, 0, 30, 0, None, 1),
                ("Bo", 1, 0, 0, 0, 0, 0, 0, None, 3),
            ],
            invoice_lines=[
                line(customer="won", salesperson="Al", amount=30),
                line("2024-08-06", customer="lost", salesperson="Al", amount=20),
                line("2025-01-01", customer="alone", salesperson=None, amount=30),
                line("2024-08-07", customer="outside", salesperson="Bo", amount=99),
            ],
        )

    def test_placement_is_lost_unless_repurchased_year_to_date(self, check):
        check(
            "lost_placements",
            [
                ("Corner Shop", 1, 5, 10, date(2024, 12, 31), True, True),
                ("Elm", 2, 1, 0, date(2024, 1, 1), False, False),
            ],
            invoice_lines=[
                *(
                    line("2024-01-01", qty=2, amount=10),
                    line("2024-08-06", qty=3),
                    line("2024-12-31", qty=9),
                ),
                *(line(JUNE, qty=-1), line("2025-08-07")),
                *(line("2024-03-01", part=2), line("2025-01-01", part=2)),
                *(line("2024-01-01", part=part, customer="Elm") for part in (2, 3)),
                *(
                    line(JUNE, part=3, customer="Elm"),
                    line("2024-08-07", customer="Elm"),
                ),
            ],
            stock_items=[item(on_hand=1), item(2)],
        )

    def test_rollup_distinguishes_null_category_from_subtotals(self, check):
        check(
            "category_margin_rollup",
            [
                (JUNE, "sub_category", "Still Wine", "Red", 2, 20, 8, 0.4),
                (JUNE, "sub_category", "Still Wine", None, 0, 5, 5, 1.0),
                (JUNE, "sub_category", None, None, 1, 0, -3, None),
                (JUNE, "category", "Still Wine", None, 2, 25, 13, 0.52),
                (JUNE, "category", None, None, 1, 0, -3, None),
                (JUNE, "month", None, None, 3, 25, 10, 0.4),
            ],
            invoice_lines=[
                *[line("2025-06-30", amount=10, extended_cost="6")] * 2,
                line(JUNE, part=2, qty=None, amount=5, extended_cost="0"),
                line(JUNE, part="DA", amount=0, extended_cost="3"),
                *(
                    line(JUNE, amount=99),
                    line(JUNE, part=None, amount=99, extended_cost="1"),
                ),
            ],
            stock_items=[item(sub_category_name="Red", discontinued=True), item(2)],
        )

    def test_top_account_revenue_share_is_relative_to_all_net_buyers(self, check):
        revenue_by_customer = {
            "a": 10,
            "B": 10,
            "c": 50,
            "d": 10,
            "e": 10,
            "f": 10,
            "returned": -5,
            None: 70,
        }
        lines = [
            line("2025-01-01", customer=name, amount=amount)
            for name, amount in revenue_by_customer.items()
        ]
        check(
            "top_accounts_per_product",
            [
                (1, 1, "c", 1, 50, 0.5),
                *(
                    (1, rank, name, 1, 10, 0.1)
                    for rank, name in enumerate("Bade", start=2)
                ),
            ],
            invoice_lines=lines
            + [
                line(day, customer="f", amount=99)
                for day in ("2024-12-31", "2025-08-07")
            ],
        )

    def test_bridge_effects_sum_to_total_and_volume_effect_rounds_away_from_zero(
        self, check
    ):
        year_ago = "2024-08-06"
        check(
            "price_volume_bridge",
            [
                (
                    "Corner Shop",
                    13,
                    Decimal("6.666667"),
                    Decimal("3.333333"),
                    8,
                    -4,
                    -1,
                ),
                ("Elm", Decimal("-0.000001"), Decimal("-0.000001"), 0, 0, 0, 0),
                ("Oak", 0, 0, 0, 0, 0, 0),
            ],
            invoice_lines=[
                *(
                    line(year_ago, qty=3, amount=10),
                    line(qty=5, amount=20),
                    line(qty=9),
                    line(qty=-1, amount=-3),
                ),
                *(
                    line(part=2, amount=8),
                    line(year_ago, part=3, amount=4),
                    line(year_ago, part="DA", amount=-2),
                ),
                *(
                    line(year_ago, qty=2, amount=0.000001, customer="Elm"),
                    line(amount=0, customer="Elm"),
                ),
                *(line(customer="Oak"), line("2024-08-07", customer="Yew", amount=1)),
            ],
        )

    def test_co_purchases_count_distinct_baskets_not_lines(self, check):
        baskets = {
            "a": [1, 2, 2, 3],
            "b": [1, 3, 9],
            "c": [1],
            "d": [4],
            "": [1, 2],
            "e": [9],
        }
        lines = [
            line(part=part, invoice_number=number)
            for number, parts in baskets.items()
            for part in parts
        ]
        check(
            "products_bought_together",
            [
                *((1, 1, 3, 2, 2 / 3, 4 / 3), (1, 2, 2, 1, 1 / 3, 4 / 3)),
                *((2, 1, 1, 1, 1.0, 4 / 3), (2, 2, 3, 1, 1.0, 2.0)),
                *((3, 1, 1, 2, 1.0, 4 / 3), (3, 2, 2, 1, 0.5, 2.0)),
            ],
            invoice_lines=[*lines, line(part=2, qty=0, invoice_number="d")],
            stock_items=[item(part) for part in range(1, 5)],
        )


class TestStock:
    def test_classifies_overstock_dead_and_never_sold_products(self, check):
        check(
            "dead_stock_report",
            [
                (1, 7, 10, 4, date(2024, 8, 8), "overstock", 6, 30),
                (2, 7, 10, -2, date(2024, 8, 7), "dead", 10, 50),
                (3, 7, 10, 0, None, "never_sold", 10, 50),
            ],
            invoice_lines=[
                *(
                    line("2024-08-08", qty=4),
                    line("2024-08-07", part=2),
                    line(part=2, qty=-2),
                ),
                *(line("2025-08-07", part=3), line(part=4, qty=10)),
            ],
            stock_items=[item(part, on_hand=10) for part in range(1, 5)],
        )

    def test_lists_stockouts_recently_purchased_by_key_accounts(self, check):
        check(
            "key_account_stockouts",
            [("Corner Shop", 1, 5, JUNE, "Later Rep", 12)],
            invoice_lines=[
                *(
                    line("2025-05-15", qty=2, salesperson=None),
                    line(JUNE, qty=3, salesperson="house account"),
                ),
                *(
                    line("2025-05-14"),
                    line(JULY, qty=-1),
                    line(JULY, salesperson="The House Account"),
                ),
                *(
                    line("2025-09-01", salesperson="Later Rep"),
                    line(part=2),
                    line(customer="Elm"),
                ),
            ],
            customer_list=[
                {"customer": "Corner Shop", "key_account": "N"},
                {"customer": "Elm"},
            ],
            stock_items=[item(), item(2, on_hand=1)],
            open_pos=[make_open_order(1, 12), make_open_order(1, -4)],
        )

    def test_assortment_gaps_report_first_matching_status(self, check):
        assortments = [
            ("A", "1"),
            ("A", "2"),
            ("A", "3"),
            ("A", "5"),
            ("A", "5.0"),
            ("B", "5"),
            ("B", "6"),
            ("C", "7"),
        ]
        check(
            "chain_assortment_gaps",
            [
                (1, True, False, 0, "not_listed"),
                (2, True, False, 0, "out_of_stock"),
                (3, True, False, 0, "not_ordered"),
                (4, False, False, 1, "off_list"),
                (5, True, True, 2, "ok"),
                (6, False, True, 0, "ok"),
            ],
            chain_assortments=[
                {"list_name": name, "part_code": code} for name, code in assortments
            ],
            stock_items=[
                item(1, 5, discontinued=True),
                item(2),
                *(item(part, 5) for part in range(3, 8)),
            ],
            invoice_lines=[
                line("2025-05-14", part=3, customer="Quillmarket 1"),
                line(part=3, customer="Quillmarket 1", salesperson="House Account"),
                line(
                    "2025-05-15", part=4, customer="North QUILLMARKET", salesperson=None
                ),
                *[line(part=5, customer="quillmarket")] * 2,
            ],
        )


class TestAllowances:
    def test_vendor_statement_splits_amount_by_claim_validity(self, check):
        sales = [
            ("1", 1, 24, "10.00"),
            ("1", 2, 12, "99"),
            ("2", 1, 36, "10.01"),
            ("3", 3, 12, "1"),
        ]
        check(
            "vendor_allowance_statement",
            [(7, "Ash", 3, 2, 6, 30, 10, 15, 5), (None, None, 1, 1, 1, 0, 0, 0, 0)],
            invoice_lines=[
                line(JUNE, part, qty, invoice_number=number, sold_for=price)
                for number, part, qty, price in sales
            ],
            stock_items=[item(1), item(2), item(3)],
            allowance_rules=[
                rule(),
                rule(part_code="2", expiration="2025-05-31"),
                rule(part_code="3", vendor_code=None, da_amount=None),
            ],
            vendor_index=[
                {"vendor_code": 7, "vendor_name": name} for name in ("Ash", "Elm")
            ],
        )

    def test_rule_overlaps_use_inclusive_dates_and_null_safe_equality(self, check):
        year_end = date(2025, 12, 31)
        check(
            "allowance_rule_overlaps",
            [
                (1, 2, 1, JUNE, JUNE, "repeat"),
                (2, 3, 1, JULY, JULY, "conflict"),
                (3, 4, 1, year_end, year_end, "tiered"),
            ],
            allowance_rules=[
                rule(expiration="6/1/25", da_amount=None),
                rule(
                    part_code="1",
                    date_active="6/1/25",
                    expiration="7/1/25",
                    da_amount=None,
                    sell_price="$10",
                ),
                rule(date_active="7/1/25"),
                rule(date_active="12/31/25", expiration="1/1/30", da_qty=None),
                *(
                    rule(date_active="2026-01-01"),
                    rule(expiration=None),
                    rule(part_code="2"),
                ),
            ],
        )

    def test_each_line_accrues_once_under_latest_matching_rule(self, check):
        newer_terms = {
            "date_active": "2025-06-30",
            "expiration": "2025-07-01",
            "da_qty": 24,
        }
        check(
            "monthly_allowance_accrual",
            [(7, JUNE, 3, 5, 25), (None, JUNE, 1, 2, 0), (None, JULY, 1, 2, 0)],
            invoice_lines=[
                *[line("2025-06-29", qty=35)] * 2,
                *(
                    line("2025-06-30", qty=12, sold_for="10"),
                    line("2025-06-30", qty=24),
                    line(JULY, qty=24),
                ),
                *(
                    line(JULY, qty=11),
                    line(JULY, qty=12, sold_for="10.01"),
                    line(JULY, qty=12, sold_for=None),
                ),
            ],
            stock_items=[item()],
            allowance_rules=[
                rule(),
                rule(**newer_terms, vendor_code=None, da_amount=None),
                rule(**newer_terms, vendor_code=9),
            ],
        )

    def test_net_margin_adds_rebates_to_year_to_date_profit(self, check):
        price_and_cost = {"amount": 100, "extended_cost": "80"}
        check(
            "net_margin_after_allowances",
            [(1, 200, 40, 20, 60, 0.3), (2, 0, -1, 0, -1, None)],
            invoice_lines=[
                *[line("2025-01-01", qty=24, **price_and_cost)] * 2,
                *(
                    line("2025-08-07", qty=24, **price_and_cost),
                    line(qty=24, amount=100),
                    line(part=3, **price_and_cost),
                ),
                line(part=2, amount=0, extended_cost="1"),
            ],
            stock_items=[item(1), item(2)],
            allowance_rules=[rule()],
        )

    def test_rebate_offsets_discount_only_on_same_line(self, check):
        check(
            "unfunded_discounts",
            [(JUNE, "Rep 1", 4, 3, 480, 126, 11, 115), (JULY, None, 1, 1, 10, 1, 0, 1)],
            invoice_lines=[
                *(
                    line(JUNE, qty=12, base_price="10", sold_for=price)
                    for price in ("9.75", "9.75", "0", "11", None)
                ),
                *(
                    line(JULY, part, base_price="10", sold_for="9", salesperson=None)
                    for part in (2, 3)
                ),
            ],
            stock_items=[item(1), item(2)],
            allowance_rules=[rule()],
        )
