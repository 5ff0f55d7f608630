"""Test rebate claims against hand-computed examples and rule selection against a pure-Python reference."""

import itertools
from collections import Counter

import pytest

from caskline.operators.allowance_rules import join_listed_products, with_effective_rule
from caskline.plans.allowances import reports
from caskline.plans.inputs import Inputs
from tests.support import assert_same_rows, collect_by_key, item, line, rule


def make_june_line(invoice_number, qty, price="9.50", **overrides):
    return line(
        "2025-06-15",
        qty=qty,
        invoice_number=invoice_number,
        sold_for=price,
        **overrides
    )


def test_claims_count_whole_cases_and_price_flag_does_not_filter(spark, tables):
    lines = [
        make_june_line("1", 30),
        make_june_line("2", 11),
        make_june_line("3", 12, "10.50"),
    ]
    folder = tables(invoice_lines=lines, stock_items=[item()], allowance_rules=[rule()])
    claims_df = reports.allowance_claim_report(spark, folder)
    assert_same_rows(
        claims_df.select(
            "invoice_number", "cases_sold", "da_total", "da_hit", "active", "vintage"
        ).collect(),
        [("1", 2, 10, True, True, "na"), ("3", 1, 5, False, True, "na")],
    )


def test_only_smallest_invoice_line_is_claimed_and_remainder_is_reported_as_underclaim(
    spark, tables
):
    lines = [make_june_line("1", 12), make_june_line("1", 12), make_june_line("1", 24)]
    folder = tables(invoice_lines=lines, stock_items=[item()], allowance_rules=[rule()])
    assert [
        row.cases_sold
        for row in reports.allowance_claim_report(spark, folder).collect()
    ] == [1]
    assert_same_rows(
        reports.allowance_underclaims(spark, folder).collect(), [(1, 4, 1, 3, 15)]
    )


def test_claim_report_uses_first_rule_even_when_later_rule_is_effective(spark, tables):
    rules = [
        rule(expiration="2025-05-31"),
        rule(date_active="2025-06-01", da_amount="8"),
        rule(date_active="2025-07-01"),
    ]
    folder = tables(
        invoice_lines=[make_june_line("1", 12)],
        stock_items=[item()],
        allowance_rules=rules,
    )
    first_rule_claim = reports.allowance_claim_report(spark, folder).first()
    effective_rule_claim = reports.allowance_claims_effective_rule(
        spark, folder
    ).first()
    assert (first_rule_claim.da_total, first_rule_claim.active) == (5, False)
    assert (
        effective_rule_claim.rule_row_no,
        effective_rule_claim.da_total,
        effective_rule_claim.active,
    ) == (2, 8, True)


def test_unparseable_case_pack_yields_null_amount(spark, tables):
    folder = tables(
        invoice_lines=[make_june_line("1", 12)],
        stock_items=[item(case_pack="keg")],
        allowance_rules=[rule()],
    )
    claim = reports.allowance_claim_report(spark, folder).first()
    assert (claim.cases_sold, claim.da_total) == (None, None)


@pytest.mark.parametrize("check_price", [True, False])
@pytest.mark.parametrize("short_list", [0, 10**6], ids=["day by day", "from lists"])
def test_both_effective_rule_strategies_match_brute_force(
    spark, rough, check_price, short_list
):
    inputs = Inputs(spark, rough)
    rules_df = join_listed_products(inputs.rules, inputs.products)
    valid_rules = rules_df.dropna(
        subset=["date_active", "expiration", "da_qty"]
    ).collect()

    def is_applicable(rule_row, sale):
        if rule_row.part_code != sale.part_code or None in (
            sale.invoice_date,
            sale.qty_sold,
        ):
            return False
        if check_price and (
            None in (sale.sold_for, rule_row.sell_price)
            or sale.sold_for > rule_row.sell_price
        ):
            return False
        return (
            rule_row.date_active <= sale.invoice_date <= rule_row.expiration
            and sale.qty_sold >= rule_row.da_qty
        )

    sales = collect_by_key(
        with_effective_rule(
            inputs.lines, rules_df, check_price=check_price, short_list=short_list
        ),
        "row_no",
    )
    assert len(sales) == inputs.lines.count()
    assert any(sale.rule for sale in sales.values())
    for sale in sales.values():
        applicable_rules = [
            rule_row for rule_row in valid_rules if is_applicable(rule_row, sale)
        ]
        expected_rule = max(
            applicable_rules,
            key=lambda rule_row: (rule_row.date_active, -rule_row.row_no),
            default=None,
        )
        assert (sale.rule and sale.rule.row_no) == (
            expected_rule and expected_rule.row_no
        )


def test_overlap_counts_match_brute_force_with_product_skew(spark, rough, as_if_large):
    rules = Inputs(spark, rough).rules.filter("date_active <= expiration").collect()
    assert (
        Counter(rule_row.part_code for rule_row in rules).most_common(1)[0][1]
        >= len(rules) / 3
    )
    expected = {
        rule_row.row_no: [rule_row.row_no, rule_row.part_code, 0, 0, 0]
        for rule_row in rules
    }
    for left, right in itertools.permutations(rules, 2):
        dates_overlap = max(left.date_active, right.date_active) <= min(
            left.expiration, right.expiration
        )
        if left.part_code == right.part_code and dates_overlap:
            is_duplicate = (left.sell_price, left.da_amount) == (
                right.sell_price,
                right.da_amount,
            )
            expected[left.row_no][
                2 if left.da_qty != right.da_qty else 4 if is_duplicate else 3
            ] += 1
    assert_same_rows(
        reports.allowance_rule_overlap_counts(spark, rough).collect(),
        list(expected.values()),
    )
