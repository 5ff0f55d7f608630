"""Compare sketch-based estimates with exact results, on dirty data and on groups that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from caskline.plans.purchasing import reports as purchasing
from caskline.plans.sales import reports as sales
from caskline.plans.segments import reports as segments
from tests.support import (
    assert_same_rows,
    collect_by_key,
    line,
    fetch_sql_records,
    write_tables,
)

LARGE_ROW_COUNT = 60_000


def generate_skewed_lines():
    """Generate invoice lines with unique customers, half for one product and the rest spread over many products."""
    return [
        line(
            f"2025-0{1 + i % 3}-01",
            part=1 if i % 2 else 2 + i % 7 if i % 10 == 0 else i + 10,
            qty=1 + i * 7919 % 5000,
            amount=i % 9000,
            customer=f"Shop {i}",
            invoice_number=str(i // 4),
        )
        for i in range(LARGE_ROW_COUNT)
    ]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("crowded"), invoice_lines=generate_skewed_lines()
    )


@pytest.fixture(scope="module", params=["rough", "crowded"])
def data(request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, fetch_sql_records(input_dir, "typed_lines")


def group_sorted_lines_by_product(lines):
    by_product = defaultdict(list)
    for sale in lines:
        if sale["part_code"] is not None and "Bill Back" not in (
            sale["salesperson"] or ""
        ):
            by_product[sale["part_code"]].append(sale)
    return by_product


def test_approx_account_reach_is_within_tolerance(spark, data):
    input_dir, lines = data
    exact = group_sorted_lines_by_product(lines)
    estimates = collect_by_key(
        sales.approx_account_reach(spark, input_dir), "part_code"
    )
    assert set(estimates) == set(exact)
    for part, product_lines in exact.items():
        distinct_counts = [
            len({sale[name] for sale in product_lines} - {None})
            for name in ("customer", "invoice_number")
        ]
        assert estimates[part].line_count == len(product_lines)
        assert [estimates[part].accounts, estimates[part].invoices] == pytest.approx(
            distinct_counts, rel=0.04
        )


def test_approx_account_reach_ignores_duplicates_and_row_order(spark, crowded, tables):
    duplicated_dir = tables(
        invoice_lines=generate_skewed_lines()[::-1] + generate_skewed_lines()[::3]
    )
    expected = sales.approx_account_reach(spark, crowded).drop("line_count").collect()
    actual = (
        sales.approx_account_reach(spark, duplicated_dir).drop("line_count").collect()
    )
    assert_same_rows(actual, expected)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    input_dir, lines = data
    exact = group_sorted_lines_by_product(
        sale for sale in lines if (sale["qty_sold"] or 0) > 0
    )
    estimates = collect_by_key(
        purchasing.approx_order_size_quantiles(spark, input_dir), "part_code"
    )
    assert set(estimates) == set(exact)
    for part, product_lines in exact.items():
        sizes = sorted(sale["qty_sold"] for sale in product_lines)
        assert estimates[part].line_count == len(sizes)
        for quantile, size in zip((0.5, 0.9, 0.99), estimates[part][2:]):
            lower_rank = bisect_left(sizes, size)
            upper_rank = bisect_right(sizes, size)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * len(sizes) + 1
                and upper_rank >= (quantile - 0.002) * len(sizes) - 1
            )


def test_approx_revenue_percentiles_are_within_tolerance_and_monotonic(spark, data):
    input_dir, _ = data
    exact = {
        row["part_code"]: row["total_revenue"]
        for row in fetch_sql_records(input_dir, "revenue_assortment_decisions")
    }
    estimates = segments.approx_revenue_percentiles(spark, input_dir).collect()
    assert {row.part_code: row.total_revenue for row in estimates} == exact
    revenues = sorted(exact.values())
    for row in estimates:
        lower_rank, upper_rank = (
            bisect_fn(revenues, row.total_revenue) / len(revenues)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert lower_rank - 0.01 <= row.percentile_rank <= upper_rank + 0.01
        assert row.decision == (
            "Keep" if 1 + 9 * row.percentile_rank >= 4 else "Reduce"
        )
    revenue_ranks = sorted(
        {(row.total_revenue, row.percentile_rank) for row in estimates}
    )
    assert len(revenue_ranks) == len(set(revenues))
    assert [rank for _, rank in revenue_ranks] == sorted(
        rank for _, rank in revenue_ranks
    )


def test_approx_frequent_products_includes_all_frequent_and_excludes_rare(spark, data):
    input_dir, lines = data
    product_lines = [sale for sale in lines if sale["part_code"] is not None]
    year_part_keys = [
        (sale["invoice_date"].year, sale["part_code"])
        for sale in product_lines
        if sale["invoice_date"]
    ]
    year_counts = Counter(year for year, _ in year_part_keys)
    key_counts = Counter(year_part_keys)
    estimates = collect_by_key(
        sales.approx_frequent_products(spark, input_dir), "sales_year", "part_code"
    )
    assert {
        key for key, count in key_counts.items() if count >= 0.01 * year_counts[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert (
            row.year_lines == year_counts[key[0]]
            and key_counts[key] >= 0.005 * row.year_lines
        )
        assert row.estimated_lines == pytest.approx(
            key_counts[key], abs=0.001 * row.year_lines
        )


def test_approx_active_accounts_counts_distinct_customers_per_period(spark, data):
    input_dir, lines = data
    customers_by_key = defaultdict(list)
    for sale in lines:
        if (
            None not in (sale["vendor_code"], sale["customer"], sale["invoice_date"])
            and (sale["qty_sold"] or 0) > 0
        ):
            for period in (
                f"{sale['invoice_date']:%Y-%m}",
                f"{sale['invoice_date']:%Y}",
                "all",
            ):
                customers_by_key[sale["vendor_code"], period].append(sale["customer"])
    estimates = collect_by_key(
        sales.approx_active_accounts(spark, input_dir), "vendor_code", "period"
    )
    assert set(estimates) == set(customers_by_key)
    for key, customers in customers_by_key.items():
        assert estimates[key].line_count == len(customers)
        assert estimates[key].accounts == pytest.approx(len(set(customers)), rel=0.04)
