"""Claims for the per-case rebates, or depletion allowances, that vendors owe on our sales.

Throughout this module, ``rules`` is the output of ``allowance_rules.join_listed_products``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import as_money_total, sum_money, sum_or_zero
from caskline.functions.columns import Expression, all_not_null, alias_columns
from caskline.functions.dates import DateRange, month_start
from caskline.functions.numeric import full_cases, safe_divide
from caskline.operators.allowance_rules import RULE_STRUCT_SQL, with_effective_rule
from caskline.operators.cleaning import LINE_FIELDS, filter_by_period
from caskline.operators.grouping import estimate_partition_count, repartition_and_group
from caskline.operators.joins import HotKeyStats, join_lookup, mark_possible_matches
from caskline.operators.selection import get_first_per_key
from caskline.session import materialize

SALE_FIELDS = (
    "invoice_number",
    "customer",
    "part_code",
    "product_name",
    "invoice_date",
    "qty_sold",
    "sold_for",
)
# Deduplication key for claims. For each key, the sale that sorts first by the remaining fields is claimed.
CLAIM_KEY = ("invoice_number", "product_name")


def filter_qualifying_lines(
    lines: DataFrame, rules: DataFrame, period: DateRange
) -> DataFrame:
    """Return the lines in the period that meet their product's lowest rule quantity threshold.

    Duplicate lines are collapsed into one row, with their count in ``copies``. This uses a single
    aggregation, so it also works on a streaming DataFrame.
    """
    thresholds = rules.groupBy("part_code").agg(F.min("da_qty").alias("least_qty"))
    return (
        join_lookup(filter_by_period(lines, period), thresholds, "part_code", "inner")
        .filter("qty_sold >= least_qty")
        .groupBy(*LINE_FIELDS)
        .agg(F.count("*").alias("copies"))
    )


def aggregate_qualifying_sales(qualifying: DataFrame) -> DataFrame:
    """Group ``filter_qualifying_lines`` output into sales, with the line count in ``invoice_count``.

    Lines with a null in any of the ``SALE_FIELDS`` are dropped because vendors cannot verify them.
    """
    return (
        qualifying.filter(all_not_null(*SALE_FIELDS))
        .groupBy(*SALE_FIELDS)
        .agg(F.count("*").alias("invoice_count"))
    )


def price_claims_by_first_rule(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Price claims using each product's first rule in file order, regardless of which rule qualified the sale."""
    first_rules = rules.groupBy("part_code").agg(
        *alias_columns(rule=f"min_by({RULE_STRUCT_SQL}, row_no)")
    )
    claims = _deduplicate_sales(sales)
    return _price_claims(
        join_lookup(
            claims, first_rules, "part_code", spread_by="invoice_number", costly=True
        )
    )


def price_claims_by_effective_rule(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Price claims using each sale's effective rule, falling back to the product's latest rule."""
    rules = materialize(rules)
    latest_rules = rules.groupBy("part_code").agg(
        *alias_columns(newest_rule=f"max({RULE_STRUCT_SQL})")
    )
    claims = materialize(_deduplicate_sales(sales))
    with_rule = with_effective_rule(
        claims, rules, check_price=False, spread_by="invoice_number"
    )
    with_rule = join_lookup(
        with_rule,
        latest_rules,
        "part_code",
        spread_by="invoice_number",
        census=HotKeyStats(claims, "part_code"),
    )
    return _price_claims(
        with_rule.withColumn("rule", F.coalesce("rule", "newest_rule"))
    )


def build_claim_report(
    claims: DataFrame, vendor_index: DataFrame, period: DateRange
) -> DataFrame:
    """Format ``price_claims_by_first_rule`` output for submission, adding the period and vendor name."""
    vendor_names = get_first_per_key(vendor_index, "vendor_code").select(
        "vendor_code", "vendor_name"
    )
    return join_lookup(
        claims, vendor_names, "vendor_code", spread_by="invoice_number", costly=True
    ).selectExpr(
        f"DATE '{period.start}' AS start_date",
        f"DATE '{period.end}' AS end_date",
        "vendor_code",
        "vendor_name",
        "invoice_date",
        "invoice_number",
        "customer",
        "part_code",
        "product_name",
        "coalesce(vintage, 'na') AS vintage",
        "qty_sold",
        "sell_price",
        "sold_for",
        "invoice_count",
        "cases_sold",
        "da_amount",
        "da_total",
        "date_active",
        "expiration",
        "da_hit",
        "active",
    )


def build_vendor_statement(report: DataFrame) -> DataFrame:
    """Total ``build_claim_report`` output per vendor, split into valid claims and those the vendor may reject."""
    return report.groupBy("vendor_code", "vendor_name").agg(
        *alias_columns(
            claim_lines="count(*)",
            invoices="count(DISTINCT invoice_number)",
            cases_sold=sum_or_zero("cases_sold"),
            claimed_total=sum_money("da_total"),
            sound_total=sum_money("da_total", "active AND da_hit"),
            over_price_total=sum_money("da_total", "active AND NOT da_hit"),
            out_of_date_total=sum_money("da_total", "NOT active"),
        )
    )


def find_underclaims(qualifying: DataFrame, rules: DataFrame) -> DataFrame:
    """Find cases per product that are eligible line by line in ``filter_qualifying_lines`` output but not claimed."""
    first_rules = get_first_per_key(
        rules.select("row_no", "part_code", "case_pack", "da_amount"), "part_code"
    )
    qualifying = materialize(qualifying)
    eligible = qualifying.selectExpr(
        "part_code", "qty_sold AS units", "copies AS eligible", "0L AS claimed"
    )
    claimed = _deduplicate_sales(aggregate_qualifying_sales(qualifying)).selectExpr(
        "part_code",
        "qty_sold * invoice_count AS units",
        "0L AS eligible",
        "1L AS claimed",
    )
    return (
        eligible.unionByName(claimed)
        .groupBy("part_code", "units")
        .agg(*alias_columns(eligible="sum(eligible)", claimed="sum(claimed)"))
        .join(first_rules.filter("case_pack > 0"), "part_code")
        .withColumn("cases", full_cases("units"))
        .groupBy("part_code", "da_amount")
        .agg(
            *alias_columns(
                eligible_cases="sum(cases * eligible)",
                claimed_cases="sum(cases * claimed)",
            )
        )
        .withColumn("missed_cases", F.expr("eligible_cases - claimed_cases"))
        .filter("missed_cases > 0")
        .withColumn("missed_total", as_money_total("missed_cases * da_amount"))
        .drop("da_amount")
    )


def compute_monthly_accrual(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute rebates earned per vendor and month, using each sale's effective rule."""
    return (
        _aggregate_sales_with_rebates(lines, rules, by={})
        .filter("rule IS NOT NULL")
        .groupBy(
            *alias_columns(vendor_code="rule.vendor_code", month_start=month_start())
        )
        .agg(
            *alias_columns(
                line_count="sum(lines)",
                cases_sold="sum(lines * cases)",
                earned_total=sum_money("lines * earned"),
            )
        )
    )


def unfunded_discounts(
    lines: DataFrame, rules: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute discounts off list price per salesperson and month, and the amount not covered by rebates.

    A line's rebate offsets only that line's discount.
    """
    valid_lines = lines.filter(
        all_not_null("invoice_date", "base_price", "sold_for")
    ).filter("qty_sold > 0")
    with_discount = valid_lines.withColumn(
        "discount", F.expr("greatest(qty_sold * (base_price - sold_for), 0)")
    )
    sales = _aggregate_sales_with_rebates(
        with_discount,
        rules,
        by={
            "product": "part_code",
            "month_start": month_start(),
            "salesperson": "salesperson",
            "fundable": "IF(may_earn, discount, 0)",
        },
        discounted_lines="count_if(discount > 0)",
        list_value="sum(qty_sold * base_price)",
        discount_total="sum(discount)",
    )
    agg_exprs = alias_columns(
        line_count="sum(line_count)",
        discounted_lines="sum(discounted_lines)",
        **{
            name: sum_money(name)
            for name in ("list_value", "discount_total", "funded_total")
        },
    )
    funded_amount = F.expr("lines * least(greatest(earned, 0), fundable)")
    sales = sales.withColumns(
        {"line_count": F.col("lines"), "funded_total": funded_amount}
    )
    return (
        repartition_and_group(
            sales,
            {name: name for name in ("product", "month_start", "salesperson")},
            estimate_partition_count(lines),
        )
        .agg(*agg_exprs)
        .join(products.selectExpr("part_code AS product"), "product", "left_semi")
        .groupBy("month_start", "salesperson")
        .agg(*agg_exprs)
        .withColumn("unfunded_total", as_money_total("discount_total - funded_total"))
    )


def compute_net_margins(
    lines: DataFrame, rules: DataFrame, products: DataFrame, period: DateRange
) -> DataFrame:
    """Compute each listed product's net profit and margin for the period, including earned rebates."""
    valid_lines = filter_by_period(lines, period).filter(
        all_not_null("extended_price", "extended_cost")
    )
    agg_exprs = {"revenue": "sum(extended_price)", "cost": "sum(extended_cost)"}
    return (
        _aggregate_sales_with_rebates(
            valid_lines, rules, by={"product": "part_code"}, **agg_exprs
        )
        .groupBy(F.col("product").alias("part_code"))
        .agg(
            *alias_columns(
                revenue=sum_money("revenue"),
                gross_profit=sum_money("revenue - cost"),
                allowances=sum_money("lines * earned"),
            )
        )
        .join(products.select("part_code"), "part_code")
        .withColumn("net_profit", as_money_total("gross_profit + allowances"))
        .withColumn("net_margin", safe_divide("net_profit", "revenue"))
    )


def _deduplicate_sales(sales: DataFrame) -> DataFrame:
    non_key_cols = [
        name for name in (*SALE_FIELDS, "invoice_count") if name not in CLAIM_KEY
    ]
    return (
        sales.groupBy(*CLAIM_KEY)
        .agg(F.min(F.struct(*non_key_cols)).alias("sale"))
        .select(*CLAIM_KEY, "sale.*")
    )


def _price_claims(claims: DataFrame) -> DataFrame:
    """Price claim lines by their ``rule``. ``da_hit`` and ``active`` alert the claims desk but never affect the amount."""
    rule_fields = (
        "vendor_code",
        "vintage",
        "sell_price",
        "da_amount",
        "date_active",
        "expiration",
    )
    return claims.withColumns(
        {
            **{name: F.col(f"rule.{name}") for name in rule_fields},
            "rule_row_no": F.col("rule.row_no"),
            "cases_sold": full_cases("qty_sold * invoice_count", "rule.case_pack"),
        }
    ).withColumns(
        {
            "da_total": as_money_total("cases_sold * da_amount"),
            "da_hit": F.expr("(sold_for <= sell_price) IS TRUE"),
            "active": F.expr(
                "(invoice_date BETWEEN date_active AND expiration) IS TRUE"
            ),
        }
    )


def _aggregate_sales_with_rebates(
    lines: DataFrame, rules: DataFrame, by: Mapping[str, Expression], **agg_exprs: str
) -> DataFrame:
    """Pre-aggregate ``lines`` on ``by`` and the rule-matching columns, then join the groups to the rules.

    Each group gets a ``lines`` count, the ``agg_exprs``, the ``rule`` matching its date, quantity and price, and the
    full ``cases`` and rebate ``earned`` per line. Lines whose product has no rule, according to ``may_earn``, are
    grouped on ``by`` without the rule-matching columns.
    """
    rules = materialize(rules.filter("case_pack > 0"))
    match_keys = {
        name: f"IF(may_earn, {name}, NULL)"
        for name in ("part_code", "invoice_date", "qty_sold", "sold_for")
    }
    group_keys = {**by, **match_keys}
    num_partitions = estimate_partition_count(lines)
    if num_partitions:
        # Lines without a rule may all share the same ``by`` values. Salt them with the input partition ID to avoid skew.
        group_keys["origin"] = "IF(may_earn, NULL, spark_partition_id())"
    sales = (
        repartition_and_group(
            mark_possible_matches(lines, rules, "part_code", "may_earn"),
            group_keys,
            num_partitions,
        )
        .agg(*alias_columns(lines="count(*)", **agg_exprs))
        .withColumn("sale", F.xxhash64(*group_keys))
    )
    with_rule = with_effective_rule(
        sales, rules, check_price=True, spread_by="sale", costly=True
    )
    return with_rule.withColumn(
        "cases", full_cases("qty_sold", "rule.case_pack")
    ).withColumn("earned", F.expr("cases * rule.da_amount"))
