"""Match vendor rebate rules to sales and detect conflicting rules.

A rule pays ``da_amount`` per case on lines of at least ``da_qty`` units that were sold for at most
``sell_price``, from ``date_active`` to ``expiration``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns
from caskline.functions.parsing import parse_code, parse_date, parse_money
from caskline.operators.joins import HotKeyStats, join_covered_days, join_lookup
from caskline.operators.ordering import with_row_number
from caskline.session import materialize

# A rule as a struct ordered by precedence: the max has the latest start date, with ties going to the earliest row.
RULE_STRUCT_SQL = """struct(date_active, ~row_no AS seniority,
                 row_no, vendor_code, case_pack, vintage, sell_price, da_qty, da_amount, expiration)"""

# Up to this many rules per product are joined to each sale as an array. Products with more are resolved per day.
MAX_SHORT_LIST_RULES = 32


def parse_rules(allowance_rules: DataFrame) -> DataFrame:
    """Parse rule columns, filter out rules with no part code, and drop the unreliable ``case_pack`` column."""
    parsed = allowance_rules.withColumns(
        {
            "part_code": parse_code("part_code"),
            **{name: parse_money(name) for name in ("sell_price", "da_amount")},
            **{name: parse_date(name) for name in ("date_active", "expiration")},
        }
    )
    return parsed.filter("part_code IS NOT NULL").drop("case_pack")


def join_listed_products(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the rules for listed products and add each product's ``case_pack``."""
    return join_lookup(
        rules, products.select("part_code", "case_pack"), "part_code", "inner"
    )


def build_rule_report(rules: DataFrame) -> DataFrame:
    """Format ``join_listed_products`` output for the claims desk. Claims are priced by each product's rank 1 rule."""
    return with_row_number(
        rules, ["row_no"], "rule_rank", within=["part_code"]
    ).selectExpr(
        "row_no",
        "vendor_code",
        "part_code",
        "case_pack",
        "coalesce(nullif(vintage, ''), 'na') AS vintage",
        "sell_price",
        "da_qty",
        "da_amount",
        "'none' AS da_type",
        "date_active",
        "expiration",
        "int(rule_rank) AS rule_rank",
    )


def with_effective_rule(
    sales: DataFrame,
    rules: DataFrame,
    *,
    check_price: bool,
    spread_by: str = "row_no",
    costly: bool = False,
    short_list: int = MAX_SHORT_LIST_RULES,
) -> DataFrame:
    """Add ``rule``: the highest-precedence rule matching each sale's date, quantity and, optionally, price.

    It is null if no rule matches. Hot products (more than ``short_list`` rules) are resolved per day to avoid
    pairing every sale with every rule. ``spread_by`` and ``costly`` describe ``sales``, as in ``join_lookup``.
    """
    match_cols = [
        "part_code",
        "invoice_date",
        "qty_sold",
        *(["sold_for"] if check_price else []),
    ]
    condition = "invoice_date >= rule.date_active AND invoice_date <= rule.expiration AND qty_sold >= rule.da_qty"
    if check_price:
        condition += " AND sold_for <= rule.sell_price"

    hot_products = (
        rules.groupBy("part_code")
        .count()
        .filter(f"count > {short_list}")
        .select("part_code")
    )
    has_hot_products = not hot_products.isEmpty()
    if has_hot_products and costly:
        sales, costly = materialize(sales), False
    key_stats = None if costly else HotKeyStats(sales, "part_code", match_cols)
    short_list_rules = (
        join_lookup(rules, hot_products, "part_code", "left_anti")
        if has_hot_products
        else rules
    )
    rule_arrays = short_list_rules.groupBy("part_code").agg(
        *alias_columns(candidates=f"collect_list({RULE_STRUCT_SQL})")
    )
    sales_with_rule = (
        join_lookup(
            sales,
            rule_arrays,
            "part_code",
            spread_by=spread_by,
            costly=costly,
            census=key_stats,
        )
        .withColumn(
            "rule", F.expr(f"array_max(filter(candidates, rule -> {condition}))")
        )
        .drop("candidates")
    )
    if not has_hot_products:
        return sales_with_rule

    hot_sales = join_lookup(
        sales,
        hot_products,
        "part_code",
        "left_semi",
        spread_by=spread_by,
        census=key_stats,
    )
    distinct_sales = materialize(
        hot_sales.select(*match_cols)
        .distinct()
        .withColumn("sale", F.xxhash64(*match_cols))
    )
    candidates = _daily_candidate_rules(
        join_lookup(rules, hot_products, "part_code", "left_semi"),
        distinct_sales,
        check_price,
    )
    best_rules = (
        join_lookup(
            distinct_sales,
            materialize(candidates),
            ["part_code", "invoice_date"],
            "inner",
            spread_by="sale",
        )
        .filter(condition)
        .groupBy(*match_cols)
        .agg(F.max("rule").alias("daily_rule"))
    )
    sales_with_rule = join_lookup(
        sales_with_rule, best_rules, match_cols, spread_by=spread_by, census=key_stats
    )
    return sales_with_rule.withColumn("rule", F.coalesce("rule", "daily_rule")).drop(
        "daily_rule"
    )


def find_rule_overlaps(rules: DataFrame) -> DataFrame:
    """Find pairs of rules for the same product with overlapping dates, labelled tiered, repeat or conflict.

    Two date ranges overlap if and only if one starts within the other. Each rule is therefore joined only to
    the rules that start within its range, so non-overlapping pairs are never generated.
    """
    rule_struct = F.struct(
        "row_no", "date_active", "expiration", "da_qty", "sell_price", "da_amount"
    )
    valid_rules = rules.filter("date_active <= expiration").withColumn(
        "rule", rule_struct
    )
    rule_starts = valid_rules.selectExpr(
        "part_code", "date_active AS overlap_start", "rule AS later"
    )
    active_rules = join_covered_days(
        valid_rules,
        rule_starts,
        "part_code",
        "overlap_start",
        "date_active",
        "expiration",
    )
    return (
        join_lookup(
            active_rules,
            rule_starts,
            ["part_code", "overlap_start"],
            "inner",
            costly=True,
        )
        .filter("rule.date_active < overlap_start OR rule.row_no < later.row_no")
        .select(
            *alias_columns(
                first_row_no="least(rule.row_no, later.row_no)",
                second_row_no="greatest(rule.row_no, later.row_no)",
                part_code="part_code",
                overlap_start="overlap_start",
                overlap_end="least(rule.expiration, later.expiration)",
                kind="""CASE WHEN rule.da_qty IS DISTINCT FROM later.da_qty THEN 'tiered'
                             WHEN rule.sell_price <=> later.sell_price
                                  AND rule.da_amount <=> later.da_amount THEN 'repeat'
                             ELSE 'conflict' END""",
            )
        )
    )


def count_rule_overlaps(rules: DataFrame) -> DataFrame:
    """Count each rule's overlaps by kind, as defined in ``find_rule_overlaps``, without generating rule pairs.

    A rule overlaps those that start on or before its end date, minus those that end before its start date. Both
    are cumulative counts by date, computed at three grouping levels: product, product and quantity, and product
    and all terms. The differences between levels give the count for each kind.
    """
    rules_by_level = rules.filter("date_active <= expiration").withColumn(
        "likeness", F.explode(F.lit([0, 1, 2]))
    )
    group_key = """struct(part_code, likeness, IF(likeness > 0, da_qty, NULL) AS quantity,
                      IF(likeness > 1, sell_price, NULL) AS price, IF(likeness > 1, da_amount, NULL) AS amount)"""
    endpoints = "stack(2, date_active, true, expiration, false) AS (day, is_start)"
    events = rules_by_level.selectExpr("row_no", f"{group_key} AS peers", endpoints)
    window = Window.partitionBy("peers").orderBy("day")
    cumulative_counts = (
        events.groupBy("peers", "day")
        .agg(
            *alias_columns(starts="count_if(is_start)", stops="count_if(NOT is_start)")
        )
        .select(
            "peers",
            "day",
            *alias_columns(
                started=F.sum("starts").over(window),
                ended_before=F.sum("stops").over(window) - F.col("stops"),
            ),
        )
    )
    counts = [
        f"sum(IF(is_start, -ended_before, started)) FILTER (WHERE peers.likeness = {level})"
        for level in range(3)
    ]
    return (
        join_lookup(events, materialize(cumulative_counts), ["peers", "day"])
        .groupBy("row_no", "peers.part_code")
        .agg(
            *alias_columns(
                tiered=f"{counts[0]} - {counts[1]}",
                conflicts=f"{counts[1]} - {counts[2]}",
                repeats=f"{counts[2]} - 1",
            )
        )
    )


def _daily_candidate_rules(
    rules: DataFrame, sales: DataFrame, check_price: bool
) -> DataFrame:
    """Return the active rules for each product and sale date, pruning dominated rules.

    A rule is dominated if a higher-precedence rule has the same quantity threshold and an equal or higher price cap.
    """
    tier_cols = ["part_code", "invoice_date", "da_qty"]
    best_per_cap = (
        join_covered_days(
            rules, sales, "part_code", "invoice_date", "date_active", "expiration"
        )
        .withColumn("cap", F.col("sell_price") if check_price else F.lit(0))
        .groupBy(*tier_cols, "cap")
        .agg(*alias_columns(rule=f"max({RULE_STRUCT_SQL})"))
    )
    best_at_or_above = F.max("rule").over(
        Window.partitionBy(*tier_cols).orderBy(F.desc("cap"))
    )
    return (
        best_per_cap.withColumn("best", best_at_or_above)
        .filter("rule.row_no = best.row_no")
        .select("part_code", "invoice_date", "rule")
    )
