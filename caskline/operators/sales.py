"""Sales by customer, salesperson, category and product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.functions.aggregates import (
    as_money_total,
    first_non_null,
    last_non_null,
    sum_money,
    sum_or_zero,
)
from caskline.functions.columns import all_not_null, alias_columns
from caskline.functions.dates import DateRange, month_start
from caskline.functions.numeric import safe_divide
from caskline.operators.cleaning import LINE_FIELDS, apply_code_policy, filter_by_period
from caskline.operators.joins import join_lookup
from caskline.operators.ordering import collapse_runs, with_rank_counts
from caskline.operators.selection import get_top_per_group
from caskline.operators.subtotals import (
    LINE_SORT_KEY,
    is_preaggregated,
    line_sort_key_sql,
    line_weight_sql,
)
from caskline.session import materialize


def get_current_salespeople(lines: DataFrame) -> DataFrame:
    """Return each customer's latest non-null salesperson, with their line count in ``account_lines``."""
    return _aggregate_by_customer(
        lines, account_lines=F.expr(line_weight_sql(lines))
    ).drop("invoice_date")


def build_account_list(lines: DataFrame) -> DataFrame:
    """Return each customer's current salesperson, first salesperson and first order date."""
    return (
        lines.filter("customer IS NOT NULL")
        .groupBy("customer")
        .agg(
            *alias_columns(
                salesperson=last_non_null("salesperson", LINE_SORT_KEY),
                first_salesperson=first_non_null(
                    "salesperson", "struct(invoice_date IS NULL, invoice_date, row_no)"
                ),
                first_order_date="min(invoice_date)",
            )
        )
    )


def build_sales_fact(
    lines: DataFrame, account_subtotals: DataFrame | None = None
) -> DataFrame:
    """Build the sales fact table, attributing each line with a customer to that account's current salesperson.

    Pass the pre-aggregated ``account_subtotals`` to avoid an extra scan of the lines to find the salespeople.
    """
    sales = (
        apply_code_policy(lines, "sales")
        .filter("customer IS NOT NULL")
        .drop("salesperson")
    )
    salespeople = get_current_salespeople(
        lines if account_subtotals is None else account_subtotals
    )
    attributed_sales = join_lookup(
        sales, salespeople, "customer", counted_in="account_lines"
    )
    return attributed_sales.selectExpr("row_no", *LINE_FIELDS, "'' AS status")


def get_scorecard_periods(
    as_of: date,
) -> tuple[dict[str, DateRange], dict[str, DateRange]]:
    """Return the yearly and monthly periods that ``build_customer_scorecard`` compares, keyed by output column."""
    year = DateRange.year_to_date(as_of)
    month = DateRange.month_to_date(as_of)
    years = {
        "year_to_date": year,
        "last_year_to_date": year.year_earlier(),
        "last_year_total": DateRange.calendar_year(as_of.year - 1),
    }
    return years, {"current_month": month, "month_previous_year": month.year_earlier()}


def build_customer_scorecard(
    lines: DataFrame, as_of: date, **counted: Column
) -> DataFrame:
    """Compare each customer's year-to-date and month-to-date revenue with the same periods last year.

    All periods are computed as conditional sums in a single pass, which also supports streaming input.
    Each condition in ``counted`` appends a column with the number of matching lines.
    """
    years, months = get_scorecard_periods(as_of)
    revenues = {
        name: F.when(period.contains(), F.col("extended_price"))
        for name, period in (years | months).items()
    }
    counts = {name: condition.cast("int") for name, condition in counted.items()}
    amounts = {
        **{
            name: as_money_total(F.zeroifnull(name))
            for name in ("extended_price", *years)
        },
        **{name: as_money_total(F.bround(F.zeroifnull(name), 2)) for name in months},
    }
    totals = _aggregate_by_customer(
        lines, extended_price=F.col("extended_price"), **revenues, **counts
    )
    return totals.withColumns(amounts).select(
        *("customer", "extended_price", "invoice_date", "salesperson", *years, *months),
        *alias_columns(
            difference_ytd=as_money_total("year_to_date - last_year_to_date"),
            difference_month=as_money_total("current_month - month_previous_year"),
        ),
        *counted,
    )


def price_volume_bridge(lines: DataFrame, as_of: date) -> DataFrame:
    """Decompose each customer's year-over-year change in year-to-date revenue into five additive effects.

    For a product sold in both years, the volume effect is the change in units at last year's average price, and the
    remainder is the price effect. Products sold in only one year count as gained or lost. Returns, fees and credits
    make up ``other_effect``.
    """
    this_year = DateRange.year_to_date(as_of)
    periods = {"old": this_year.year_earlier().contains(), "new": this_year.contains()}
    product = F.expr("IF(qty_sold > 0 AND extended_price IS NOT NULL, part_code, NULL)")
    kind = """CASE WHEN product IS NULL THEN 'other' WHEN old_units = 0 THEN 'gained' WHEN new_units = 0 THEN 'lost'
                   ELSE 'price' END"""
    volume_effect = (
        "IF(kind = 'price', (new_units - old_units) * old_revenue / old_units, 0)"
    )
    effects = {
        f"{name}_effect": sum_money("change - volume", f"kind = '{name}'")
        for name in ("price", "gained", "lost", "other")
    }
    return (
        filter_by_period(lines, DateRange(this_year.year_earlier().start, as_of))
        .filter(F.isnotnull("customer") & (periods["old"] | periods["new"]))
        .groupBy("customer", product.alias("product"))
        .agg(
            *alias_columns(
                **{
                    f"{name}_units": sum_or_zero("qty_sold", period)
                    for name, period in periods.items()
                }
            ),
            *alias_columns(
                **{
                    f"{name}_revenue": sum_money("extended_price", period)
                    for name, period in periods.items()
                }
            ),
        )
        .withColumns(
            {"kind": F.expr(kind), "change": F.expr("new_revenue - old_revenue")}
        )
        .withColumn("volume", as_money_total(volume_effect))
        .groupBy("customer")
        .agg(
            *alias_columns(
                difference_ytd=sum_money("change"),
                volume_effect=sum_money("volume"),
                **effects,
            )
        )
    )


def salesperson_scorecard(customer_scorecard: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_customer_scorecard`` by salesperson, with counts of accounts won and lost."""
    amount_columns = (
        "year_to_date",
        "last_year_to_date",
        "difference_ytd",
        "difference_month",
    )
    totals = customer_scorecard.groupBy("salesperson").agg(
        *alias_columns(
            accounts="count(*)",
            won_accounts="count_if(year_to_date > 0 AND last_year_to_date <= 0)",
            lost_accounts="count_if(year_to_date <= 0 AND last_year_to_date > 0)",
            **{name: sum_money(name) for name in amount_columns},
        )
    )
    return with_rank_counts(totals, "year_to_date", "salesperson").select(
        *totals.columns,
        *alias_columns(
            growth=F.when(
                F.expr("last_year_to_date > 0"),
                safe_divide("difference_ytd", "last_year_to_date"),
            ),
            sales_rank="int(rows_ranked - rows_below - rows_tied + 1)",
        ),
    )


def build_salesperson_history(lines: DataFrame) -> DataFrame:
    """Build each customer's assignment history, with one row per run of consecutive lines with the same salesperson."""
    assigned_lines = lines.filter(
        all_not_null("customer", "salesperson", "invoice_date")
    ).select(
        "row_no",
        "customer",
        "salesperson",
        *alias_columns(
            first_date="invoice_date",
            last_date="invoice_date",
            line_count="1",
            revenue="extended_price",
        ),
    )
    measures = {
        "first_date": F.min,
        "last_date": F.max,
        "line_count": F.sum,
        "revenue": sum_money,
    }
    assignments = collapse_runs(
        assigned_lines, "salesperson", ["first_date", "row_no"], ["customer"], measures
    )
    return assignments.selectExpr(
        "customer",
        "int(run_no) AS spell_no",
        "salesperson",
        *measures,
        "is_last_run AS is_current",
    )


def lost_placements(lines: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Find listed products that a customer bought in last year's year-to-date period but has not bought this year."""
    this_year = DateRange.year_to_date(as_of)
    last_year = this_year.year_earlier()
    purchases = filter_by_period(lines, DateRange(last_year.start, as_of)).filter(
        "customer IS NOT NULL AND qty_sold > 0"
    )
    stock = products.selectExpr("part_code", "total_onhand > 0 AS in_stock")
    placements = materialize(
        join_lookup(purchases, stock, "part_code", "inner")
        .groupBy("customer", "part_code", "in_stock")
        .agg(
            *alias_columns(
                last_year_units=sum_or_zero("qty_sold", last_year.contains()),
                last_year_revenue=sum_money("extended_price", last_year.contains()),
                last_order_date="max(invoice_date)",
            )
        )
    )
    ordered_this_year = this_year.contains("last_order_date")
    activity = placements.groupBy("customer").agg(
        F.bool_or(ordered_this_year).alias("customer_active")
    )
    lost_placements = placements.filter("last_year_units > 0").filter(
        ~ordered_this_year
    )
    return join_lookup(
        lost_placements, activity, "customer", spread_by="part_code"
    ).select(
        "customer",
        "part_code",
        "last_year_units",
        "last_year_revenue",
        "last_order_date",
        "customer_active",
        "in_stock",
    )


def compute_category_margins(lines: DataFrame, product_records: DataFrame) -> DataFrame:
    """Compute monthly units, revenue and gross margin by sub-category, with subtotals by category and month.

    Lines are pre-aggregated by product and month before the category join to avoid skew on popular products.
    """
    monthly = (
        apply_code_policy(lines, "purchasing")
        .filter(all_not_null("invoice_date", "extended_price", "extended_cost"))
        .groupBy("part_code", month_start().alias("month_start"))
        .agg(
            *alias_columns(
                units="sum(qty_sold)",
                revenue="sum(extended_price)",
                cost="sum(extended_cost)",
            )
        )
    )
    levels = ["month_start", "category_name", "sub_category_name"]
    categories = product_records.select("part_code", *levels[1:])
    return (
        monthly.join(categories, "part_code", "left")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            *alias_columns(
                grain="""CASE WHEN grouping(category_name) = 1 THEN 'month'
                              WHEN grouping(sub_category_name) = 1 THEN 'category'
                              ELSE 'sub_category' END""",
                units=sum_or_zero("units"),
                revenue=sum_money("revenue"),
                gross_profit=sum_money("revenue - cost"),
            )
        )
        .select("month_start", "grain", *levels[1:], "units", "revenue", "gross_profit")
        .withColumn("margin", safe_divide("gross_profit", "revenue"))
    )


def get_top_accounts(lines: DataFrame, period: DateRange, n: int = 5) -> DataFrame:
    """Return each product's top ``n`` customers by revenue in the period, with their share of its revenue.

    Only customers with positive net revenue for the product are ranked or counted in its total.
    """
    buyers = (
        filter_by_period(lines, period)
        .filter(all_not_null("customer", "part_code"))
        .groupBy("part_code", "customer")
        .agg(
            *alias_columns(
                units=sum_or_zero("qty_sold"), revenue=sum_money("extended_price")
            )
        )
        .filter("revenue > 0")
    )
    top_buyers = get_top_per_group(
        buyers,
        "part_code",
        "revenue",
        "customer",
        n,
        rank="account_rank",
        group_total="product_revenue",
    )
    return top_buyers.select(
        "part_code",
        "account_rank",
        "customer",
        "units",
        "revenue",
        safe_divide("revenue", "product_revenue").alias("revenue_share"),
    )


def _aggregate_by_customer(lines: DataFrame, **measures: Column) -> DataFrame:
    """Sum the ``measures`` by customer, and include the latest ``invoice_date`` and current ``salesperson``."""
    agg_exprs = {name: f"sum({name})" for name in measures} | {
        "invoice_date": "max(invoice_date)"
    }
    df = lines.filter("customer IS NOT NULL").select(
        "customer",
        "salesperson",
        "invoice_date",
        *alias_columns(place=line_sort_key_sql(lines), **measures),
    )
    if not (lines.isStreaming or is_preaggregated(lines)):
        df = df.groupBy("customer", "salesperson").agg(
            *alias_columns(**agg_exprs, place="max(place)")
        )
    return df.groupBy("customer").agg(
        *alias_columns(salesperson=last_non_null("salesperson", "place"), **agg_exprs)
    )
