"""Product master transformations: listed products, margins, availability and chain assortments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns
from caskline.functions.numeric import (
    safe_divide,
    round_half_even,
    zero_division_sentinel,
)
from caskline.functions.parsing import is_blank, parse_code, parse_date, parse_money
from caskline.functions.text import is_one_of
from caskline.operators.joins import join_all
from caskline.operators.selection import get_first_per_key

# Categories used for accounting entries rather than merchandise.
NON_MERCHANDISE = ("Keg Deposits", "Depletion Allowance")
# When the case pack is missing, these categories default to 1 and all others to DEFAULT_CASE_PACK.
UNIT_SALE_CATEGORY_PATTERN = "Beer|Cider"
DEFAULT_CASE_PACK = 12
# Shown in reports in place of a missing date.
PLACEHOLDER_DATE = date(2001, 1, 1)

# Maps each listing column to its chain assortment list. List A belongs to the main chain.
ASSORTMENTS = {"assortment_a": "A", "assortment_b": "B"}

PRICES = ("cost", "weighted_cost", "price")
PRODUCT_COLUMNS = (
    "part_code",
    "product_name",
    "case_pack",
    "vendor_code",
    "vendor_name",
    "category_name",
    "sub_category_name",
    "location",
    "total_onhand",
    *PRICES,
    "date_created",
    "date_last_sold",
)


def with_part_code(df: DataFrame) -> DataFrame:
    """Parse the ``part_code`` column of a raw table."""
    return df.withColumn("part_code", parse_code("part_code"))


def get_product_records(stock_items: DataFrame) -> DataFrame:
    """Deduplicate inventory rows, keeping the first per product that has a name and a creation date."""
    parsed_df = stock_items.withColumns(
        {
            "part_code": parse_code("part_code"),
            "date_created": parse_date("date_created"),
        }
    )
    return get_first_per_key(
        parsed_df.filter("product_name IS NOT NULL AND date_created IS NOT NULL"),
        "part_code",
    )


def listed_products(records: DataFrame) -> DataFrame:
    """Filter product records to active merchandise, parse their columns and fill missing values with defaults."""
    active_df = records.filter("discontinued IS NOT TRUE").filter(
        ~is_one_of("category_name", NON_MERCHANDISE)
    )
    return active_df.withColumns(
        {
            "case_pack": resolve_case_pack(),
            "vendor_code": F.zeroifnull("vendor_code"),
            "total_onhand": F.zeroifnull("total_onhand"),
            **{name: F.zeroifnull(parse_money(name)) for name in PRICES},
            "date_last_sold": F.ifnull(
                parse_date("date_last_sold"), F.lit(PLACEHOLDER_DATE)
            ),
        }
    ).select(*PRODUCT_COLUMNS)


def resolve_case_pack() -> Column:
    """Return units per case. Blank or zero values use the category default; text such as ``keg`` becomes 0."""
    case_pack = parse_code("case_pack")
    category_default = F.expr(
        f"IF(category_name RLIKE '{UNIT_SALE_CATEGORY_PATTERN}', 1, {DEFAULT_CASE_PACK})"
    )
    return F.when(is_blank("case_pack") | (case_pack == 0), category_default).otherwise(
        F.zeroifnull(case_pack)
    )


def with_margins(products: DataFrame) -> DataFrame:
    """Add the list margin at current and at weighted cost, and the value of the stock on hand."""

    def compute_margin(cost_col: str) -> Column:
        return F.ifnull(
            1 - round_half_even(safe_divide(cost_col, "price")),
            zero_division_sentinel(f"-{cost_col}"),
        )

    return products.withColumns(
        {
            "margin": compute_margin("cost"),
            "weighted_margin": compute_margin("weighted_cost"),
            "total_onhand_cost": round_half_even(
                "total_onhand * double(weighted_cost)"
            ),
        }
    )


def build_assortment_flags(chain_assortments: DataFrame) -> DataFrame:
    """Pivot chain assortments to one row per product, with a column per list holding the list name or null."""
    assortments_df = with_part_code(
        chain_assortments.filter(is_one_of("list_name", list(ASSORTMENTS.values())))
    )
    flag_exprs = {
        column: f"IF(bool_or(list_name = '{name}'), '{name}', NULL)"
        for column, name in ASSORTMENTS.items()
    }
    return (
        assortments_df.filter("part_code IS NOT NULL")
        .groupBy("part_code")
        .agg(*alias_columns(**flag_exprs))
    )


def merge_status_register(
    vendor_status: DataFrame, specials: DataFrame, products: DataFrame
) -> DataFrame:
    """Merge the month's specials and newly listed products into the buyers' availability register.

    Values entered by the buyers always take precedence, so the merge is idempotent.
    """
    status_df = get_first_per_key(with_part_code(vendor_status), "part_code")
    specials_df = get_first_per_key(with_part_code(specials), "part_code").selectExpr(
        "part_code", "status AS special"
    )
    product_names_df = products.selectExpr("part_code", "product_name AS listed_name")
    merged_df = join_all(
        status_df, [specials_df, product_names_df], "part_code", "full"
    ).select(
        "part_code",
        *alias_columns(
            product_name="coalesce(product_name, listed_name)",
            status="coalesce(status, special)",
            start_date=parse_date("start_date"),
            end_date=parse_date("end_date"),
        ),
        "vs_notes",
    )
    return merged_df.filter("product_name IS NOT NULL")
