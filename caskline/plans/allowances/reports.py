"""Reports on the per-case rebates owed by vendors and the validity of those claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskline.functions.dates import DateRange
from caskline.operators import allowance_rules, allowances
from caskline.plans.inputs import Inputs, Source
from caskline.plans.purchasing.reports import load_listed_products
from caskline.settings import DEFAULTS, Settings
from caskline.sources.outputs import OutputStore, OutputTarget

CLAIMS_FILE = "allowance_claims.csv"

_CLAIM_INPUTS = ("invoice_lines", "allowance_rules", "stock_items")


def allowance_claim_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Overwrite the claims CSV for the claim period, flagging sales above the cap or outside the rule's dates."""
    inputs = Inputs.of(spark, source, *_CLAIM_INPUTS, "vendor_index")
    outputs = OutputStore.of(spark, target)
    return outputs.replace(
        CLAIMS_FILE,
        _build_claim_report(inputs, load_listed_products(inputs, outputs), settings),
    )


def vendor_allowance_statement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Total each vendor's rebates for the claim period, split into valid claims and those at risk of rejection."""
    inputs = Inputs.of(spark, source, *_CLAIM_INPUTS, "vendor_index")
    return allowances.build_vendor_statement(
        _build_claim_report(inputs, inputs.products, settings)
    )


def allowance_qualifying_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all sales in the claim period that meet a rule's quantity threshold, before claim selection."""
    inputs, rules = _load_inputs_and_rules(spark, source)
    return allowances.aggregate_qualifying_sales(
        allowances.filter_qualifying_lines(inputs.lines, rules, settings.claim_period)
    )


def allowance_claims_effective_rule(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price claim lines using the rule in effect for each sale instead of the product's first rule."""
    inputs, rules = _load_inputs_and_rules(spark, source)
    return allowances.price_claims_by_effective_rule(
        allowance_qualifying_sales(spark, inputs, settings), rules
    ).select(
        *allowances.CLAIM_KEY,
        "part_code",
        "invoice_date",
        "qty_sold",
        "cases_sold",
        "rule_row_no",
        "vendor_code",
        "da_amount",
        "da_total",
        "da_hit",
        "active",
    )


def allowance_underclaims(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find rebates left unclaimed because the claim report deduplicates lines by invoice and product name."""
    inputs, rules = _load_inputs_and_rules(spark, source)
    return allowances.find_underclaims(
        allowances.filter_qualifying_lines(inputs.lines, rules, settings.claim_period),
        rules,
    )


def monthly_allowance_accrual(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rebates accrued per vendor and month over the full history."""
    inputs, rules = _load_inputs_and_rules(spark, source)
    return allowances.compute_monthly_accrual(inputs.lines, rules)


def net_margin_after_allowances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each listed product's year-to-date profit, including earned rebates."""
    inputs, rules = _load_inputs_and_rules(spark, source)
    return allowances.compute_net_margins(
        inputs.lines, rules, inputs.products, DateRange.year_to_date(settings.as_of)
    )


def unfunded_discounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute discounts off list price per salesperson and month, and the portion not covered by rebates."""
    inputs, rules = _load_inputs_and_rules(spark, source)
    return allowances.unfunded_discounts(inputs.lines, rules, inputs.products)


def allowance_rule_overlaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find rules for the same product with overlapping validity periods, where the claim depends on file order."""
    return allowance_rules.find_rule_overlaps(Inputs.of(spark, source).rules)


def allowance_rule_overlap_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count overlaps by type, with one row per rule, for when the pairwise report would be too large."""
    return allowance_rules.count_rule_overlaps(Inputs.of(spark, source).rules)


def allowance_rule_book(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rules used for claims: listed products only, with the listing's case pack, in rank order."""
    inputs = Inputs.of(spark, source, "allowance_rules", "stock_items")
    return allowance_rules.build_rule_report(
        allowance_rules.join_listed_products(inputs.rules, inputs.products)
    )


def _load_inputs_and_rules(
    spark: SparkSession, source: Source
) -> tuple[Inputs, DataFrame]:
    inputs = Inputs.of(spark, source, *_CLAIM_INPUTS)
    return inputs, allowance_rules.join_listed_products(inputs.rules, inputs.products)


def _build_claim_report(
    inputs: Inputs, products: DataFrame, settings: Settings
) -> DataFrame:
    rules = allowance_rules.join_listed_products(inputs.rules, products)
    sales = allowances.aggregate_qualifying_sales(
        allowances.filter_qualifying_lines(inputs.lines, rules, settings.claim_period)
    )
    claims = allowances.price_claims_by_first_rule(sales, rules)
    return allowances.build_claim_report(
        claims, inputs.raw("vendor_index"), settings.claim_period
    )
