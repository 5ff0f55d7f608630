"""Market basket analysis of co-purchased products. A basket is the set of products on one invoice.

Regular baskets are exploded into product pairs. A very large one, such as a depot's opening order, would produce too
many pairs. Products that appear in exactly the same large baskets are grouped into a *cohort*, and cohorts are paired
instead, so a basket containing the whole catalog adds a single pair. Every basket is still counted in full.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.aggregates import sum_or_zero
from caskline.functions.columns import alias_columns
from caskline.operators.joins import join_lookup
from caskline.session import materialize, get_shuffle_partitions

LARGE_BASKET_THRESHOLD = 200
# Tasks that count and rank pairs hold several copies of each in memory. Tasks that collect baskets only pass them on.
_PAIRS_PER_COUNTING_TASK = 2**18
_PAIRS_PER_AGGREGATION_TASK = 2**20
# Capped because hot products are inlined in the query plan, and one task may hold all pairs among them.
_MAX_HOT_PRODUCTS = 1000


def get_basket_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct invoice and product pairs sold, restricted to ``products``."""
    sold_items = (
        lines.filter("invoice_number != '' AND qty_sold > 0")
        .select("invoice_number", "part_code")
        .distinct()
    )
    product_codes = products.select("part_code")
    return join_lookup(
        sold_items,
        product_codes,
        "part_code",
        "left_semi",
        spread_by="invoice_number",
        costly=True,
    )


def top_co_purchased_products(
    items: DataFrame, count: int = 5, ordinary_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the ``count`` products that share the most baskets with each product, breaking ties by lowest code.

    ``confidence`` is the fraction of the product's baskets that contain the companion, and ``lift`` is confidence
    divided by the companion's support. ``ordinary_basket`` is the size above which a basket is treated as large;
    it affects the execution strategy but not the result.
    """
    items = materialize(items)
    basket_sizes = materialize(items.groupBy("invoice_number").count())
    large_baskets = basket_sizes.filter(F.col("count") > ordinary_basket).select(
        "invoice_number"
    )
    regular_basket_items, large_basket_items = (
        join_lookup(items, large_baskets, "invoice_number", how, spread_by="part_code")
        for how in ("left_anti", "left_semi")
    )
    basket_counts = materialize(
        items.groupBy("part_code").agg(F.count("*").alias("own_baskets"))
    )

    regular_pair_count = sum_or_zero(
        "count * (count - 1)", F.col("count") <= ordinary_basket
    )
    total_baskets, total_pairs = basket_sizes.agg(
        F.count("*"), regular_pair_count
    ).first()
    num_cores = items.sparkSession.sparkContext.defaultParallelism
    basket_partitions = max(
        num_cores, math.ceil(total_pairs / _PAIRS_PER_AGGREGATION_TASK)
    )
    pair_partitions = max(
        get_shuffle_partitions(items), math.ceil(total_pairs / _PAIRS_PER_COUNTING_TASK)
    )
    # With N partitions, at most N products can each account for a full partition's share of the items.
    hot_rows = (
        basket_counts.dropna()
        .orderBy(F.desc("own_baskets"), "part_code")
        .head(min(pair_partitions, _MAX_HOT_PRODUCTS))
    )
    hot_products = [row.part_code for row in hot_rows]

    pairs = _count_pairs(
        regular_basket_items.repartition(basket_partitions, "invoice_number"),
        hot_products,
        pair_partitions,
    )
    if not large_baskets.isEmpty():
        pairs = _add_large_basket_counts(
            materialize(pairs),
            materialize(large_basket_items),
            count,
            hot_products,
            pair_partitions,
        )

    top_pairs = materialize(_top_n_per_key(pairs, "part_code", count))
    companion_counts = basket_counts.toDF("companion_code", "companion_baskets")
    confidence = F.col("shared_invoices") / F.col("own_baskets")
    return (
        join_lookup(
            top_pairs, companion_counts, "companion_code", spread_by="part_code"
        )
        .join(basket_counts, "part_code")
        .select(
            *("part_code", "companion_rank", "companion_code", "shared_invoices"),
            *alias_columns(
                confidence=confidence,
                lift=confidence / (F.col("companion_baskets") / max(total_baskets, 1)),
            ),
        )
    )


def _count_pairs(
    items: DataFrame, hot_products: list[int], num_partitions: int
) -> DataFrame:
    """Count the ``shared_invoices`` of each product pair, in both directions.

    Baskets are partitioned by product before being exploded into pairs, so ``_top_n_per_key`` can drop most pairs
    without shuffling them. A hot product would skew its partition, so its counts are mirrored from those of its
    companions. The remaining pairs of two hot products are few and are partially aggregated before their shuffle.
    """

    def explode_and_count(df: DataFrame) -> DataFrame:
        pairs = df.withColumn(
            "companion_code", F.explode(F.array_remove("basket", F.col("part_code")))
        )
        return pairs.groupBy("part_code", "companion_code").agg(
            F.count("*").alias("shared_invoices")
        )

    is_hot = F.col("part_code").isin(hot_products)
    has_hot_companion = F.col("companion_code").isin(hot_products)
    product_baskets = (
        items.groupBy("invoice_number")
        .agg(F.collect_list("part_code").alias("basket"))
        .select(F.explode("basket").alias("part_code"), "basket")
    )
    return (
        explode_and_count(
            product_baskets.filter(~is_hot).repartition(num_partitions, "part_code")
        )
        .withColumn(
            "mirrored",
            F.explode(
                F.when(has_hot_companion, F.lit([False, True])).otherwise(
                    F.lit([False])
                )
            ),
        )
        .selectExpr(
            "IF(mirrored, companion_code, part_code) AS part_code",
            "IF(mirrored, part_code, companion_code) AS companion_code",
            "shared_invoices",
        )
        .unionByName(
            explode_and_count(product_baskets.filter(is_hot)).filter(has_hot_companion)
        )
    )


def _add_large_basket_counts(
    pairs: DataFrame,
    items: DataFrame,
    count: int,
    hot_products: list[int],
    num_partitions: int,
) -> DataFrame:
    """Add large-basket counts to ``pairs``, plus any pairs that could reach the top N on large baskets alone.

    Members of a cohort that share no regular basket with a product are tied, and rank by code. So only the lowest
    codes of each cohort are candidates: ``count`` of them, plus one in case the product itself is among them.
    """
    basket_set_hash = "struct(bit_xor(xxhash64(invoice_number)), bit_xor(xxhash64(1, invoice_number)))"
    cohorts = materialize(
        items.groupBy("part_code").agg(*alias_columns(cohort=basket_set_hash))
    )
    companion_cohorts = cohorts.toDF("companion_code", "other")
    invoice_cohorts = join_lookup(
        items, cohorts, "part_code", spread_by="invoice_number"
    ).select("invoice_number", "cohort")
    invoice_cohorts = materialize(invoice_cohorts.distinct())
    cohort_pairs = materialize(
        join_lookup(
            invoice_cohorts,
            invoice_cohorts.toDF("invoice_number", "other"),
            "invoice_number",
            spread_by="cohort",
        )
        .groupBy("cohort", "other")
        .agg(F.count("*").alias("in_large"))
    )

    lowest_codes = _top_n_per_key(
        companion_cohorts.withColumn("shared_invoices", F.lit(0)), "other", count + 1
    ).select(*companion_cohorts.columns)
    candidates = join_lookup(
        cohort_pairs.toDF("cohort", "other", "shared_invoices"),
        lowest_codes,
        "other",
        spread_by="cohort",
    )
    top_candidates = materialize(_top_n_per_key(candidates, "cohort", count + 1))
    large_basket_pairs = join_lookup(
        cohorts, top_candidates, "cohort", spread_by="part_code"
    )

    enriched_pairs = join_lookup(
        pairs, cohorts, "part_code", spread_by="companion_code"
    )
    enriched_pairs = join_lookup(
        enriched_pairs,
        companion_cohorts,
        "companion_code",
        spread_by="part_code",
        costly=True,
    )
    enriched_pairs = join_lookup(
        enriched_pairs,
        cohort_pairs,
        ["cohort", "other"],
        spread_by="part_code",
        costly=True,
    )
    return (
        enriched_pairs.selectExpr(
            "part_code",
            "companion_code",
            "shared_invoices + zeroifnull(in_large) AS shared_invoices",
        )
        .union(
            large_basket_pairs.filter("part_code != companion_code").select(
                *pairs.columns
            )
        )
        # Co-locate each product's pairs again, salting hot products by companion to avoid skew.
        .withColumn(
            "lane",
            F.when(F.col("part_code").isin(hot_products), F.col("companion_code")),
        )
        .repartition(num_partitions, "part_code", "lane")
        .groupBy("part_code", "lane", "companion_code")
        .agg(F.max("shared_invoices").alias("shared_invoices"))
        .drop("lane")
    )


def _top_n_per_key(pairs: DataFrame, key: str, count: int) -> DataFrame:
    """Return the top ``count`` pairs per ``key`` by ``shared_invoices``.

    Spark also applies the limit per partition before the shuffle, so no task receives all pairs of a hot key.
    """
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("shared_invoices"), "companion_code")
    )
    return pairs.withColumn("companion_rank", rank).filter(
        F.col("companion_rank") <= count
    )
