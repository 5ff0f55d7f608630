"""Test that product pair counts are exact and task size stays bounded regardless of history size or product skew."""

import random
from collections import Counter
from itertools import permutations

import pytest

from caskline.operators import baskets
from caskline.plans.sales.reports import products_bought_together
from caskline.plans.statements import build_statement
from tests.support import assert_matches_sql, assert_same_rows, item, line
from tests.test_history_scans import capture_spark_events, iter_descendants

ITEM_SCHEMA = "invoice_number string, part_code bigint"


def get_max_pairs_per_task(events):
    nodes = [
        node
        for event in events
        if "sparkPlanInfo" in event
        for node in iter_descendants(event["sparkPlanInfo"])
    ]
    aggregate_nodes = [
        node
        for node in nodes
        if node["nodeName"] == "HashAggregate" and "companion" in node["simpleString"]
    ]
    metrics = [metric for node in aggregate_nodes for metric in node["metrics"]]
    accumulator_ids = {
        metric["accumulatorId"]
        for metric in metrics
        if metric["name"] == "number of output rows"
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    return max(
        int(accumulable["Update"])
        for task in tasks
        for accumulable in task["Accumulables"]
        if accumulable["ID"] in accumulator_ids
    )


def rank_companions_brute_force(contents):
    pair_counts = Counter(
        pair for basket in contents for pair in permutations(basket, 2)
    )
    ranks = Counter()
    for (part, companion), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[part] += 1
        if ranks[part] <= 5:
            yield part, ranks[part], companion, count


@pytest.mark.parametrize(
    "large", [[], [range(1, 400)]], ids=["ordinary", "with a large basket"]
)
def test_pairs_per_task_are_bounded_when_products_appear_in_every_basket(
    spark, tmp_path, monkeypatch, large
):
    monkeypatch.setattr(baskets, "_PAIRS_PER_COUNTING_TASK", 500, raising=False)
    rng = random.Random(3)
    contents = [[1, 2, *rng.sample(range(3, 3000), 5)] for _ in range(1000)] + large
    rows = [
        (str(basket_id), part)
        for basket_id, basket in enumerate(contents)
        for part in basket
    ]
    with capture_spark_events(spark, tmp_path) as events:
        top_pairs = (
            baskets.top_co_purchased_products(spark.createDataFrame(rows, ITEM_SCHEMA))
            .drop("confidence", "lift")
            .collect()
        )
    assert_same_rows(top_pairs, list(rank_companions_brute_force(contents)))
    assert get_max_pairs_per_task(events) <= 1000


def test_null_blank_and_duplicate_lines_add_no_pairs(spark, tables, as_if_large):
    rng = random.Random(5)
    contents = [[1, *rng.sample(range(2, 200), rng.randrange(5))] for _ in range(150)]
    lines = [
        line(part=part, invoice_number=str(basket_id))
        for basket_id, basket in enumerate(contents)
        for part in basket
    ]
    edge_case_lines = [
        line(part=part, invoice_number=invoice_number)
        for part in (None, 1, 2, 999)
        for invoice_number in (None, "", " ", "7")
    ]
    edge_case_lines += [
        line(part=3, qty=qty, invoice_number="7") for qty in (None, 0, -1)
    ]
    folder = tables(
        invoice_lines=lines * 2 + edge_case_lines,
        stock_items=[item(part) for part in range(1, 200)] * 2,
    )
    assert_matches_sql(
        products_bought_together(spark, folder),
        folder,
        build_statement("products_bought_together"),
    )


def test_null_part_code_does_not_drop_valid_pairs(spark):
    contents = [[part, part + 1] for part in range(300)]
    rows = [
        (str(basket_id), part)
        for basket_id, basket in enumerate(contents)
        for part in (None, *basket)
    ]
    top_pairs_df = baskets.top_co_purchased_products(
        spark.createDataFrame(rows, ITEM_SCHEMA)
    ).drop("confidence", "lift")
    assert_same_rows(
        top_pairs_df.collect(), list(rank_companions_brute_force(contents))
    )


@pytest.mark.parametrize(
    "rows", [[], [("a", 1), ("b", 2)]], ids=["no baskets", "one product each"]
)
def test_returns_empty_result_when_there_are_no_pairs(spark, rows):
    assert (
        baskets.top_co_purchased_products(
            spark.createDataFrame(rows, ITEM_SCHEMA)
        ).collect()
        == []
    )
