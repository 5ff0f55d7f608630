"""Check how many times the main jobs scan the invoice history when no lookup table is small enough to broadcast."""

import json
from contextlib import contextmanager

import pytest

from caskline.cli import REPORTS


@contextmanager
def capture_spark_events(spark, folder):
    """Capture the Spark events emitted inside the block. The yielded list is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def iter_descendants(node, stop_at=()):
    yield node
    for child in node["children"]:
        if not child["nodeName"].endswith(stop_at):
            yield from iter_descendants(child, stop_at)


def is_history_scan(node):
    return "invoice_lines" in node["metadata"].get("Location", "")


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("purchase_report", 1),
        ("customer_sales_report", 1),
        ("item_priority_scores", 1),
        ("monthly_allowance_accrual", 1),
        ("sales_invoice_fact", 2),
        ("enrich_invoice_lines", 2),
    ],
)
def test_history_has_expected_scan_count_and_avoids_sort_aggregate(
    spark, tiny, as_if_large, tmp_path, name, scans
):
    with capture_spark_events(spark, tmp_path) as events:
        REPORTS[name](spark, tiny).collect()
    nodes = [
        node
        for event in events
        if "sparkPlanInfo" in event
        for node in iter_descendants(event["sparkPlanInfo"])
    ]
    metrics = [
        metric for node in filter(is_history_scan, nodes) for metric in node["metrics"]
    ]
    row_count_ids = {
        metric["accumulatorId"]
        for metric in metrics
        if metric["name"] == "number of output rows"
    }
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    assert (
        sum(
            accumulator["ID"] in row_count_ids
            for stage in stages
            for accumulator in stage["Accumulables"]
        )
        == scans
    )

    sort_aggregates = [node for node in nodes if node["nodeName"] == "SortAggregate"]
    assert not any(
        is_history_scan(source)
        for node in sort_aggregates
        for source in iter_descendants(node, ("HashAggregate",))
    )
