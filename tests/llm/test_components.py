"""Tests for the connected components and tiling utilities shared by the deduplication operators."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from caskline.llm import components
from caskline.llm.components import connected_components, cluster_buckets
from caskline.llm.tiles import compare_tiles, assign_tiles
from tests.llm.support import compute_reference_components, table
from tests.support import override_spark_conf


def get_min_node_labels(components_df):
    rows = sorted(components_df.collect(), reverse=True)
    min_nodes = {row.component: row.node for row in rows}
    return {row.node: min_nodes[row.component] for row in rows}


def test_connected_components_on_chain_star_and_random_graph(spark, monkeypatch):
    monkeypatch.setattr(components, "_LAST_EDGES", 20)
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(60)] + [
        (400, leaf) for leaf in range(100, 400)
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(700, 900)) for _ in range(150)]
    components_df = connected_components(
        table(
            spark, [*edges, *edges[:5], (999, 999), (None, 1)], "one long, other long"
        )
    )
    assert get_min_node_labels(components_df) == compute_reference_components(
        set(itertools.chain(*edges)), edges
    )


def test_cluster_buckets_keeps_all_edges_when_leader_has_no_match(spark):
    def find_edges(postings):
        probes = postings.filter("probing").selectExpr(
            "bucket", "node AS one", "`group` AS own"
        )
        pairs = probes.join(postings, "bucket").filter(
            "(NOT probing OR `group` < own) AND abs(one - node) = 1"
        )
        return pairs.selectExpr("one", "node AS other")

    rows = [(0, node, int(node == 50)) for node in (1, 2, 3, 7, 8, 20, 50)] + [
        (1, 3, 0),
        (1, 4, 0),
        (2, 9, 0),
    ]
    components_df = cluster_buckets(
        table(spark, rows, "bucket long, node long, weight long"), find_edges
    )
    assert get_min_node_labels(components_df) == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7}


def test_small_tiles_compare_each_probe_member_pair_exactly_once(spark, as_if_large):
    df = spark.range(90).selectExpr(
        "id AS node", "IF(id < 80, 0, id % 5 + 1) AS bucket", "1 AS load"
    )
    tiled_df = assign_tiles(
        df, ["bucket"], F.expr("node % 3 > 0"), F.expr("node % 3 < 2"), capacity=10
    )

    def cross_join(members, probes):
        size = max(len(members["node"]), len(probes["node"]))
        return [
            (probe, member, size)
            for probe in probes["node"]
            for member in members["node"]
        ]

    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        pairs = compare_tiles(
            tiled_df, ["bucket"], cross_join, "one long, other long, size long"
        ).collect()
    assert max(pair.size for pair in pairs) <= 20
    assert Counter(pair[:2] for pair in pairs) == Counter(
        (probe.node, member.node)
        for probe, member in itertools.product(df.collect(), repeat=2)
        if probe.bucket == member.bucket and probe.node % 3 < 2 and member.node % 3 > 0
    )
