"""Connected components of near-duplicates, using only built-in Spark functions and without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.llm.storage import stored

# Takes postings annotated by ``cluster_buckets`` and returns enough verified edges (``one``, ``other``) to connect
# every ``probing`` row to each matching row in its bucket that is either not probing or has a lower ``group``.
EdgeBuilder = Callable[[DataFrame], DataFrame]

# At or below this many remaining edges, finishing in a single task is faster than further shuffles.
_LAST_EDGES = 1500


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge (``one``, ``other``) to another node to its ``component``, a representative node.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbors. The graph shrinks by a constant factor per iteration, regardless of diameter.
    Neighbors are aggregated map-side, so the edges of a high-degree node are never shuffled to a single task.
    """
    edges = stored(_normalize_edges(input_edges), "edges")
    parent_mappings = []
    while edges.count() > _LAST_EDGES:
        # Two iterations with the same seed collapse a star graph of any size, which is the typical cluster shape.
        parent_mappings.append(
            stored(_select_parents(edges, seed=len(parent_mappings) // 2), "parents")
        )
        for endpoint in ("one", "other"):
            edges = (
                edges.join(parent_mappings[-1].toDF(endpoint, "parent"), endpoint)
                .withColumn(endpoint, F.col("parent"))
                .drop("parent")
            )
        edges = stored(_normalize_edges(edges), "edges")

    components = _merge_labels_sequentially(edges)
    for parents in reversed(parent_mappings):
        joined = parents.join(components.toDF("parent", "component"), "parent", "left")
        components = joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return stored(components, "components")


def cluster_buckets(postings: DataFrame, build_edges: EdgeBuilder) -> DataFrame:
    """Return the same components as an all-pairs comparison within each bucket, using far fewer comparisons.

    ``postings`` is a materialized table of ``bucket``, ``node``, ``weight`` and any columns ``build_edges`` needs.
    The first pass compares each bucket's highest-weight node with the others, which connects a cluster of
    near-duplicates in linear time. After that, only pairs from different components can change the result, so the
    second pass probes only from nodes outside each bucket's largest component. No connectivity is lost.
    """
    leaders = postings.groupBy("bucket").agg(
        F.min_by("node", F.struct(-F.col("weight"), "node")).alias("leader")
    )
    with_leader = postings.join(stored(leaders, "leaders"), "bucket")
    components = connected_components(
        build_edges(
            with_leader.withColumns(
                {"group": F.col("node"), "probing": F.expr("node = leader")}
            )
        )
    )

    followers = with_leader.filter("node != leader").join(components, "node", "left")
    followers = stored(
        followers.select(
            *postings.columns, F.coalesce("component", "node").alias("group")
        ),
        "followers",
    )
    multi_component_buckets = (
        followers.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("group", F.struct("count", "group")).alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    candidates = followers.join(
        stored(multi_component_buckets, "divided-buckets"), "bucket"
    )
    new_edges = stored(
        build_edges(candidates.withColumn("probing", F.expr("`group` != largest"))),
        "links",
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(
            components.toDF("one", "other").unionByName(new_edges)
        )
    )


def with_component_min(
    rows: DataFrame, components: DataFrame, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the minimum ``value`` in each ``node``'s component. Isolated nodes are singletons."""
    with_component = rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    with_component = stored(with_component, "grouped")
    min_values = stored(
        with_component.groupBy("component").agg(F.min(value).alias(name)),
        "least-values",
    )
    return with_component.join(min_values, "component").drop("component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return edges.filter("one != other").select(*endpoints).distinct()


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    src_hash = F.xxhash64(F.lit(seed), "one")
    dst_hash = F.xxhash64(F.lit(seed), "other")
    return (
        edges.select(
            F.explode(F.array("one", "other")).alias("node"),
            F.when(src_hash <= dst_hash, F.col("one"))
            .otherwise(F.col("other"))
            .alias("parent"),
            F.least(src_hash, dst_hash).alias("order"),
        )
        .groupBy("node")
        .agg(F.min_by("parent", "order").alias("parent"))
    )


def _merge_labels_sequentially(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task: give each node a unique label, then merge the endpoint labels of each edge."""
    labels_sql = """aggregate(
        transform(edges, edge -> transform(edge, node -> int(array_position(nodes, node)) - 1)),
        transform(nodes, (node, place) -> place),
        (labels, edge) -> transform(labels, label -> IF(label = labels[edge[1]], labels[edge[0]], label)))"""
    return (
        edges.agg(F.sort_array(F.collect_list(F.array("one", "other"))).alias("edges"))
        .withColumn("nodes", F.array_distinct(F.flatten("edges")))
        .selectExpr(
            f"inline(zip_with(nodes, {labels_sql}, (node, label) -> (node, nodes[label]))) AS (node, component)"
        )
    )
