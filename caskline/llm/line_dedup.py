"""Exact and fuzzy line-level deduplication across a corpus, using only built-in Spark functions.

Lines are normalised, and identical ones are collapsed into one graph node. Edges depend only on edit similarity,
and each connected component keeps only its first occurrence.

Nodes whose SimHash fingerprints share a block are compared first, tile by tile, which connects large clusters of
near-duplicates without enumerating all their pairs. Scattered edits can change every block, so an exact similarity
join then merges any groups that still have an edge between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import evaluate_once, alias_columns
from caskline.llm.components import (
    connected_components,
    cluster_buckets,
    with_component_min,
)
from caskline.llm.edit_distance import max_edit_distance, within_edit_distance
from caskline.llm.edit_join import find_cross_group_edges
from caskline.llm.rows import with_passthrough_columns, restore_columns
from caskline.llm.simhash import bucket_keys, compute_fingerprints
from caskline.llm.storage import stored, checkpoint_texts
from caskline.llm.tiles import assign_tiles
from caskline.session import get_shuffle_partitions, override_spark_conf

# Listing a-z first avoids the Unicode category lookup for most characters.
_NON_WORD_PATTERN = r"[^a-z\p{L}\p{M}\p{N}]"
# Approximate number of characters on each side of a tile, and the fixed overhead added per line.
_TILE_CHARACTERS, _LINE_CHARACTERS = 2**16, 2**8
# Offsets and counts within a line cannot overflow, and ANSI overflow checks cost more than the arithmetic itself.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}


def dedupe_lines(documents: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """Remove duplicate and near-duplicate lines from ``text``, and add ``n_lines`` and ``removed_lines``.

    Text is split on line feeds. Lines are compared as lowercased runs of letters and digits; a line without any is
    treated as formatting and always kept. Two lines match if their edit distance is at most ``1 - min_similarity``
    times the length of the longer one. Each connected component of matches keeps its first occurrence, ordered by
    ``doc_id`` (nulls first) and then line number, so duplicates within a document are also removed.
    ``removed_lines`` holds zero-based line numbers.

    Null or empty text is unchanged and has no lines; text with all its lines removed becomes empty. Rows with the
    same id and text are treated as one document and get the same result. Rows that share only an id are ordered by
    text hash. Empty input returns no rows. Other columns are preserved unless an output column overwrites them.
    """
    if min_similarity <= 0:
        raise ValueError("min_similarity must be above 0")
    lines = checkpoint_texts(_distinct_lines(documents), "lines")
    with override_spark_conf(documents.sparkSession, _ANSI_DISABLED_CONF):
        components = _cluster_similar_lines(lines, min_similarity)

    kept_lines = (
        with_component_min(lines.select("node", "place"), components, "place", "keeper")
        .filter("place = keeper")
        .groupBy("place.document")
        .agg(F.collect_list("place.line_no").alias("kept"))
    )
    rows = with_passthrough_columns(documents, document=_document_key(), text="text")
    rows = rows.join(
        stored(kept_lines, "kept-lines").hint("shuffle_hash"), "document", "left"
    )
    removal_candidates = F.expr(
        "array_except(sequence(0, size(lines) - 1), coalesce(kept, array()))"
    )
    removed_line_nos = F.filter(
        removal_candidates,
        lambda line_no: normalize_line(F.get("lines", line_no)) != "",
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return restore_columns(
        rows.withColumn("lines", evaluate_once(_lines())).withColumn(
            "removed", evaluate_once(removed_line_nos)
        ),
        documents,
        text=rf"IF(size(removed) > 0, array_join({remaining_lines_sql}, '\n'), text)",
        n_lines="IF(text != '', size(lines), 0)",
        removed_lines="coalesce(removed, array())",
    )


def normalize_line(line: Column) -> Column:
    """Lowercase a line and reduce it to its runs of letters, marks and digits, separated by single spaces."""
    # Most separators are already a single space, so the pattern skips those.
    return F.trim(
        F.regexp_replace(
            F.lower(line), f"{_NON_WORD_PATTERN}(?:{_NON_WORD_PATTERN}+|(?<! ))", " "
        )
    )


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct ``content`` with its ``node`` id, ``length``, first position (``place``) and count (``weight``)."""
    return (
        documents.select(
            _document_key().alias("document"),
            F.posexplode(_lines()).alias("line_no", "line"),
        )
        .select(
            *alias_columns(
                place="struct(document, line_no)",
                content=evaluate_once(normalize_line(F.col("line"))),
            )
        )
        .filter("content != ''")
        .groupBy("content")
        .agg(*alias_columns(place="min(place)", weight="count(*)"))
        .select(
            "*",
            *alias_columns(
                length="length(content)", node="monotonically_increasing_id()"
            ),
        )
    )


def _cluster_similar_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``node`` and connected ``component`` of each line that has a near-duplicate."""
    postings = _build_shared_postings(lines)
    contents = stored(_get_posted_contents(lines, postings), "line-contents")
    groups = cluster_buckets(
        postings, partial(_find_edges, contents=contents, min_similarity=min_similarity)
    )
    cross_group_edges = find_cross_group_edges(
        _with_group_ids(lines, groups), min_similarity, only_to_connect=True
    )
    return connected_components(
        groups.toDF("one", "other").unionByName(cross_group_edges)
    )


def _build_shared_postings(lines: DataFrame) -> DataFrame:
    """Index each line by the SimHash blocks it shares with other lines. Only ``node`` is shuffled once per block."""
    words = lines.select("node", evaluate_once(F.split("content", " ")).alias("words"))
    fingerprints = stored(compute_fingerprints(words, ["node"]), "fingerprints")
    postings = fingerprints.select(F.explode(bucket_keys()).alias("bucket"), "node")
    shared_buckets = stored(
        postings.groupBy("bucket").count().filter("count > 1").select("bucket"),
        "shared-blocks",
    )
    postings = lines.join(
        postings.join(shared_buckets.hint("shuffle_hash"), "bucket").hint(
            "shuffle_hash"
        ),
        "node",
    )
    return stored(
        postings.select("bucket", "node", "weight", "length"), "line-postings"
    )


def _get_posted_contents(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the sorted ``buckets`` and the ``content`` of each line that appears in ``postings``."""
    buckets_by_node = postings.groupBy("node").agg(
        F.sort_array(F.collect_list("bucket")).alias("buckets")
    )
    return lines.join(buckets_by_node.hint("shuffle_hash"), "node").select(
        "node", "buckets", "content"
    )


def _find_edges(
    postings: DataFrame, contents: DataFrame, min_similarity: float
) -> DataFrame:
    """Compare each probe with its tile's members group by group, skipping the rest of a group after the first match."""

    def find_probe_edges(probe: Column) -> Column:
        def add_if_match(acc: Column, member: Column) -> Column:
            is_candidate = (~member.probing | (member.group < probe.group)) & ~F.get(
                acc, 0
            ).group.eqNullSafe(member.group)
            is_match = is_candidate & _is_match_in_first_bucket(
                probe, member, min_similarity
            )
            return F.when(is_match, F.array_prepend(acc, member)).otherwise(acc)

        matches = F.aggregate(
            "members",
            F.array().cast(tiles.schema["members"].dataType.simpleString()),
            add_if_match,
        )
        return F.transform(
            matches,
            lambda member: F.struct(
                probe.node.alias("one"), member.node.alias("other")
            ),
        )

    postings_with_load = postings.withColumn("load", F.col("length") + _LINE_CHARACTERS)
    tile_keys = ["bucket", "band", "lane"]
    entry = F.struct("group", "probing", "node", "length", "buckets", "content")
    tiles = (
        assign_tiles(
            postings_with_load,
            ["bucket"],
            F.lit(True),
            F.col("probing"),
            _TILE_CHARACTERS,
        )
        .join(contents, "node")
        # Tiles are CPU-heavy for their size, so fix the partition count to stop AQE from coalescing them.
        .repartition(get_shuffle_partitions(postings), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.sort_array(F.collect_list(F.when(~F.col("is_probe"), entry))).alias(
                "members"
            ),
            F.collect_list(F.when(F.col("is_probe"), entry)).alias("probes"),
        )
    )
    return tiles.select(F.inline(F.flatten(F.transform("probes", find_probe_edges))))


def _is_match_in_first_bucket(
    one: Column, other: Column, min_similarity: float
) -> Column:
    """Check whether two lines match. Lines that share several buckets are compared only in the first one."""
    max_distance = max_edit_distance(
        F.greatest(one.length, other.length), min_similarity
    )
    return (
        (F.abs(one.length - other.length) <= max_distance)
        & (F.array_intersect(one.buckets, other.buckets)[0] == F.col("bucket"))
        & within_edit_distance(one.content, other.content, max_distance)
    )


def _with_group_ids(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each ``node`` (also aliased as ``row``) with its ``content``, ``length`` and ``group``."""
    # The aggregate tells Spark that the join key is unique, so it can eliminate the join when ``group`` is unused.
    group_ids = groups.groupBy(F.col("node").alias("row")).agg(
        F.min("component").alias("group")
    )
    texts = lines.selectExpr("node", "node AS row", "content", "length")
    return texts.join(group_ids.hint("shuffle_hash"), "row", "left").withColumn(
        "group", F.coalesce("group", "row")
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _lines() -> Column:
    return F.split("text", "\n")
