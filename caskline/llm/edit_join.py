"""Exact edit similarity self-join, using only built-in Spark functions.

If the longer text of a pair allows k edits, k + 1 segments are taken from its start, and at least one must occur
unchanged in the other text (Li, Deng, Wang and Feng, 2011). More precisely, index the segments from 0 and define a
segment's surplus as the number of edits before it minus its index, capped at two. The last segment with the highest
surplus contains no edit, and the next m segments contain at most m. For m up to two this also holds at the end of the
texts, provided each is padded with its own prefix. A match is therefore a candidate only if it is close to the
segment's position and the text that follows it (the lookahead) is also similar.

Segments (``piece``) are joined to substrings (``stretch``) of other texts, bucketed by length and position. Only
excerpts are shuffled; segments and substrings are extracted from them within each task. There are no false negatives,
but false positives grow quadratically with bucket size.

Texts that share a frequent passage would all match each other on many segments. They are instead grouped into a
cluster (``crowd``), which is joined as a single text with its segments deduplicated. Cluster members are compared with
each other and with any text that matches the cluster, once per pair and tile by tile, and only the resulting edges
are materialized. When only connectivity is needed, each cluster's most representative members (pivots) are compared
first, and the texts they connect are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns
from caskline.llm.components import connected_components
from caskline.llm.edit_distance import (
    max_edit_distance,
    passes_histogram_filter,
    char_histogram,
    passes_segment_upper_bound,
    passes_qgram_filter,
    within_edit_distance,
)
from caskline.llm.storage import stored, checkpoint_texts
from caskline.llm.tiles import assign_tiles
from caskline.operators.joins import mark_possible_matches
from caskline.session import get_shuffle_partitions

LengthBucket = tuple[int, int, int, int]
# Takes two texts and their maximum allowed edit distance.
EditPredicate = Callable[[Column, Column, Column], Column]

_LENGTH_BUCKET_SCHEMA = "shortest int, longest int, piece_size int, zone_size int"
# A pair is assigned to the length bucket of its shorter text.
_SHORTER_SIDE_FILTER = "length BETWEEN shortest AND longest"
_LONGER_SIDE_FILTER = (
    "allowed > 0 AND length >= shortest AND length - allowed <= longest"
)
_MIN_ZONE_SIZE = 24
# A task holds its tiles' segments in memory (build side). Substrings are streamed, so they have a lower weight.
_TILE_PIECES = 2**19
_TASK_PIECES = 2**17
_STRETCHES_PER_PIECE = 16
# A segment is replicated to about two length buckets, and two zones in each.
_BUCKETS_PER_SEGMENT = 4
# Excerpts overlap, so a large corpus is processed in batches, each releasing its shuffle files before the next.
_TURN_CHARACTERS, _MOST_TURNS = 2**25, 16
# Both sides are already partitioned by tile. Without this, Spark would reshuffle every substring by its hash.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# A passage is frequent if it occurs _COMMON_COUNT times or more in a 1-in-_TEXTS_PER_COUNTED sample of the texts.
# This only affects how an edge is found, not whether it is.
_PASSAGE_CHARACTERS = 48
_TEXTS_PER_COUNTED = 16
_COMMON_COUNT = 4
_CLUSTER_TILE_CHARS = 2**16
_PIVOTS_PER_CLUSTER = 8
# Without this, Spark would evaluate repeated subexpressions eagerly, before the cheap filters meant to skip them.
_SHORT_CIRCUIT_CONF = {"spark.sql.subexpressionElimination.enabled": "false"}


def find_cross_group_edges(
    texts: DataFrame, min_similarity: float, only_to_connect: bool = False
) -> DataFrame:
    """Return the node pairs (``one``, ``other``) of all similar texts that are not already in the same ``group``.

    ``texts`` must have a ``node``, a unique ``row`` number, ``group``, distinct ``content`` and its ``length``, and is
    scanned several times. ``min_similarity`` must be greater than 0. With ``only_to_connect``, an edge may be omitted
    if the returned edges already connect its groups.
    """
    texts = texts.withColumn(
        "allowed", max_edit_distance(F.col("length"), min_similarity)
    )
    max_length, num_segments = texts.agg(
        *map(F.zeroifnull, (F.max("length"), F.sum(F.col("allowed") + 1)))
    ).first()
    buckets = list(_build_length_buckets(max(max_length, 1), min_similarity))
    batches = _batch_length_buckets(texts, buckets)
    num_partitions = max(
        get_shuffle_partitions(texts),
        math.ceil(_BUCKETS_PER_SEGMENT * num_segments / len(batches) / _TASK_PIECES),
    )

    clusters = _cluster_by_passage(texts)
    id_columns = alias_columns(node="row", kin="coalesce(crowd, `group`)")
    clustered = texts.join(clusters.hint("shuffle_hash"), "row", "left")
    clustered = _with_ascii_symbols(
        clustered.select(*id_columns, "crowd", "length", "allowed", "content")
    )
    clustered = checkpoint_texts(clustered.sortWithinPartitions("length"), "symbols")
    candidates = reduce(
        DataFrame.union,
        [_find_candidate_pairs(clustered, batch, num_partitions) for batch in batches],
    )
    candidates = stored(candidates, "matches")

    row_ids = (
        candidates.selectExpr("explode(array(shorter, longer)) AS row")
        .union(clusters.select("row"))
        .distinct()
    )
    candidate_texts = texts.join(row_ids.hint("shuffle_hash"), "row").withColumn(
        "text", F.col("content")
    )
    candidate_texts = stored(_with_ascii_symbols(candidate_texts), "involved-texts")
    cluster_matches = candidates.filter("crowd IS NOT NULL").select(
        *alias_columns(
            row="coalesce(shorter, longer)",
            crowd="crowd",
            probing="longer IS NULL",
            is_member="false",
        )
    )
    members = clusters.select(
        "*", *alias_columns(probing="explode(array(false, true))", is_member="true")
    )
    cluster_texts = candidate_texts.join(
        members.unionByName(cluster_matches.distinct(), allowMissingColumns=True), "row"
    )
    cluster_texts = stored(
        cluster_texts.withColumn("letters", char_histogram(F.col("text"))),
        "crowd-texts",
    )
    pair_edges = _verify_candidate_pairs(
        candidate_texts, candidates.filter("crowd IS NULL").drop("crowd")
    )
    edges = stored(pair_edges, "pair-links", _SHORT_CIRCUIT_CONF)
    if only_to_connect:
        pivot_edges = stored(
            _find_pivot_edges(cluster_texts.filter("is_member"), buckets),
            "leader-links",
            _SHORT_CIRCUIT_CONF,
        )
        edges = edges.union(pivot_edges)
        cluster_texts = stored(_merge_groups(cluster_texts, pivot_edges), "crowd-texts")
    cluster_edges = stored(
        _find_cluster_edges(cluster_texts, buckets, within_edit_distance),
        "crowd-links",
        _SHORT_CIRCUIT_CONF,
    )
    return edges.union(cluster_edges).select("one", "other")


def _build_length_buckets(
    max_length: int, min_similarity: float
) -> Iterator[LengthBucket]:
    """Yield the length buckets up to ``max_length``, as tuples matching ``_LENGTH_BUCKET_SCHEMA``.

    The segment size is chosen so that any text of at least ``shortest`` length fits k + 1 segments for k allowed edits.
    """
    bucket_min = 1
    while bucket_min <= max_length:
        max_edits = bucket_min * (1 - min_similarity)
        bucket_max = bucket_min + bucket_min // 10
        yield bucket_min, bucket_max, max(1, int(bucket_min / (max_edits + 1))), max(
            _MIN_ZONE_SIZE, int(max_edits)
        )
        bucket_min = bucket_max + 1


def _batch_length_buckets(
    texts: DataFrame, buckets: Sequence[LengthBucket]
) -> list[list[LengthBucket]]:
    """Group consecutive buckets into batches of similar character count. A batch reads only its own length range."""
    lengths = (
        texts.groupBy("length")
        .agg(F.sum("length").alias("characters"))
        .select("*", _explode_length_buckets(buckets))
    )
    bucket_sizes = dict(
        lengths.filter(_SHORTER_SIDE_FILTER)
        .groupBy("shortest")
        .sum("characters")
        .collect()
    )
    chars_per_batch = max(
        _TURN_CHARACTERS, sum(bucket_sizes.values()) // _MOST_TURNS + 1
    )
    batches: dict[int, list[LengthBucket]] = {}
    cumulative_chars = 0
    for bucket in buckets:
        if size := bucket_sizes.get(bucket[0]):
            batches.setdefault(cumulative_chars // chars_per_batch, []).append(bucket)
            cumulative_chars += size
    return list(batches.values()) or [list(buckets)]


def _explode_length_buckets(buckets: Sequence[LengthBucket]) -> Column:
    return F.inline(
        F.expr(f"array({', '.join(map(str, buckets))})").cast(
            f"array<struct<{_LENGTH_BUCKET_SCHEMA}>>"
        )
    )


def _with_ascii_symbols(texts: DataFrame) -> DataFrame:
    """Replace ``content`` with ``symbols``, one ASCII byte per character, to allow constant-time indexing.

    Symbol collisions can only make texts more similar, so no candidates are lost.
    """
    plain_sql = r"IF(octet_length(content) = length, content, regexp_replace(content, r'[\x80-\x{24f}]', '?'))"
    folded_sql = "array_join(transform(split(plain, ''), letter -> char(ascii(letter) % 128)), '')"
    symbols = F.expr(f"binary(IF(octet_length(plain) = length, plain, {folded_sql}))")
    return (
        texts.withColumn("plain", F.expr(plain_sql))
        .withColumn("symbols", symbols)
        .drop("content", "plain")
    )


def _cluster_by_passage(texts: DataFrame) -> DataFrame:
    """Return the ``row`` of each text containing a frequent passage, with a passage hash as its cluster ID (``crowd``).

    Each text is first labelled with its most frequent passage. Edits within that passage would split a cluster, so
    each passage then takes the most common label of the texts containing it, and texts are relabelled from those.
    ``votes`` is the sum of the winning label counts over all of a text's passages.
    """
    sampled = _hash_passages(
        texts.filter(F.pmod(F.xxhash64("node"), F.lit(_TEXTS_PER_COUNTED)) == 0)
    )
    frequent = stored(
        sampled.groupBy("passage").count().filter(f"count >= {_COMMON_COUNT}"),
        "common-passages",
    )
    postings = mark_possible_matches(
        _hash_passages(texts), frequent, "passage", "may_be_common"
    ).filter("may_be_common")
    postings = stored(
        postings.select("row", "passage").distinct().join(frequent, "passage"),
        "passage-holders",
    )
    initial_labels = postings.groupBy("row").agg(_most_frequent_hash("passage"))
    votes = postings.join(initial_labels, "row").groupBy("passage", "crowd").count()
    passage_labels = stored(
        votes.groupBy("passage").agg(
            _most_frequent_hash("crowd"), F.max("count").alias("count")
        ),
        "usual-crowds",
    )
    labels_by_row = (
        postings.drop("count").join(passage_labels, "passage").groupBy("row")
    )
    return stored(
        labels_by_row.agg(_most_frequent_hash("crowd"), F.sum("count").alias("votes")),
        "crowds",
    )


def _most_frequent_hash(hash_col: str) -> Column:
    return F.max_by(
        hash_col, F.shiftleft("count", 24) + F.shiftrightunsigned(hash_col, 40)
    ).alias("crowd")


def _hash_passages(texts: DataFrame) -> DataFrame:
    """Hash each fixed-length ``passage`` that starts at a space, or at a lower byte for scripts without spaces."""
    return (
        _with_ascii_symbols(texts.filter(f"length >= {_PASSAGE_CHARACTERS}"))
        .withColumn(
            "start", F.expr(f"explode(sequence(1, length - {_PASSAGE_CHARACTERS} + 1))")
        )
        .filter("substring(symbols, start, 1) <= X'20'")
        .selectExpr(
            "row",
            f"xxhash64(substring(symbols, start, {_PASSAGE_CHARACTERS})) AS passage",
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, buckets: Sequence[LengthBucket], num_partitions: int
) -> DataFrame:
    """Return the candidate row pairs (``longer``, ``shorter``) whose shorter text is in one of the length buckets.

    If either text belongs to a cluster, one such side is null and is represented by its cluster ID in ``crowd``.
    """
    batch_min = buckets[0][0]
    batch_max = buckets[-1][1]
    max_length = (
        texts.filter(f"length - allowed <= {batch_max}")
        .agg(F.zeroifnull(F.max("length")))
        .first()[0]
    )
    bucketed = texts.filter(F.col("length").between(batch_min, max_length)).select(
        "*", _explode_length_buckets(buckets)
    )
    bucketed = bucketed.withColumn(
        "symbols", F.expr("concat(symbols, substring(symbols, 1, 2 * piece_size))")
    )
    bucket_keys = ["shortest", "zone"]
    is_probe = F.col("probing")
    excerpt_sql = (
        "substring(symbols, first + 1, last - first + 3 * piece_size) AS excerpt"
    )
    columns = [
        *bucket_keys,
        "piece_size",
        "node",
        "kin",
        "length",
        "allowed",
        "first",
        "last",
        "load",
        excerpt_sql,
    ]
    build_side = _segment_excerpts(bucketed.filter("crowd IS NULL")).selectExpr(
        *columns
    )
    build_side = build_side.unionByName(
        _cluster_segments(bucketed.filter("crowd IS NOT NULL")),
        allowMissingColumns=True,
    )
    probe_side = _substring_excerpts(bucketed).selectExpr(
        *columns, "crowd", "true AS probing"
    )
    excerpts = build_side.withColumn("probing", F.lit(False)).unionByName(
        probe_side, allowMissingColumns=True
    )

    # Spark packs two 32-bit join keys into one long, for which it has a much faster hash table.
    tiled = assign_tiles(excerpts, bucket_keys, ~is_probe, is_probe, _TILE_PIECES)
    tiled = tiled.withColumn("tile", F.hash(*bucket_keys, "band", "lane"))
    segments = _explode_substring_hashes(
        tiled.filter(~is_probe).repartition(num_partitions, "tile"), F.col("piece_size")
    ).alias("piece")
    segments = segments.select(
        "*",
        *alias_columns(
            sequel=_lookahead_sql("piece"),
            front=_first_half_hash_sql("piece"),
            back=_second_half_hash_sql("piece"),
        ),
    )
    substrings = _explode_substring_hashes(
        tiled.filter(is_probe).repartition(num_partitions, "tile"), F.lit(1)
    ).alias("stretch")
    matches = substrings.join(
        segments.alias("piece").hint("shuffle_hash"), _segment_match_filter()
    )
    candidates = matches.selectExpr(
        "IF(piece.length IS NULL OR stretch.crowd IS NULL, stretch.node, NULL) AS shorter",
        "IF(piece.length IS NULL, NULL, piece.node) AS longer",
        "IF(piece.length IS NULL, piece.kin, stretch.crowd) AS crowd",
    )
    return stored(candidates.distinct(), "candidates", _COPARTITIONED_JOIN_CONF)


def _cluster_segments(bucketed: DataFrame) -> DataFrame:
    """Return each cluster's distinct segments per bucket, as single-segment excerpts with no ``length``."""
    return (
        _segment_excerpts(bucketed)
        .withColumn("place", F.explode(F.sequence("first", "last", "piece_size")))
        .selectExpr(
            "shortest",
            "zone",
            "piece_size",
            "kin",
            "substring(symbols, place + 1, 3 * piece_size) AS excerpt",
        )
        .distinct()
        .select(
            "*",
            *alias_columns(
                node="xxhash64(kin, excerpt)", first="0", last="0", load="1D"
            ),
        )
    )


def _segment_excerpts(bucketed: DataFrame) -> DataFrame:
    """Return the offsets of the ``first`` and ``last`` segment that edits can shift into each ``zone`` of the other text.

    The other text is no longer than this one. Zones are measured from the midpoint of a text, relative to which
    k edits shift a position by at most k / 2. In addition, segment i shifts by at most i + 2 relative to the start,
    and by at most k - i relative to the end.
    """
    max_shift = "(allowed + 1) DIV 2"
    zone_start = "zone * zone_size"
    zone_end = "(zone + 1) * zone_size - 1"
    min_length = "greatest(shortest, length - allowed)"
    max_length = "least(longest, length)"
    first = f"""ceil(greatest(
        0D,
        ({zone_start} + length DIV 2 - {max_shift}) / piece_size,
        ({zone_start} + {min_length} DIV 2 - 2) / (piece_size + 1),
        try_divide({zone_start} - ({max_length} + 1) DIV 2 + length - allowed, piece_size - 1)))"""
    last = f"""floor(least(
        allowed,
        ({zone_end} + length DIV 2 + {max_shift}) / piece_size,
        ({zone_end} - ({min_length} + 1) DIV 2 + length + allowed) / (piece_size + 1),
        try_divide({zone_end} + {max_length} DIV 2 + 2, piece_size - 1)))"""
    return (
        bucketed.filter(_LONGER_SIDE_FILTER)
        .withColumn(
            "zone",
            _explode_zones(f"-({max_shift})", f"allowed * piece_size + {max_shift}"),
        )
        .select(
            "*",
            *alias_columns(
                first=f"int({first} * piece_size)", last=f"int({last} * piece_size)"
            ),
        )
        .filter("first <= last")
        .withColumn("load", F.expr("(last - first) / piece_size + 1"))
    )


def _substring_excerpts(bucketed: DataFrame) -> DataFrame:
    """Return the offsets of the ``first`` and ``last`` segment-sized substring in each ``zone`` of a text.

    Segments do not cover the tail of a text, and edits after a segment cannot shift it further into that tail.
    """
    start = "(length DIV 2 + zone * zone_size)"
    end = "least(length - piece_size, (allowed + 1) * piece_size)"
    return (
        bucketed.filter(_SHORTER_SIDE_FILTER)
        .withColumn("zone", _explode_zones("0", end))
        .select(
            "*",
            *alias_columns(
                first=f"int(greatest({start}, 0))",
                last=f"int(least({start} + zone_size - 1, {end}))",
            ),
        )
        .withColumn(
            "load", F.expr(f"double(last - first + 1) / {_STRETCHES_PER_PIECE}")
        )
    )


def _explode_zones(first: str, last: str) -> Column:
    return F.explode(
        F.sequence(
            *[
                F.expr(f"floor(({position} - length DIV 2) / zone_size)")
                for position in (first, last)
            ]
        )
    )


def _explode_substring_hashes(excerpts: DataFrame, step: Column) -> DataFrame:
    """Explode excerpts into one row per ``offset``, with its text position (``place``) and substring ``hash``."""
    return excerpts.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.expr("last - first"), step))
    ).select(
        "*",
        *alias_columns(
            place="first + offset",
            hash="hash(substring(excerpt, offset + 1, piece_size))",
        ),
    )


def _following_substring_sql(side: str, offset: str, size: str) -> str:
    return f"substring({side}.excerpt, {side}.offset + {side}.piece_size + {offset} + 1, {size})"


def _lookahead_sql(side: str) -> str:
    """Return SQL for the lookahead: the two segment lengths of text after the current segment."""
    return f"string({_following_substring_sql(side, '0', f'2 * {side}.piece_size')})"


def _first_half_hash_sql(side: str) -> str:
    """Return SQL that hashes the first half of the next segment."""
    return f"hash({_following_substring_sql(side, '0', f'shiftright({side}.piece_size, 1)')})"


def _second_half_hash_sql(side: str, shift: int = 0) -> str:
    """Return SQL that hashes the second half of the next segment, offset by ``shift``."""
    half = f"shiftright({side}.piece_size, 1)"
    return f"hash({_following_substring_sql(side, f'{half} + {shift}', f'{side}.piece_size - {half}')})"


def _lookahead_matches_sql(offset: str, size: str, reach: int) -> str:
    """Return SQL that checks if part of a segment's lookahead also follows the substring, within ``reach`` positions."""
    window = _following_substring_sql(
        "stretch", f"{offset} - {reach}", f"{size} + {2 * reach}"
    )
    return f"contains(string({window}), substring(piece.sequel, {offset} + 1, {size}))"


def _segment_match_filter() -> Column:
    """Build the segment-to-substring join condition, with predicates ordered from cheapest to most expensive.

    Texts with the same ``kin`` are skipped because they are already connected or are compared within their cluster.

    A single edit leaves one half of the next segment intact and shifts it by at most one position. If that segment has
    an edit, the same applies to the one after it, which may lose two symbols past the end of the lookahead. Two edits
    in the next two segments may cost two more at the end, since both lookaheads are truncated to the same length.
    Cluster segments have no position, so a substring that repeats within its excerpt only needs to match them once.
    """
    size = "stretch.piece_size"
    shift = "(piece.place - stretch.place)"
    with_lookahead = (
        f"string(substring(stretch.excerpt, stretch.offset + 1, 3 * {size}))"
    )
    second_half_matches = " OR ".join(
        f"piece.back = {_second_half_hash_sql('stretch', delta)}"
        for delta in (-1, 0, 1)
    )
    half = f"shiftright({size}, 1)"
    lookahead_parts = (
        ("0", size, 0),
        (size, half, 1),
        (f"{size} + {half}", f"{size} - {half} - 2", 2),
    )
    return F.expr(
        f"""piece.tile = stretch.tile AND piece.hash = stretch.hash AND piece.kin != stretch.kin
        AND (piece.length IS NULL
            OR (piece.length > stretch.length OR piece.length = stretch.length AND piece.node > stretch.node)
            AND (abs({shift}) - 2) * {size} <= piece.place
            AND (piece.allowed - abs(piece.length - stretch.length - {shift})) * {size} >= piece.place)
        AND (piece.front = {_first_half_hash_sql("stretch")} OR {second_half_matches})
        AND ({" OR ".join(_lookahead_matches_sql(*part) for part in lookahead_parts)})
        AND (piece.length IS NOT NULL OR instr(string(stretch.excerpt), {with_lookahead}) > stretch.offset)
        AND (piece.sequel = {_lookahead_sql("stretch")} OR levenshtein(piece.sequel, {_lookahead_sql("stretch")}, 4) >= 0)"""
    )


def _verify_candidate_pairs(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return an edge for each candidate pair (``longer``, ``shorter``) that is within the allowed edit distance."""
    shorter = texts.selectExpr(
        "row AS shorter", "node", "`group`", "text", "symbols", "length"
    )
    shorter = stored(shorter.join(candidates, "shorter"), "candidate-texts")
    return _join_similar_texts(
        texts, shorter, F.expr("one.row = other.longer"), within_edit_distance
    )


def _find_pivot_edges(members: DataFrame, buckets: Sequence[LengthBucket]) -> DataFrame:
    """Return the edges between each cluster's pivots and its other members that the cheap upper bound can verify."""
    members = members.withColumn(
        "seat", F.pmod(F.xxhash64("row"), F.lit(_PIVOTS_PER_CLUSTER))
    )
    pivots = members.groupBy("crowd", "seat").agg(
        F.expr("max_by(row, votes / length) AS leader")
    )
    with_pivots = members.join(stored(pivots, "crowd-leaders"), ["crowd", "seat"])
    return _find_cluster_edges(
        with_pivots.withColumn("is_member", F.expr("row = leader")),
        buckets,
        passes_segment_upper_bound,
    )


def _merge_groups(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``group`` to all texts whose groups are connected by ``edges``."""
    components = connected_components(
        edges.selectExpr("one_group AS one", "other_group AS other")
    )
    texts = texts.join(components.toDF("group", "component"), "group", "left")
    return texts.withColumn("group", F.coalesce("component", "group")).drop("component")


def _find_cluster_edges(
    cluster_texts: DataFrame, buckets: Sequence[LengthBucket], verify: EditPredicate
) -> DataFrame:
    """Return the edges among each cluster's members, and between its members and the other texts that matched it.

    ``probing`` marks the shorter side of a pair.
    """
    bucketed = cluster_texts.select(
        "*", F.col("length").alias("load"), _explode_length_buckets(buckets)
    )
    bucketed = bucketed.filter(
        f"IF(probing, {_SHORTER_SIDE_FILTER}, {_LONGER_SIDE_FILTER})"
    )
    tile_keys = ["crowd", "shortest", "band", "lane"]
    is_probe = F.col("probing")
    tiled = assign_tiles(
        bucketed, tile_keys[:2], ~is_probe, is_probe, _CLUSTER_TILE_CHARS
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly to stop Spark coalescing by size.
    longer, shorter = (
        tiled.filter(side).repartition(get_shuffle_partitions(tiled), *tile_keys)
        for side in (~is_probe, is_probe)
    )
    same_tile = " AND ".join(f"one.{key} = other.{key}" for key in tile_keys)
    length_filter = "one.length - other.length BETWEEN IF(one.row > other.row, 0, 1) AND one.allowed"
    is_candidate = F.expr(
        f"{same_tile} AND {length_filter} AND (one.is_member OR other.is_member)"
    )
    histogram_args = (
        F.col("one.letters"),
        F.col("other.letters"),
        F.expr("one.length - other.length"),
        F.col("one.allowed"),
    )
    return _join_similar_texts(
        longer.hint("merge"),
        shorter,
        is_candidate & passes_histogram_filter(*histogram_args),
        verify,
    )


def _join_similar_texts(
    longer: DataFrame, shorter: DataFrame, condition: Column, verify: EditPredicate
) -> DataFrame:
    """Join ``longer`` (``one``) to ``shorter`` (``other``) on ``condition``, keeping similar texts in different groups."""
    allowed = F.col("one.allowed")
    is_edge = (
        F.expr("one.group != other.group")
        & condition
        & passes_qgram_filter(F.col("one.symbols"), F.col("other.symbols"), allowed)
        & verify(F.col("one.text"), F.col("other.text"), allowed)
    )
    edges = longer.alias("one").join(shorter.alias("other"), is_edge)
    return edges.select(
        *alias_columns(
            one="one.node",
            other="other.node",
            one_group="one.group",
            other_group="other.group",
        )
    )
