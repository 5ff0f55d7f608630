"""Skew-aware joins for tables where one product, customer or invoice accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from caskline.filesystem import get_conf_bytes, get_input_size_bytes
from caskline.session import materialize, new_scratch_path, get_shuffle_partitions

# Only this many of the most frequent keys are salted. Adaptive query execution handles any remaining skew.
_MAX_SALTED_KEYS = 1000
# Salt buckets are hash-partitioned, so each must be much smaller than a task's share of rows to balance the load.
_SALT_BUCKETS_PER_TASK = 8
# A stream cannot be profiled in advance, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 8
_KEY_HASH_BUCKETS = 2**20


class HotKeyStats:
    """Hot key statistics for one or more join keys of ``rows``, computed lazily in a single pass."""

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]) -> None:
        self._rows = rows
        self._keys = [_key_hash_sql(key) for key in keys]

    def salts(self, key: Sequence[str]) -> Column:
        *top_key_counts, total_rows = self._sketches
        return _compute_salt_counts(
            key,
            top_key_counts[self._keys.index(_key_hash_sql(key))],
            total_rows,
            get_shuffle_partitions(self._rows),
        )

    @cached_property
    def _sketches(self) -> Row:
        sketches = [f"approx_top_k({key}, {_MAX_SALTED_KEYS})" for key in self._keys]
        return self._rows.selectExpr(*sketches, "count(*)").first()


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = "row_no",
    costly: bool = False,
    census: HotKeyStats | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` that is no larger than its source data.

    The lookup is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``. If its
    sources exceed the threshold, it is written out and measured, which is much cheaper than an
    unnecessary shuffle of ``rows``. A lookup that is still too large uses a shuffle join, in which each hot
    key is salted in proportion to its share of the rows.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``spread_by`` names the column hashed to derive
    the salt, which must vary within a key; pass ``None`` if no key can be hot. Detecting hot keys takes a pass over
    ``rows``. Set ``costly`` to materialize them first if they come from expensive joins or aggregations. If they are
    too large to store, or several joins can share the pass, provide ``census``: the statistics of a DataFrame with the
    same hot keys. No pass is needed if ``counted_in`` names a lookup column holding the row count per key.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if not can_broadcast(lookup):
        lookup = _materialize_to_parquet(lookup)
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)

    if how in ("inner", "left_semi"):
        rows = rows.filter(_is_within_key_range(lookup, keys[0]))
    if spread_by is None:
        return rows.join(lookup, keys, how)
    if rows.isStreaming:
        return _join_salted(
            rows, lookup, keys, how, F.lit(_STREAM_SALT_BUCKETS), spread_by
        )
    if counted_in:
        top_key_counts = (
            lookup.orderBy(F.desc(counted_in))
            .selectExpr(_key_hash_sql(keys), counted_in)
            .head(_MAX_SALTED_KEYS)
        )
        salts = _compute_salt_counts(
            keys,
            top_key_counts,
            lookup.agg(F.sum(counted_in)).first()[0],
            get_shuffle_partitions(rows),
        )
    else:
        rows = materialize(rows) if costly else rows
        salts = (census or HotKeyStats(rows, keys)).salts(keys)
    return _join_salted(rows, lookup, keys, how, salts, spread_by)


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether the total input size of ``lookup`` is within the session's broadcast threshold."""
    return get_input_size_bytes(lookup) <= get_conf_bytes(
        lookup.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def mark_possible_matches(
    rows: DataFrame, lookup: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a column that is true for every row whose ``key`` is in ``lookup``, and null for most others.

    Keys are hashed into a fixed number of buckets, so false positives are possible, but at most about a million
    bucket IDs are broadcast regardless of the lookup's size.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_KEY_HASH_BUCKETS)).alias("_slot")
    lookup_buckets = (
        lookup.select(bucket).distinct().withColumn(output_col, F.lit(True))
    )
    return (
        rows.select("*", bucket)
        .join(F.broadcast(lookup_buckets), "_slot", "left")
        .drop("_slot")
    )


def join_all(
    df: DataFrame, others: Sequence[DataFrame], on: str, how: str = "left"
) -> DataFrame:
    """Join DataFrames that each have at most one row per join key."""
    for other in others:
        df = df.join(other, on, how)
    return df


def join_covered_days(
    periods: DataFrame,
    days: DataFrame,
    key: str,
    day_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Expand each period to one row per distinct ``day_col`` of its ``key`` between ``start_col`` and ``end_col``.

    This turns an interval join into an equi-join on the key and the day. Days are deduplicated first,
    so the work per period is bounded by the number of calendar days rather than the number of rows.
    """
    distinct_days = days.select(key, day_col).distinct()
    # A few periods can fan out to many rows, so repartition them across all tasks before the join.
    repartitioned_df = periods.repartition(get_shuffle_partitions(periods), "row_no")
    return join_lookup(repartitioned_df, distinct_days, key, "inner").filter(
        f"{day_col} BETWEEN {start_col} AND {end_col}"
    )


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    salts: Column,
    spread_by: str,
) -> DataFrame:
    # Use a hash rather than a random salt so that a retried task partitions its rows the same way.
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_counts(
    keys: Sequence[str],
    top_key_counts: Iterable[tuple[int, int]],
    total_rows: int,
    num_tasks: int,
) -> Column:
    """Return the number of salt buckets per key, including null, so that each bucket is a small fraction of a task."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in top_key_counts:
        required_buckets = _SALT_BUCKETS_PER_TASK * num_tasks * count / total_rows
        if required_buckets > 1:
            hashes_by_salt_count[2 ** math.ceil(math.log2(required_buckets))].append(
                f"{key_hash}L"
            )
    cases = [
        f"WHEN {_key_hash_sql(keys)} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")


def _key_hash_sql(key: str | Sequence[str]) -> str:
    return f"xxhash64({key if isinstance(key, str) else ', '.join(key)})"


def _is_within_key_range(lookup: DataFrame, key: str) -> Column:
    """Return a predicate that checks whether ``key`` is between the lookup's minimum and maximum.

    Rows outside this range cannot match. For a lookup of recent invoices, this prunes nearly all of the history.
    """
    min_key, max_key = lookup.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(min_key, max_key)


def _materialize_to_parquet(rows: DataFrame) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "lookup")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
