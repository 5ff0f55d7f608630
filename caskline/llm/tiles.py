"""Compare probes with the members of their bucket, in tiles whose size stays bounded even for skewed buckets.

A bucket's members are hash-partitioned into bands and its probes into lanes. Each member is replicated to every
lane of its band and each probe to every band of its lane, so each probe-member pair occurs in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caskline.llm.batches import Batches, flatten_binary, map_batches
from caskline.llm.storage import stored
from caskline.session import get_shuffle_partitions

ColumnArrays = dict[str, np.ndarray]
# Takes a tile's members and probes and returns output rows.
TileComparator = Callable[[ColumnArrays, ColumnArrays], Iterable[tuple]]

_RESULT_BATCH_SIZE = 4096


def assign_tiles(
    df: DataFrame,
    keys: Sequence[str],
    member_condition: Column,
    probe_condition: Column,
    capacity: int,
) -> DataFrame:
    """Replicate rows to their tiles (``keys``, ``band``, ``lane``), adding an ``is_probe`` flag.

    A row may match ``member_condition``, ``probe_condition`` or both. It must have a ``node`` id and a ``load``;
    each side of a tile gets a total load of about ``capacity``. ``df`` is scanned twice.
    """
    sides = (
        F.when(member_condition & probe_condition, F.lit([False, True]))
        .when(member_condition, F.lit([False]))
        .when(probe_condition, F.lit([True]))
    )
    df = df.withColumn("is_probe", F.explode(sides))

    def count_splits(side_condition: Column) -> Column:
        return F.ceil(
            F.zeroifnull(F.sum(F.when(side_condition, F.col("load")))) / capacity
        )

    is_probe = F.col("is_probe")
    split_counts = df.groupBy(*keys).agg(
        count_splits(~is_probe).alias("bands"), count_splits(is_probe).alias("lanes")
    )
    df = df.join(
        stored(split_counts.where("bands > 1 OR lanes > 1"), "crowded-buckets"),
        list(keys),
        "left",
    )
    for salt_column, num_splits, is_salted_side in (
        ("band", "bands", ~is_probe),
        ("lane", "lanes", is_probe),
    ):
        num_splits = F.greatest(num_splits, F.lit(1))
        hashed_salt = F.array(F.pmod(F.xxhash64("node"), num_splits))
        all_salts = F.sequence(F.lit(0), num_splits - 1)
        df = df.withColumn(
            salt_column,
            F.explode(F.when(is_salted_side, hashed_salt).otherwise(all_salts)),
        )
    return df.drop("bands", "lanes", "load")


def compare_tiles(
    tiled_df: DataFrame,
    keys: Sequence[str],
    comparator: TileComparator,
    schema: str,
    matrix: str | None = None,
) -> DataFrame:
    """Run ``comparator`` on every tile that has both members and probes.

    Each task streams its tiles sequentially, so small tiles add little overhead. ``matrix`` names a column of
    equal-length arrays or binary values to pass to the comparator as a 2D array.
    """
    tile_keys = [*keys, "band", "lane"]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_partition(batches: Batches) -> Batches:
        results = chain.from_iterable(
            starmap(comparator, _iter_tiles(batches, tile_keys, matrix))
        )
        while result_rows := list(islice(results, _RESULT_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*result_rows)), arrow_schema)

    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(tiled_df), *tile_keys
    ).sortWithinPartitions(*tile_keys, "is_probe")
    return map_batches(partitioned_df, compare_partition, schema)


def to_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length arrays or binary values to a matrix with one row per value."""
    is_nested = pa.types.is_nested(values.type)
    return (
        values.flatten().to_numpy() if is_nested else flatten_binary(values)[0]
    ).reshape(len(values), -1)


def _iter_tiles(
    batches: Batches, tile_keys: Sequence[str], matrix: str | None
) -> Iterator[tuple[ColumnArrays, ColumnArrays]]:
    members: list[ColumnArrays] = []
    probes: list[ColumnArrays] = []
    for is_tile_start, is_probe, run in _iter_runs(batches, tile_keys, matrix):
        if is_tile_start:
            if members and probes:
                yield _concat_runs(members), _concat_runs(probes)
            members, probes = [], []
        (probes if is_probe else members).append(run)
    if members and probes:
        yield _concat_runs(members), _concat_runs(probes)


def _iter_runs(
    batches: Batches, tile_keys: Sequence[str], matrix: str | None
) -> Iterator[tuple[bool, bool, ColumnArrays]]:
    """Yield ``(is_tile_start, is_probe, values)`` for each run of consecutive rows in the same batch, tile and side."""
    last_key = None
    for batch in filter(len, batches):
        keys, is_probe = batch.select(tile_keys), batch["is_probe"].to_numpy(False)
        key_changes = [
            pc.not_equal(key[1:], key[:-1]).to_numpy(False) for key in keys.columns
        ]
        is_tile_start = np.concatenate(
            [[keys[:1].to_pylist() != last_key], np.any(key_changes, axis=0)]
        )
        last_key = keys[-1:].to_pylist()
        values = {
            name: to_matrix(column) if name == matrix else column.to_numpy(False)
            for name, column in zip(batch.column_names, batch.columns)
        }
        run_starts = np.flatnonzero(
            is_tile_start | np.diff(is_probe, prepend=~is_probe[0])
        )
        for start, stop in pairwise([*run_starts.tolist(), len(batch)]):
            yield is_tile_start[start], is_probe[start], {
                name: column[start:stop] for name, column in values.items()
            }


def _concat_runs(runs: list[ColumnArrays]) -> ColumnArrays:
    return (
        runs[0]
        if len(runs) == 1
        else {name: np.concatenate([run[name] for run in runs]) for name in runs[0]}
    )
