"""Group by high-cardinality keys while keeping the partition size bounded as the table grows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData

from caskline.filesystem import get_input_size_bytes
from caskline.functions.columns import Expression, alias_columns

# Rows take roughly 20 times as much space in task memory as in Parquet.
_STORED_BYTES_PER_TASK = 2**22
# The size Spark reports for a source without statistics, such as numbered text lines.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Estimate the number of partitions needed to bound each task's share of the input of ``rows``.

    Returns ``None`` if the default parallelism is sufficient or the input size is unknown.
    """
    size_bytes = get_input_size_bytes(rows)
    num_partitions = math.ceil(size_bytes / _STORED_BYTES_PER_TASK)
    return (
        num_partitions
        if size_bytes < _UNKNOWN_SIZE_BYTES
        and num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_and_group(
    rows: DataFrame, keys: Mapping[str, Expression], num_partitions: int | None
) -> GroupedData:
    """Repartition by the named ``keys`` before grouping by them, unless ``num_partitions`` is ``None``.

    By default, Spark partially aggregates each input split, holding all of the split's distinct keys in memory at once.
    """
    if num_partitions is None:
        return rows.groupBy(*alias_columns(**keys))
    key_columns = {f"_key_{name}": key for name, key in keys.items()}
    repartitioned = rows.select("*", *alias_columns(**key_columns)).repartition(
        num_partitions, *key_columns
    )
    return repartitioned.groupBy(*alias_columns(**dict(zip(keys, key_columns))))
