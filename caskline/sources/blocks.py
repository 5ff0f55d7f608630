"""Assign line numbers to text files without sorting, shuffling or copying the data.

Each task reads the lines of its blocks (file splits) in order. A first pass counts the rows per block to compute
its starting offset, and later passes rescan the files. Only one row per block is collected to the driver, which
already holds the list of blocks for scheduling.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from caskline.functions.columns import Expression, alias_columns
from caskline.operators.joins import join_lookup


def with_block_metadata(scan_df: DataFrame) -> DataFrame:
    """Add the source file path (``_file``) and block start offset (``_start``) to a batch or streaming file scan."""
    return scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _start"
    )


def with_block_positions(df: DataFrame) -> DataFrame:
    """Add a ``_block`` ID and a ``_place`` position that is consecutive within a block, both stable across passes.

    Spark splits files based on the number of live executors at planning time. To keep the splits fixed, the scan is
    planned once here and pinned as an RDD that any executor can recompute.
    """
    spark = df.sparkSession
    jdf = df.selectExpr(
        "*",
        "xxhash64(_file, _start) AS _block",
        "monotonically_increasing_id() AS _place",
    )._jdf
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def collect_block_stats(df: DataFrame, **aggs: Expression) -> dict[str, list[Row]]:
    """Collect each block's ``first`` position, ``rows`` count and ``aggs`` by file, sorted by path and offset."""
    stats_df = df.groupBy("_file", "_start", "_block").agg(
        *alias_columns(first="min(_place)", rows="count(*)", **aggs)
    )
    return {
        file: list(blocks)
        for file, blocks in groupby(
            sorted(stats_df.collect()), lambda block: block["_file"]
        )
    }


def with_block_values(
    df: DataFrame, block_values: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Join per-block values onto ``df``. Each tuple is a block ID followed by one value per ``column_types`` entry."""
    schema = pa.schema({"_block": pa.int64(), **column_types})
    lookup_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in block_values], schema
    )
    return join_lookup(
        df, df.sparkSession.createDataFrame(lookup_table), "_block", spread_by=None
    )
