"""Distributed window calculations over a whole table, or over groups too large for one task.

A plain window function processes each group in a single task. Here the rows are range-partitioned into
partitions of roughly equal size, and each partition is processed independently. A group that spans a partition
boundary is then corrected with values carried over from the preceding partitions. At most one group spans each
boundary, so the number of corrections depends on the partition count rather than the data size.

Spark chooses range boundaries by sampling. The per-partition results are therefore materialized, so that the
corrections and the rows they apply to are guaranteed to use the same boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caskline.filesystem import get_input_size_bytes
from caskline.functions.aggregates import last_non_null
from caskline.functions.columns import Expression, as_column, alias_columns
from caskline.operators.joins import join_lookup
from caskline.session import materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]

_RANGE_PARTITION_KEYS = ["_group", "_slice"]
# Minimum partition size, unless smaller partitions are needed to give every core one.
_MIN_PARTITION_BYTES = 4 * 2**20


def with_running_total(
    df: DataFrame,
    value: Expression,
    order_by: SortOrder,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value``, including the current row. ``order_by`` must have no ties."""
    partitioned_df = _range_partition(
        df.withColumn("_value", as_column(value)), within, order_by
    )
    partial_df = materialize(
        partitioned_df.withColumn(
            output_col,
            F.sum("_value").over(
                _cumulative_window(_within_partition_window(order_by))
            ),
        )
    )
    corrections_df = (
        partial_df.groupBy(*_RANGE_PARTITION_KEYS)
        .agg(F.sum("_value").alias("_value"))
        .select(
            *_RANGE_PARTITION_KEYS,
            F.sum("_value").over(_preceding_partitions_window()).alias("_before"),
        )
        .filter("_before IS NOT NULL")
    )
    return _join_partition_corrections(partial_df, corrections_df).select(
        *df.columns,
        *alias_columns(**{output_col: f"{output_col} + zeroifnull(_before)"}),
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number over the whole table or within each group. ``order_by`` must have no ties."""
    return with_running_total(df, F.lit(1), order_by, output_col, within)


def with_rank_counts(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Add the counts of rows with a lower (``rows_below``), equal (``rows_tied``) and non-null (``rows_ranked``) value.

    Any kind of rank can be derived from these counts. Null values are not ranked. ``key_col`` identifies a row.
    """
    df = materialize(df)
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(value_col)
        .agg(F.count("*").alias("rows_tied"))
    )
    rank_counts = with_running_total(
        value_counts, "rows_tied", [value_col], "rows_up_to"
    ).select(
        value_col, "rows_tied", *alias_columns(rows_below="rows_up_to - rows_tied")
    )
    ranked_df = join_lookup(df, rank_counts, value_col, spread_by=key_col)
    return ranked_df.withColumn("rows_ranked", df.agg(F.count(value_col)).scalar())


def with_percentile_rank(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Add ``percentile_rank``: the 1-based rank, averaged across ties, divided by the number of ranked rows."""
    return with_rank_counts(df, value_col, key_col).select(
        *df.columns,
        *alias_columns(
            percentile_rank="(rows_below + (rows_tied + 1) / 2) / rows_ranked"
        ),
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], order_by: str = "row_no"
) -> DataFrame:
    """Replace each null in ``columns`` with the last preceding non-null value, with no limit on lookback."""
    cumulative_window = _cumulative_window(_within_partition_window([order_by]))
    preceding_window = _preceding_partitions_window()
    partial_df = materialize(
        _range_partition(df, (), [order_by]).withColumns(
            {name: F.last(name, True).over(cumulative_window) for name in columns}
        )
    )
    corrections_df = (
        partial_df.groupBy(*_RANGE_PARTITION_KEYS)
        .agg(
            *alias_columns(**{name: last_non_null(name, order_by) for name in columns})
        )
        .select(
            *_RANGE_PARTITION_KEYS,
            *[
                F.last(name, True).over(preceding_window).alias(f"_before_{name}")
                for name in columns
            ],
        )
    )
    fill_exprs = {name: F.expr(f"coalesce({name}, _before_{name})") for name in columns}
    return (
        _join_partition_corrections(partial_df, corrections_df)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def collapse_runs(
    df: DataFrame,
    value_col: str,
    order_by: SortOrder,
    within: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``value_col`` (gaps and islands).

    ``run_no`` numbers a group's runs from 1 and ``is_last_run`` marks the final one. ``aggregations`` maps
    columns to aggregate functions that can be reapplied to their own partial results, such as ``sum`` or ``max``.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    partition_window = _within_partition_window(order_by)
    cross_partition_window = _cross_partition_window()
    is_run_start = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(partition_window))
    partial_runs = materialize(
        _range_partition(df, within, order_by)
        .withColumns(
            {
                "_starts_piece": is_run_start,
                "_ends_slice": F.lead(value_col).over(partition_window).isNull(),
            }
        )
        .withColumn(
            "_piece",
            F.count_if("_starts_piece").over(_cumulative_window(partition_window)),
        )
        .groupBy(*_RANGE_PARTITION_KEYS, "_piece", *within, value_col)
        .agg(*agg_exprs, F.bool_or("_ends_slice").alias("_ends_slice"))
    )
    boundaries_df = partial_runs.groupBy(*_RANGE_PARTITION_KEYS).agg(
        *alias_columns(
            _pieces="max(_piece)",
            _opens=f"min_by({value_col}, _piece)",
            _closes=f"max_by({value_col}, _piece)",
        )
    )
    continues_previous_run = (
        F.col("_opens")
        .eqNullSafe(F.lag("_closes").over(cross_partition_window))
        .cast("int")
    )
    corrections_df = (
        boundaries_df.withColumn("_new_runs", F.col("_pieces") - continues_previous_run)
        .select(
            *_RANGE_PARTITION_KEYS,
            (
                F.sum("_new_runs").over(_cumulative_window(cross_partition_window))
                - F.col("_pieces")
            ).alias("_before"),
            F.lead("_slice").over(cross_partition_window).alias("_next_slice"),
        )
        .filter("_before > 0 OR _next_slice IS NOT NULL")
    )
    return (
        _join_partition_corrections(partial_runs, corrections_df)
        .groupBy(
            *within, *alias_columns(run_no="zeroifnull(_before) + _piece"), value_col
        )
        .agg(
            *agg_exprs,
            *alias_columns(is_last_run="bool_or(_ends_slice AND _next_slice IS NULL)"),
        )
    )


def _range_partition(
    df: DataFrame, within: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows with one task per range. Hash partitioning could put several ranges in one task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        get_shuffle_partitions(df),
        max(num_cores, get_input_size_bytes(df) // _MIN_PARTITION_BYTES),
    )
    # Wrap the group key in a struct so that groups with a null key still join to their corrections.
    group_key = F.struct(*within) if within else F.lit(0)
    return (
        df.repartitionByRange(num_partitions, *within, *order_by)
        .withColumns({"_group": group_key, "_slice": F.spark_partition_id()})
        .repartitionById(num_partitions, "_slice")
    )


def _join_partition_corrections(
    partial_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    return join_lookup(
        partial_df, corrections_df, _RANGE_PARTITION_KEYS, spread_by=None
    )


def _within_partition_window(order_by: SortOrder) -> WindowSpec:
    return Window.partitionBy(*_RANGE_PARTITION_KEYS).orderBy(*order_by)


def _cross_partition_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _preceding_partitions_window() -> WindowSpec:
    return _cross_partition_window().rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
