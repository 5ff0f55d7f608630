"""Row selection: deduplication by key, global top-N and top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns
from caskline.session import get_shuffle_partitions


def get_first_per_key(df: DataFrame, key: str, order_by: str = "row_no") -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by`` and dropping null keys.

    Values of ``order_by`` must be unique. Using an aggregate instead of a window lets partial aggregation
    reduce duplicates before the shuffle.
    """
    agg_exprs = {
        name: f"min_by({name}, {order_by})" for name in df.columns if name != key
    }
    return df.filter(f"{key} IS NOT NULL").groupBy(key).agg(*alias_columns(**agg_exprs))


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_last_rows(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, in ascending order."""
    return df.orderBy(F.desc(order_by)).limit(n).orderBy(order_by)


def get_top_per_group(
    df: DataFrame,
    group_col: str,
    value_col: str,
    tiebreak_col: str,
    n: int,
    *,
    rank: str,
    group_total: str,
) -> DataFrame:
    """Return the ``n`` rows with the highest ``value_col`` in each group, along with the total for the whole group.

    Each group is salted into one bucket per shuffle partition and ranked within the buckets first. Only each
    bucket's top rows are ranked again, so no task sorts all of a large group. ``tiebreak_col`` must be unique
    within a group.
    """
    num_buckets = get_shuffle_partitions(df)

    def select_top_n(
        candidates: DataFrame, amount: Column, *partition_by: Column | str
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_by).orderBy(
            F.desc(value_col), tiebreak_col
        )
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return candidates.withColumns(
            {
                rank: F.row_number().over(rank_window),
                group_total: F.sum(amount).over(total_window),
            }
        ).filter(F.col(rank) <= n)

    top_per_bucket = select_top_n(
        df,
        F.col(value_col),
        group_col,
        F.pmod(F.xxhash64(tiebreak_col), F.lit(num_buckets)),
    )
    return select_top_n(
        top_per_bucket, F.when(F.col(rank) == 1, F.col(group_total)), group_col
    )


def value_counts(df: DataFrame, column: str, count_col: str = "row_count") -> DataFrame:
    """Count the occurrences of each non-null value, sorted by descending frequency."""
    counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.count("*").alias(count_col))
    )
    return counts.orderBy(F.desc(count_col), column)
