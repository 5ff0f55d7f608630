"""Helpers for attaching results to a caller's rows, handling column name collisions and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import Expression, alias_columns


def with_passthrough_columns(
    df: DataFrame, /, **working_columns: Expression
) -> DataFrame:
    """Select ``working_columns``, followed by all columns of ``df`` renamed by position to avoid collisions."""
    return df.select(*alias_columns(**working_columns), "*").toDF(
        *working_columns, *map(_passthrough_name, range(len(df.columns)))
    )


def restore_columns(
    working_df: DataFrame, original_df: DataFrame, /, **result_columns: Expression
) -> DataFrame:
    """Restore the column names of ``original_df`` and add ``result_columns``, overwriting columns of the same name."""
    remaining = dict(zip(result_columns, alias_columns(**result_columns)))
    columns = [
        (
            remaining.pop(name.lower())
            if name.lower() in remaining
            else F.col(_passthrough_name(index)).alias(name)
        )
        for index, name in enumerate(original_df.columns)
    ]
    return working_df.select(*columns, *remaining.values())


def select_one_row_per_document(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """Join ``df`` to ``chosen`` on ``document`` and deduplicate to one row per document.

    The ``rows`` column of ``chosen`` holds each document's row count, so only duplicates need a second shuffle.
    """
    chosen = chosen.hint("shuffle_hash")
    unique_rows = df.join(chosen.filter("rows = 1"), "document")
    duplicated_docs = chosen.filter("rows > 1")
    if duplicated_docs.isEmpty():
        return unique_rows
    return unique_rows.unionByName(
        df.join(duplicated_docs, "document").dropDuplicates(["document"])
    )


def _passthrough_name(place: int) -> str:
    return f"carried_{place}"
