"""Locate each input in a directory and read it with its declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.filesystem import (
    list_file_metadata,
    exists,
    get_conf_bytes,
    get_input_size_bytes,
)
from caskline.operators.products import ASSORTMENTS
from caskline.schemas import INPUT_SCHEMAS, PRODUCT_LIST, InputError, InputSchema
from caskline.sources.text import read_delimited, read_lines

# Supported input suffixes, in order of precedence. An empty suffix means a directory of text files.
SUFFIXES = (".parquet", ".tsv", ".txt", ".csv", "")
_SEPARATORS = {".tsv": "\t", ".txt": "\t", ".csv": ","}
_WIDER_TYPES = {"tinyint": "bigint", "smallint": "bigint", "int": "bigint"}


def read_input(
    spark: SparkSession, input_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read the input ``name`` from ``path`` if given, otherwise from the matching file in ``input_dir``.

    Chain assortments may also be supplied as one file per chain, each named after its listing column.
    """
    path = path or _find_input_path(spark, input_dir, name)
    if path is None and name == "chain_assortments":
        return _read_chain_lists(spark, input_dir)
    if path is None:
        raise InputError(
            f"{input_dir} has no {name} as Parquet, as delimited text or as a folder"
        )
    if name == "invoice_exports" and not path.endswith(".parquet"):
        return read_lines(spark, path)
    return read_table(spark, path, INPUT_SCHEMAS[name])


def get_input_file_metadata(
    spark: SparkSession, input_dir: str, name: str, path: str | None = None
) -> list[str]:
    """Return the name, size and modification time of each file that ``read_input`` may read."""
    names = [name, *ASSORTMENTS] if name == "chain_assortments" else [name]
    paths = (
        [path]
        if path
        else filter(
            None,
            (_find_input_path(spark, input_dir, input_name) for input_name in names),
        )
    )
    return [
        entry for input_path in paths for entry in list_file_metadata(spark, input_path)
    ]


def read_table(spark: SparkSession, path: str, input_schema: InputSchema) -> DataFrame:
    """Read Parquet or delimited text based on the suffix of ``path``, raising ``InputError`` on a schema mismatch."""
    if not path.endswith(".parquet"):
        return read_delimited(spark, path, input_schema, _SEPARATORS.get(path[-4:]))
    # Validate first: with an explicit schema, Spark reads a missing column as null and fails mid-job on a wrong type.
    actual_types = {
        name.lower(): data_type for name, data_type in spark.read.parquet(path).dtypes
    }
    missing_columns = [
        column for column in input_schema.columns if column not in actual_types
    ]
    if missing_columns:
        raise InputError(f"{path} lacks the columns {', '.join(missing_columns)}")
    for column, data_type in input_schema.columns.items():
        if (
            _WIDER_TYPES.get(actual_types[column], actual_types[column])
            != data_type.simpleString()
        ):
            raise InputError(
                f"{path} stores {column} as {actual_types[column]} instead of {data_type.simpleString()}"
            )
    return spark.read.schema(input_schema.schema).parquet(path)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input is too small to give every core a split. Larger inputs are not shuffled."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_split_bytes = get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    return (
        df.repartition(cores, key)
        if get_input_size_bytes(df) < cores * min_split_bytes
        else df
    )


def _find_input_path(spark: SparkSession, input_dir: str, name: str) -> str | None:
    candidates = (f"{input_dir}/{name}{suffix}" for suffix in SUFFIXES)
    return next((path for path in candidates if exists(spark, path)), None)


def _read_chain_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    chain_dfs = []
    for name, list_name in ASSORTMENTS.items():
        path = _find_input_path(spark, input_dir, name)
        if path is None:
            raise InputError(f"{input_dir} has neither chain_assortments nor {name}")
        chain_dfs.append(
            read_table(spark, path, PRODUCT_LIST).select(
                F.lit(list_name).alias("list_name"), "part_code"
            )
        )
    return reduce(DataFrame.unionByName, chain_dfs)
