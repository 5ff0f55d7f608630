"""Write intermediate tables and code to the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from caskline.filesystem import qualify_path, write_file
from caskline.session import new_scratch_path, override_spark_conf

_CHECKPOINT_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A materialized table is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # HotSpot does not JIT-compile larger methods, so very wide stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Parquet can only skip whole pages, so keep them small.
_TEXT_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "500"}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def stored(
    rows: DataFrame, purpose: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared storage and return a DataFrame that reads it back.

    Downstream steps get column pruning and accurate size statistics: Spark broadcasts the table only if it is
    within the session's threshold, and otherwise applies skew handling to whatever is joined to it.
    ``settings`` are Spark config overrides for this write only.
    """
    return _materialize_parquet(rows, purpose, settings or {}, {})


def checkpoint_texts(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``stored``, but with zstd and small pages, so range scans can skip pages if partitions are sorted."""
    return _materialize_parquet(rows, purpose, {}, _TEXT_WRITE_OPTIONS)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that they can import it without having it installed."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_sources(files("caskline"), "caskline"):
            archive.writestr(name, source)
    path = qualify_path(spark, f"{new_scratch_path(spark, 'code')}.zip")
    write_file(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _shipped_contexts.add(context)


def _materialize_parquet(
    rows: DataFrame,
    purpose: str,
    settings: Mapping[str, str],
    options: Mapping[str, str],
) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    with override_spark_conf(spark, {**_CHECKPOINT_CONF, **settings}):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
