"""Publish reports as delimited text and as tables in the catalog or in a database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caskline.filesystem import qualify_path
from caskline.session import new_scratch_path
from caskline.sources.editions import TableVersion, VersionStore

# Write strings verbatim, including leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    # Escape quotes by doubling them. Without the second option, Spark treats NUL as an escape character and drops it.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty string as null unless nullValue is set to something else. This sentinel uses
# Unicode noncharacters, so it cannot collide with real data.
_PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": "\uffffnull\uffff"}


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings. ``properties`` holds the password, so it is omitted from the repr and from logs."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class OutputStore:
    """The destination for a run's outputs.

    Outputs named ``x.csv`` or ``x.tsv`` are written as delimited text and all others as Parquet. Each is a
    ``VersionStore`` under ``folder``. Tables go to ``database`` if it is set, otherwise to the catalog.
    """

    spark: SparkSession
    folder: str
    table_prefix: str = ""
    """Prefix for every table name, for example a schema such as ``reports.``."""
    database: JdbcConfig | None = None

    @classmethod
    def of(cls, spark: SparkSession, target: OutputTarget) -> OutputStore:
        """Convert ``target`` to an ``OutputStore``. If it is None, use a unique scratch directory and table prefix."""
        if target is None:
            return cls(
                spark,
                new_scratch_path(spark, "outputs"),
                table_prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
            )
        return target if isinstance(target, OutputStore) else cls(spark, str(target))

    def editions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/{name}")

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
    ) -> DataFrame:
        """Write ``rows`` as a new version of an output and return them as read back from storage."""
        writer = (
            rows.write.format(_infer_format(name))
            .options(**_get_format_options(name))
            .partitionBy(*partition_by)
        )
        return self._read(name, self.editions(name).add(writer, label), rows.schema)

    def current(self, name: str) -> TableVersion:
        """Return the current version of an output, or raise ``FileNotFoundError`` if it has not been published."""
        version = self.editions(name).current()
        if version is None:
            raise FileNotFoundError(f"{name} has not been published in {self.folder}")
        return version

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version of an output. Without a schema, delimited text columns are read as strings."""
        return self._read(name, self.current(name), schema)

    def replace_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Drop and recreate a table, since its schema may have changed, and return the new table.

        The data is staged as a new version first, so the old table stays available until the new one is fully computed.
        """
        version = self.editions(name).add(rows.write.format("parquet"))
        table = self.table_prefix + name
        if self.database:
            return self._copy_to_database(self._read(name, version, rows.schema), table)
        if self.spark.catalog.tableExists(table):
            self._drop_published_table(table)
        # The catalog would resolve a relative path against its warehouse directory.
        location = qualify_path(self.spark, version.path)
        return self.spark.catalog.createTable(
            table, path=location, source="parquet", schema=rows.schema
        )

    def _read(
        self, name: str, version: TableVersion, schema: StructType | str | None
    ) -> DataFrame:
        options = _get_format_options(name)
        if _infer_format(name) == "csv":
            options.update(
                _PRESERVE_EMPTY_STRING_OPTIONS,
                multiLine=True,
                enforceSchema=False,
                mode="FAILFAST",
            )
        return self.spark.read.load(
            version.path, _infer_format(name), schema, **options
        )

    def _drop_published_table(self, table: str) -> None:
        # Published tables are external tables over a version. Dropping any other table type could delete data.
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise RuntimeError(
                f"{table} exists and is not a published table; drop it or choose another prefix"
            )
        self.spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})

    def _copy_to_database(self, rows: DataFrame, table: str) -> DataFrame:
        url = self.database.url
        properties = dict(self.database.properties)
        rows.write.jdbc(url, table, mode="overwrite", properties=properties)
        written_df = self.spark.read.jdbc(url, table, properties=properties)
        # Tasks commit independently, so a task that is lost just after committing inserts duplicates on retry.
        expected_count = rows.count()
        actual_count = written_df.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"Table {table} has {actual_count} rows instead of {expected_count}; publish it again"
            )
        return written_df


OutputTarget = OutputStore | str | None


def _infer_format(name: str) -> str:
    return "csv" if name.endswith((".csv", ".tsv")) else "parquet"


def _get_format_options(name: str) -> dict[str, object]:
    return (
        {**CSV_OPTIONS, "sep": "\t" if name.endswith(".tsv") else ","}
        if _infer_format(name) == "csv"
        else {}
    )
