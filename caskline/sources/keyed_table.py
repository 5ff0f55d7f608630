"""Upserts into a plain Parquet directory, with a cost proportional to the change size rather than the table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caskline.operators.joins import join_lookup
from caskline.sources.editions import TableVersion, VersionStore, write_version

_WHOLE, _CHANGES = "whole", "changes"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A full snapshot followed by delta versions, each of which replaces all rows for the keys it contains.

    Reads merge the deltas into the snapshot. After ``merge_after`` deltas, the table is compacted into a new
    snapshot. Upserts are idempotent, so replaying a batch is safe.
    """

    editions: VersionStore
    schema: StructType
    keys: Sequence[str]
    spread_by: str | None = None
    """A column that varies within a key, used to mitigate join skew when a key can have many rows."""
    merge_after: int = 20

    def replace(self, rows: DataFrame, load: str = "") -> None:
        """Overwrite the table with ``rows``. ``load`` is the load ID checked by ``has_load``."""
        self._write(rows, None, _WHOLE, load)

    def upsert(
        self, rows: DataFrame, touched: DataFrame | None = None, load: str = ""
    ) -> DataFrame:
        """Upsert ``rows`` by key and return them as read back from storage.

        Keys that are in ``touched`` but not in ``rows`` are deleted.
        """
        version = self._write(rows, touched, _CHANGES, load)
        if len(self._live_editions()) > self.merge_after:
            self.replace(self.read())
        return self._present(self._scan([version]))

    def read(self) -> DataFrame:
        versions = self._live_editions()
        df = self._scan(versions)
        if len(versions) > 1:
            latest_df = (
                self._scan(versions[1:])
                .groupBy("_key")
                .agg(F.max("_edition").alias("_newest"))
            )
            df = join_lookup(df, latest_df, "_key", spread_by=self.spread_by).filter(
                "_edition >= zeroifnull(_newest)"
            )
        return self._present(df)

    def exists(self) -> bool:
        return self.editions.current() is not None

    def has_load(self, load: str) -> bool:
        """Return whether a write with this load ID was committed. The ID is committed atomically with the data."""
        return any(
            version.label.partition("-")[2] == load
            for version in self.editions.complete()
        )

    def _write(
        self, rows: DataFrame, touched: DataFrame | None, version_type: str, load: str
    ) -> TableVersion:
        version = self.editions.upcoming(
            f"{version_type}-{load}" if load else version_type
        )
        df = rows.selectExpr(*self.schema.names, "true AS _is_row")
        if touched is not None:
            df = df.unionByName(
                touched.selectExpr(*self.keys, "false AS _is_row"),
                allowMissingColumns=True,
            )
        write_version(
            df.withColumn("_edition", F.lit(version.number)).write.format("parquet"),
            version,
        )
        return version

    def _live_editions(self) -> list[TableVersion]:
        versions = self.editions.complete()
        last_snapshot = max(
            (
                version.number
                for version in versions
                if version.label.startswith(_WHOLE)
            ),
            default=0,
        )
        return [version for version in versions if version.number >= last_snapshot]

    def _scan(self, versions: Sequence[TableVersion]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_is_row", "boolean")
            .add("_edition", "integer")
        )
        df = self.editions.spark.read.schema(schema).parquet(
            *[version.path for version in versions]
        )
        # Wrap the key columns in a struct to make the join null-safe.
        return df.selectExpr("*", f"struct({', '.join(self.keys)}) AS _key")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("_is_row").select(*self.schema.names)
