"""Versioned output storage, where writing a new version never affects the previous one.

Each write goes to a new subdirectory and is committed only once Spark writes its ``_SUCCESS`` marker.
Readers ignore partial output from failed runs. Nothing is renamed, overwritten or deleted, so this is as
safe on an object store as on HDFS; expiring old versions is left to the storage lifecycle policy.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from caskline.filesystem import glob_paths

SUCCESS_MARKER = "_SUCCESS"
_VERSION_DIGITS = 8


class TableVersion(NamedTuple):
    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionStore:
    """A directory of table versions, each named with a version number and an optional label."""

    spark: SparkSession
    folder: str

    def started(self) -> list[TableVersion]:
        """List all versions, including uncommitted ones, oldest first."""
        return [
            _parse_version_path(path) for path in glob_paths(self.spark, self._pattern)
        ]

    def complete(self) -> list[TableVersion]:
        """List the committed versions, oldest first."""
        markers = glob_paths(self.spark, f"{self._pattern}/{SUCCESS_MARKER}")
        return [_parse_version_path(marker.rpartition("/")[0]) for marker in markers]

    def current(self) -> TableVersion | None:
        return max(self.complete(), default=None)

    def upcoming(self, label: str = "") -> TableVersion:
        """Return the next version to write."""
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"The label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        number = 1 + max((version.number for version in self.started()), default=0)
        return _parse_version_path(
            f"{self.folder}/{number:0{_VERSION_DIGITS}d}"
            + (f"-{label}" if label else "")
        )

    def add(self, writer: DataFrameWriter, label: str = "") -> TableVersion:
        """Write and return the next version."""
        version = self.upcoming(label)
        write_version(writer, version)
        return version

    @property
    def _pattern(self) -> str:
        return f"{self.folder}/{'[0-9]' * _VERSION_DIGITS}*"


def write_version(writer: DataFrameWriter, version: TableVersion) -> None:
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        version.path
    )


def _parse_version_path(path: str) -> TableVersion:
    number, _, label = path.rpartition("/")[2].partition("-")
    return TableVersion(int(number), label, path)
