"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every reader resolves it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_file_metadata(spark: SparkSession, pattern: str) -> list[str]:
    """List the path, size and modification time of each glob match and its contents, up to two levels deep."""
    entries = []
    for depth in range(3):
        fs, hadoop_path = _get_filesystem_and_path(spark, pattern + "/*" * depth)
        # Fetch the listing as one string, which takes a single Py4J call regardless of the number of files.
        listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            fs.globStatus(hadoop_path)
        )
        entries += re.findall(r"\b(?:path|length|modification_time)=[^;]*", listing)
        if "isDirectory=true" not in listing:
            break
    return entries


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directories. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the files and checkpoints that ``df`` reads, without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRDD" and leaf.rdd().isCheckpointed():
            fs, hadoop_path = _get_filesystem_and_path(
                df.sparkSession, leaf.rdd().getCheckpointFile().get()
            )
            total_bytes += fs.getContentSummary(hadoop_path).getLength()
        else:
            total_bytes += int(str(leaf.computeStats().sizeInBytes()))
    return total_bytes


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark config size value, such as ``10MB``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
