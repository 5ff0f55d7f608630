"""Building blocks for streaming reports: a change stream, a micro-batch writer and a persisted result."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caskline.operators.cleaning import parse_invoice_lines
from caskline.schemas import INVOICE_LINES
from caskline.sources.keyed_table import MergeOnReadTable
from caskline.sources.outputs import OutputStore

# By default, Spark ignores files modified more than a week before the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream parsed invoice lines from Parquet files in ``input_dir`` that have the ``invoice_lines`` schema."""
    reader = spark.readStream.schema(INVOICE_LINES.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return parse_invoice_lines(
        reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(
            input_dir, recursiveFileLookup=True
        )
    )


@dataclass(frozen=True)
class StreamingReport:
    """A streaming query that keeps a persisted result up to date.

    The checkpoint is stored next to the result and holds the offsets and aggregation state. On restart, Spark
    replays at most the last micro-batch, so ``store`` must be idempotent. There is no watermark because
    invoice lines can arrive years late and none may be dropped.
    """

    outputs: OutputStore
    name: str
    changes: DataFrame
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, **trigger_kwargs: object) -> StreamingQuery:
        """Start or resume the query, passing ``trigger_kwargs`` to ``DataStreamWriter.trigger``."""
        return (
            self.changes.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.outputs.folder}/{self.name}/_checkpoint"
            )
            .foreachBatch(self.store)
            .trigger(**trigger_kwargs)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, then stop and return the persisted result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def maintain_aggregate(
    outputs: OutputStore, name: str, agg_df: DataFrame, keys: Sequence[str]
) -> StreamingReport:
    """Build a report that upserts the updated groups of the streaming aggregate ``agg_df`` on each micro-batch."""
    table = MergeOnReadTable(outputs.editions(name), agg_df.schema, keys)
    return StreamingReport(
        outputs, name, agg_df, lambda batch_df, _: table.upsert(batch_df), table.read
    )


def maintain_derived_table(
    outputs: OutputStore,
    name: str,
    details: DataFrame,
    detail_keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    schema: str,
    keys: Sequence[str],
) -> StreamingReport:
    """Maintain a result that needs a second aggregation, since Spark cannot chain aggregations in update mode.

    The streaming aggregate ``details`` is persisted. After each micro-batch, ``derive`` is applied to all persisted
    detail rows for the affected ``keys``. Keys for which it returns no rows are deleted from the result.
    """
    details_table = MergeOnReadTable(
        outputs.editions(f"{name}/details"), details.schema, detail_keys
    )
    result_table = MergeOnReadTable(
        outputs.editions(name), StructType.fromDDL(schema), keys
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changed_keys_df = details_table.upsert(batch_df).select(*keys).distinct()
        result_table.upsert(
            derive(details_table.read().join(changed_keys_df, list(keys), "left_semi")),
            changed_keys_df,
        )

    return StreamingReport(outputs, name, details, upsert_batch, result_table.read)
