"""Incrementally ingest export files, appending their lines to the invoice history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caskline.operators.exports import INVOICE_HEADERS, parse_export_rows
from caskline.sources.blocks import with_block_metadata
from caskline.sources.outputs import OutputStore
from caskline.sources.text import add_line_numbers
from caskline.streaming.live import NO_FILE_AGE_LIMIT_OPTIONS, StreamingReport

INGESTED_EXPORTS = "live/exports"
_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{column} string" for column in INVOICE_HEADERS
)


def ingest_exports(
    input_dir: str, outputs: OutputStore, files_per_batch: int = 1000
) -> StreamingReport:
    """Build a stream that ingests each new file in ``input_dir`` exactly once.

    Each micro-batch is written as a version labeled with its batch ID, so replayed batches are skipped.
    Files must appear atomically, for example by being written under a dot-prefixed name and then renamed.
    """
    spark = outputs.spark
    version_store = outputs.editions(INGESTED_EXPORTS)
    reader = spark.readStream.options(
        **NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    stream_df = with_block_metadata(
        reader.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if all(version.label != label for version in version_store.complete()):
            version_store.add(
                parse_export_rows(add_line_numbers(batch_df, input_dir)).write.format(
                    "parquet"
                ),
                label,
            )

    return StreamingReport(
        outputs,
        INGESTED_EXPORTS,
        stream_df,
        write_batch,
        lambda: read_ingested_exports(outputs),
    )


def read_ingested_exports(outputs: OutputStore) -> DataFrame:
    """Read all lines committed by ``ingest_exports``."""
    versions = outputs.editions(INGESTED_EXPORTS).complete()
    return outputs.spark.read.schema(_SCHEMA).parquet(
        *[version.path for version in versions]
    )
