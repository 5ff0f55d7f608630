"""Jobs that build the invoice history and report on its data quality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caskline.functions.dates import month_start
from caskline.operators import cleaning, exports, history, quality
from caskline.operators.selection import value_counts
from caskline.plans.inputs import Inputs, Source
from caskline.schemas import INVOICE_LINES
from caskline.session import materialize, run_concurrently, override_spark_conf
from caskline.settings import DEFAULTS, Settings
from caskline.sources.keyed_table import MergeOnReadTable
from caskline.sources.outputs import OutputStore, OutputTarget
from caskline.sources.tables import repartition_if_small
from caskline.sources.text import read_delimited

log = logging.getLogger(__name__)

CONSOLIDATED_EXPORTS_FILE = "consolidated_exports.tsv"
TYPED_HISTORY_TABLE = "typed_invoice_lines"
VALIDATED_HISTORY_TABLE = "checked_invoice_lines"
MERGED_HISTORY_TABLE = "merged_invoice_lines"
REJECTED_EXPORT_LINES_TABLE = "rejected_export_lines"

EXTRA_FIELDS_HEADER = "(FURTHER FIELDS)"

# Allow more concurrent writers than there are verdict partitions, so tasks can write without sorting.
_VALIDATED_HISTORY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
_TYPED_HISTORY_SETTINGS = {
    # Rebalancing cannot split a month's rows within one shuffle block, so sorting a task's rows by month would spill.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.parquet.compression.codec": "zstd",
}


def consolidate_invoice_exports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Union the export files into one TSV history, aligning columns by each file's header.

    The output keeps the original export headers, so it can serve as ``invoice_lines``. Its last column stores any
    extra named columns as JSON and is omitted from the returned DataFrame. Rows are neither parsed nor deduplicated.
    """
    export_rows = exports.parse_export_rows_with_extra_fields(
        Inputs.of(spark, source).raw("invoice_exports")
    )
    renamed = export_rows.toDF(
        "(EXPORT FILE)",
        "(EXPORT LINE)",
        *exports.INVOICE_HEADERS.values(),
        EXTRA_FIELDS_HEADER,
    )
    published = OutputStore.of(spark, target).replace(
        CONSOLIDATED_EXPORTS_FILE, renamed
    )
    log.info("Consolidated %d invoice lines", published.count())
    return published.toDF(*export_rows.columns).drop("further_fields")


def read_consolidated_history(outputs: OutputStore) -> DataFrame:
    """Read and parse the output of ``consolidate_invoice_exports``. An invoice in two exports appears twice."""
    return cleaning.parse_invoice_lines(
        read_delimited(
            outputs.spark,
            outputs.current(CONSOLIDATED_EXPORTS_FILE).path,
            INVOICE_LINES,
        )
    )


def export_file_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit each export before loading: header, ragged rows, date range and control total."""
    return exports.audit_exports(Inputs.of(spark, source).raw("invoice_exports"))


def upsert_invoice_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Upsert the exports into the stored history without double-counting overlaps or corrections.

    The first run initializes the table from ``invoice_lines``; each upsert writes only new or replaced invoices.
    Export lines without an invoice number go to a reject table. Returns one row per stored invoice.
    """
    inputs = Inputs.of(spark, source, "invoice_lines", "invoice_exports")
    outputs = OutputStore.of(spark, target)
    merge_exports(inputs, outputs)
    return history.summarize_invoices(_get_merged_table(outputs).read())


def merge_exports(inputs: Inputs, outputs: OutputStore) -> None:
    """Run the merge for ``upsert_invoice_history``. Interrupting or rerunning it never duplicates an invoice."""
    table = _get_merged_table(outputs)

    def initialize_history() -> None:
        if not table.exists():
            table.replace(history.build_initial_history(inputs.spread_lines))

    def parse_exports_and_write_rejects() -> DataFrame:
        rows = materialize(exports.parse_export_rows(inputs.raw("invoice_exports")))
        outputs.replace(
            REJECTED_EXPORT_LINES_TABLE, rows.filter("invoice_number IS NULL")
        )
        return rows

    _, export_rows = run_concurrently(
        inputs.spark, [initialize_history, parse_exports_and_write_rejects]
    )
    table.upsert(history.get_replacement_lines(table.read(), export_rows))


def read_merged_history(outputs: OutputStore) -> DataFrame:
    """Read the lines stored by ``upsert_invoice_history``, with global row numbers for use in reports."""
    table = _get_merged_table(outputs)
    if not table.exists():
        raise FileNotFoundError(f"No exports have been merged in {outputs.folder}")
    return history.assign_global_row_numbers(table.read())


def clean_invoice_lines(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Write the typed history partitioned by month, so downstream jobs avoid parsing and full scans."""
    lines = Inputs.of(spark, source).spread_lines.withColumn(
        cleaning.MONTH_PARTITION_COLUMN, month_start()
    )
    # Rebalancing keeps the file count per month low while splitting months that are too large for one task.
    rebalanced = lines.hint("rebalance", cleaning.MONTH_PARTITION_COLUMN)
    with override_spark_conf(spark, _TYPED_HISTORY_SETTINGS):
        stored = OutputStore.of(spark, target).replace(
            TYPED_HISTORY_TABLE, rebalanced, [cleaning.MONTH_PARTITION_COLUMN]
        )
    return stored.select("row_no", *cleaning.LINE_FIELDS)


def read_typed_history(outputs: OutputStore) -> DataFrame:
    """Read the lines stored by ``clean_invoice_lines``. Reports on them benefit from partition pruning by month."""
    return outputs.read(
        TYPED_HISTORY_TABLE,
        f"{cleaning.TYPED_LINE_SCHEMA}, {cleaning.MONTH_PARTITION_COLUMN} date",
    )


def enrich_invoice_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each merchandise line with its key-account flag and product attributes."""
    inputs = Inputs.of(spark, source, "invoice_lines", "customer_list", "stock_items")
    return cleaning.enrich_invoice_lines(inputs.lines, inputs.accounts, inputs.records)


def quarantine_invoice_lines(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Quarantine lines that reports would silently drop or miscount. Returns one row per line and reason.

    The ``verdict=accepted`` and ``verdict=quarantined`` partitions are written in a single pass to the same
    table version, so together they always contain each line exactly once.
    """
    validated = quality.validate_invoice_lines(
        repartition_if_small(Inputs.of(spark, source).raw("invoice_lines"), "row_no")
    )
    classified = validated.withColumn(
        "verdict", F.expr("IF(reasons IS NULL, 'accepted', 'quarantined')")
    )
    with override_spark_conf(spark, _VALIDATED_HISTORY_SETTINGS):
        stored = OutputStore.of(spark, target).replace(
            VALIDATED_HISTORY_TABLE, classified, ["verdict"]
        )
    violations = stored.filter("verdict = 'quarantined'").select(
        "row_no", F.explode("reasons").alias("reason")
    )
    log.info(
        "Quarantined lines by reason: %s",
        dict(value_counts(violations, "reason").collect()),
    )
    return violations


def read_accepted_lines(outputs: OutputStore) -> DataFrame:
    """Read the typed lines that passed every check in ``quarantine_invoice_lines``."""
    validated = outputs.read(
        VALIDATED_HISTORY_TABLE, f"{cleaning.TYPED_LINE_SCHEMA}, verdict string"
    )
    return validated.filter("verdict = 'accepted'").drop("verdict")


def read_quarantined_lines(outputs: OutputStore) -> DataFrame:
    """Read the lines rejected by ``quarantine_invoice_lines``, with their raw values and ``reasons``."""
    schema = f"stored {INVOICE_LINES.schema.simpleString()}, reasons array<string>, verdict string"
    return (
        outputs.read(VALIDATED_HISTORY_TABLE, schema)
        .filter("verdict = 'quarantined'")
        .select("stored.*", "reasons")
    )


def repeated_invoice_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate lines in the history and measure how much they inflate units and revenue."""
    return quality.find_duplicate_lines(Inputs.of(spark, source).spread_lines)


def part_code_policy_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the reports' totals, which differ in how they treat blank and non-numeric product codes."""
    return quality.compute_code_policy_totals(Inputs.of(spark, source).lines)


def key_integrity_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orphaned foreign keys and duplicate primary keys across all back-office files."""
    inputs = Inputs.of(spark, source, *quality.FOREIGN_KEY_TABLES)
    return quality.find_key_violations(
        {name: inputs.raw(name) for name in quality.FOREIGN_KEY_TABLES}
    )


def _get_merged_table(outputs: OutputStore) -> MergeOnReadTable:
    schema = StructType.fromDDL(history.STORED_LINE_SCHEMA)
    return MergeOnReadTable(
        outputs.editions(MERGED_HISTORY_TABLE),
        schema,
        ["invoice_number"],
        spread_by="row_no",
    )
