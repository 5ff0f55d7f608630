"""Run all publishing jobs in dependency order, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.filesystem import create_marker, exists
from caskline.functions.dates import DateRange
from caskline.operators.sales import get_scorecard_periods
from caskline.operators.subtotals import compute_line_subtotals
from caskline.plans.allowances import reports as allowances
from caskline.plans.forecasts import reports as forecasts
from caskline.plans.inputs import Inputs, Source
from caskline.plans.invoices import reports as invoices
from caskline.plans.purchasing import reports as purchasing
from caskline.plans.sales import reports as sales
from caskline.plans.segments import reports as segments
from caskline.plans.stock import reports as stock
from caskline.schemas import INPUT_SCHEMAS
from caskline.session import memoize, run_concurrently
from caskline.settings import DEFAULTS, Settings, hash_settings
from caskline.sources.editions import SUCCESS_MARKER, TableVersion
from caskline.sources.outputs import OutputStore, OutputTarget

log = logging.getLogger(__name__)

RUNS_DIR = "runs"


class Job(NamedTuple):
    """A publish function and the output whose row count is reported after the run."""

    name: str
    publish: Callable[[SparkSession, Inputs, Settings, OutputStore], DataFrame]
    output: str
    shares: tuple[str, ...] = ()
    """Keys of the ``_build_lazy_shared_results`` entries passed to ``publish`` as keyword arguments."""


CLEANING_JOB = Job(
    "clean_invoice_lines", invoices.clean_invoice_lines, invoices.TYPED_HISTORY_TABLE
)

# Jobs within a stage run concurrently. The listing depends on the vendor register, and the last stage on the listing.
# Later stages read the typed invoice history written by the first stage.
STAGES = (
    (
        CLEANING_JOB,
        Job(
            "consolidate_invoice_exports",
            invoices.consolidate_invoice_exports,
            invoices.CONSOLIDATED_EXPORTS_FILE,
        ),
        Job(
            "vendor_status_register",
            purchasing.vendor_status_register,
            purchasing.REGISTER_FILE,
        ),
    ),
    (
        Job(
            "purchase_report",
            partial(purchasing.purchase_report, merge_register=False),
            purchasing.LISTING_FILE,
        ),
        Job(
            "customer_segmentation",
            segments.customer_segmentation,
            segments.CUSTOMER_SEGMENTS_FILE,
            ("fitted",),
        ),
        Job(
            "sales_invoice_fact",
            sales.sales_invoice_fact,
            sales.SALES_TABLE,
            ("subtotals",),
        ),
        Job(
            "customer_sales_report",
            sales.customer_sales_report,
            sales.SCORECARD_TABLE,
            ("subtotals",),
        ),
        Job(
            "inventory_audit_sheet", stock.inventory_audit_sheet, stock.INVENTORY_TABLE
        ),
        Job(
            "revenue_forecast_report",
            forecasts.revenue_forecast_report,
            forecasts.REVENUE_FORECAST_TABLE,
            ("subtotals",),
        ),
    ),
    (
        Job(
            "allowance_claim_report",
            allowances.allowance_claim_report,
            allowances.CLAIMS_FILE,
        ),
        Job(
            "scored_product_listing",
            segments.scored_product_listing,
            segments.SCORED_LISTING_FILE,
            ("fitted",),
        ),
        Job(
            "part_forecast_report",
            forecasts.part_forecast_report,
            forecasts.PART_FORECAST_TABLE,
        ),
    ),
)


def back_office_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: OutputTarget = None,
) -> DataFrame:
    """Publish every report and return the row count read back from each job's output.

    All inputs are validated before any job starts. If the previous run for this target was interrupted and had
    the same inputs and settings, its completed jobs are skipped.
    """
    inputs, outputs = Inputs.of(spark, source, *INPUT_SCHEMAS), OutputStore.of(
        spark, target
    )
    run = _start_or_resume_run(inputs, settings, outputs)
    shared_results: dict[str, Callable[[], object]] = {}

    def run_job_if_pending(job: Job, job_inputs: Inputs) -> None:
        marker_path = f"{run.path}/{job.name}"
        if exists(spark, marker_path):
            log.info("Skipping %s, which run %d has finished", job.name, run.number)
            return
        job.publish(
            spark,
            job_inputs,
            settings,
            outputs,
            **{name: shared_results[name]() for name in job.shares},
        )
        create_marker(spark, marker_path)
        log.info("Published %s", job.name)

    for stage in STAGES:
        run_concurrently(
            spark, [partial(run_job_if_pending, job, inputs) for job in stage]
        )
        if CLEANING_JOB in stage:
            inputs = inputs.with_history(
                invoices.read_typed_history(outputs), is_copy=True
            )
            shared_results = _build_lazy_shared_results(inputs, settings)
    create_marker(spark, f"{run.path}/{SUCCESS_MARKER}")

    def count_output_rows(job: Job) -> DataFrame:
        return outputs.read(job.output).agg(
            F.lit(job.name).alias("job"), F.count("*").alias("row_count")
        )

    report_jobs = [job for stage in STAGES for job in stage if job is not CLEANING_JOB]
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(count_output_rows, job) for job in report_jobs]
        ),
    )


def _build_lazy_shared_results(
    inputs: Inputs, settings: Settings
) -> dict[str, Callable[[], object]]:
    """Return memoized getters for results shared by jobs, so a resumed run computes only what pending jobs need."""
    years, months = get_scorecard_periods(settings.as_of)
    periods = [
        *years.values(),
        *months.values(),
        DateRange.since_year(settings.segments.first_year),
    ]
    get_subtotals = memoize(lambda: compute_line_subtotals(inputs.lines, periods))
    get_fitted_segments = memoize(
        lambda: segments.fit_segments(
            inputs.with_history(get_subtotals().by_account), settings
        )
    )
    return {"subtotals": get_subtotals, "fitted": get_fitted_segments}


def _start_or_resume_run(
    inputs: Inputs, settings: Settings, outputs: OutputStore
) -> TableVersion:
    """Return the versioned directory for job completion markers, reusing the latest one if that run can be resumed."""
    fingerprint = hash_settings(inputs.version(*INPUT_SCHEMAS), settings)
    runs = outputs.editions(RUNS_DIR)
    latest_run = max(runs.started(), default=None)
    if latest_run and latest_run.label == fingerprint and latest_run != runs.current():
        return latest_run
    run = runs.upcoming(fingerprint)
    create_marker(outputs.spark, f"{run.path}/_STARTED")
    return run
