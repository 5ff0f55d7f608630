"""Command-line interface for running any report or job on an input directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from caskline.functions.dates import DateRange
from caskline.plans import back_office, live
from caskline.plans.allowances import reports as allowances
from caskline.plans.forecasts import reports as forecasts
from caskline.plans.inputs import Inputs
from caskline.plans.invoices import reports as invoices
from caskline.plans.purchasing import reports as purchasing
from caskline.plans.sales import reports as sales
from caskline.plans.segments import reports as segments
from caskline.plans.stock import reports as stock
from caskline.schemas import INPUT_SCHEMAS, InputError
from caskline.session import build_session
from caskline.settings import DEFAULTS, Settings
from caskline.sources.outputs import JdbcConfig, OutputStore
from caskline.streaming.live import StreamingReport

log = logging.getLogger(__name__)

# A report is any public function in these modules whose first two parameters are ``spark`` and ``source``.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        back_office,
        invoices,
        purchasing,
        sales,
        stock,
        allowances,
        segments,
        forecasts,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
LIVE_REPORTS: dict[str, Callable[..., StreamingReport]] = {
    name: function
    for name, function in inspect.getmembers(live, inspect.isfunction)
    if name.startswith("live_")
}
# Readers for the invoice histories that jobs write to the output directory. Any report can use one as input.
HISTORIES: dict[str, Callable[[OutputStore], DataFrame]] = {
    "typed": invoices.read_typed_history,
    "accepted": invoices.read_accepted_lines,
    "merged": invoices.read_merged_history,
    "consolidated": invoices.read_consolidated_history,
    "ingested": live.read_ingested_history,
}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested report."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if (options.report in LIVE_REPORTS) != bool(options.inbox):
        parser.error("--inbox is needed for live reports, and only for them")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caskline").setLevel(logging.INFO)

    spark = build_session()
    inputs = Inputs(spark, options.input, dict(options.path))
    outputs = OutputStore(
        spark, options.output, options.table_prefix, _build_database(options)
    )
    try:
        if options.history:
            inputs = inputs.with_history(HISTORIES[options.history](outputs))
        run = _run_streaming if options.inbox else _run_batch
        run(options, inputs, build_settings(options), outputs)
    except (InputError, FileNotFoundError) as error:
        parser.exit(1, f"{error}\n")
    log.info("%s is published in %s", options.report, options.output)


def _run_batch(
    options: argparse.Namespace,
    inputs: Inputs,
    settings: Settings,
    outputs: OutputStore,
) -> None:
    """Run a batch report and write it to ``<report>.csv``. Jobs, which take a ``target``, write their own outputs."""
    report = REPORTS[options.report]
    if "target" in inspect.signature(report).parameters:
        report(inputs.spark, inputs, settings, outputs)
    else:
        outputs.replace(f"{options.report}.csv", report(inputs.spark, inputs, settings))


def _run_streaming(
    options: argparse.Namespace,
    inputs: Inputs,
    settings: Settings,
    outputs: OutputStore,
) -> None:
    """Run a streaming report continuously, or process the available files and write a table named after the report."""
    # Late data is never dropped, so state grows without bound. Default to RocksDB so executor memory does not limit it.
    inputs.spark.conf.set(
        _STATE_STORE_PROVIDER_KEY,
        inputs.spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    )
    report = LIVE_REPORTS[options.report](options.inbox, inputs, settings, outputs)
    if options.every:
        report.start(processingTime=f"{options.every} seconds").awaitTermination()
    else:
        outputs.replace_table(options.report, report.catch_up())


def build_settings(options: argparse.Namespace) -> Settings:
    """Build settings from the parsed options. Default years and the default claim period derive from the as-of date."""
    as_of = options.as_of
    last_month = DateRange.month_to_date(as_of.replace(day=1) - timedelta(days=1))
    return Settings(
        as_of=as_of,
        claim_period=(
            DateRange(*options.claim_period) if options.claim_period else last_month
        ),
        purchasing=replace(
            DEFAULTS.purchasing,
            target_weeks=options.target_weeks,
            chain_name=options.chain_name,
        ),
        segments=replace(
            DEFAULTS.segments,
            first_year=options.segment_from or as_of.year,
            count=options.segments,
            seed=options.seed,
            weights=tuple(options.segment_weights),
        ),
        forecast=replace(
            DEFAULTS.forecast,
            first_year=options.history_from,
            year=options.forecast_year or as_of.year,
            horizon=options.horizon,
        ),
    )


def _build_database(options: argparse.Namespace) -> JdbcConfig | None:
    if not options.jdbc_url:
        return None
    lines = (
        Path(options.jdbc_properties).read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    pairs = [
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    ]
    return JdbcConfig(
        options.jdbc_url, {name.strip(): value.strip() for name, value in pairs}
    )


def _parse_input_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in INPUT_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected INPUT=PATH, where INPUT is one of {', '.join(INPUT_SCHEMAS)}"
        )
    return name, path


def build_parser() -> argparse.ArgumentParser:
    reports = REPORTS | LIVE_REPORTS
    report_help = "\n".join(
        f"  {name:33}{inspect.getdoc(report).splitlines()[0]}"
        for name, report in reports.items()
    )
    parser = argparse.ArgumentParser(
        prog="caskline",
        epilog=f"reports:\n{report_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    iso_date = date.fromisoformat
    purchasing_cfg = DEFAULTS.purchasing
    segment_cfg = DEFAULTS.segments
    forecast_cfg = DEFAULTS.forecast

    add = parser.add_argument
    add("report", choices=reports, metavar="REPORT", help="one of the reports below")
    add("--input", required=True, help="folder of the input files")
    add("--output", required=True, help="folder to publish to")
    add("--as-of", required=True, type=iso_date, help="report date, as YYYY-MM-DD")
    add(
        "--path",
        action="append",
        default=[],
        type=_parse_input_path,
        metavar="INPUT=PATH",
        help="an input kept elsewhere",
    )
    add(
        "--history",
        choices=HISTORIES,
        help="instead of invoice_lines, read a history from the output folder",
    )
    add(
        "--typed-history",
        action="store_const",
        dest="history",
        const="typed",
        help="short for --history typed",
    )

    add = parser.add_argument_group("live reports").add_argument
    add("--inbox", help="folder in which new files arrive")
    add(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep watching, instead of stopping once caught up",
    )

    add = parser.add_argument_group("tables").add_argument
    add(
        "--table-prefix",
        default="",
        help="put before every table name, for instance a schema",
    )
    add("--jdbc-url", help="publish tables to this database instead of the catalog")
    add(
        "--jdbc-properties",
        metavar="FILE",
        help="lines of name=value, such as user and password",
    )

    add = parser.add_argument_group("business rules").add_argument
    add(
        "--claim-period",
        nargs=2,
        type=iso_date,
        metavar=("START", "END"),
        help="default: the last full month",
    )
    add(
        "--target-weeks",
        type=int,
        default=purchasing_cfg.target_weeks,
        help="cover to order up to (%(default)s)",
    )
    add(
        "--chain-name",
        default=purchasing_cfg.chain_name,
        help="text in the names of the main chain's stores",
    )
    add(
        "--segments",
        type=int,
        default=segment_cfg.count,
        help="number of customer segments (%(default)s)",
    )
    add(
        "--segment-weights",
        type=int,
        nargs="+",
        default=segment_cfg.weights,
        help="from the highest spenders down",
    )
    add(
        "--segment-from",
        type=int,
        metavar="YEAR",
        help="first year of sales to segment on (the as-of year)",
    )
    add(
        "--seed",
        type=int,
        default=segment_cfg.seed,
        help="seed of the segmentation (%(default)s)",
    )
    add(
        "--history-from",
        type=int,
        default=forecast_cfg.first_year,
        metavar="YEAR",
        help="start of product series",
    )
    add(
        "--forecast-year",
        type=int,
        metavar="YEAR",
        help="year to forecast (the as-of year)",
    )
    add(
        "--horizon",
        type=int,
        default=forecast_cfg.horizon,
        help="weeks to predict ahead (%(default)s)",
    )
    return parser
