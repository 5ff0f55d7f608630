"""Update the weekly demand series incrementally, without reprocessing earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caskline.operators.series import compute_weekly_upserts, fill_missing_weeks
from caskline.operators.unit_forecast import build_demand_history
from caskline.settings import DEFAULTS, Settings
from caskline.sources.keyed_table import MergeOnReadTable
from caskline.sources.outputs import OutputStore
from caskline.streaming.live import StreamingReport

_SCHEMA = "part_code bigint, ds date, y bigint, change string, changed_by string"


def merge_load(
    lines: DataFrame, load_id: str, outputs: OutputStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new or late-arriving ``lines`` into the stored series, unless ``load_id`` has already been merged.

    Returns the stored series with a ``change`` column indicating how this load affected each week.
    """
    if not load_id:
        raise ValueError("A load needs a name, by which a repeated merge is recognized")
    table = _table(outputs, settings)
    if not table.has_load(load_id):
        new_demand = build_demand_history(lines, settings.forecast)
        if table.exists():
            upserts = compute_weekly_upserts(table.read(), new_demand, "part_code")
        else:
            upserts = fill_missing_weeks(new_demand, ["part_code"]).withColumn(
                "change", F.lit("inserted")
            )
        table.upsert(upserts.withColumn("changed_by", F.lit(load_id)), load=load_id)
    change_type = F.when(F.col("changed_by") == load_id, F.col("change")).otherwise(
        "unchanged"
    )
    return table.read().select("part_code", "ds", "y", change_type.alias("change"))


def stream_weekly_demand(
    lines: DataFrame, outputs: OutputStore, settings: Settings = DEFAULTS
) -> StreamingReport:
    """Maintain the weekly demand series by merging each micro-batch of ``lines`` as one load."""
    return StreamingReport(
        outputs,
        _get_output_name(settings),
        changes=lines.select("invoice_date", "part_code", "qty_sold"),
        store=lambda batch_df, batch_id: merge_load(
            batch_df, f"batch-{batch_id}", outputs, settings
        ),
        read=lambda: _table(outputs, settings).read().select("part_code", "ds", "y"),
    )


def _get_output_name(settings: Settings) -> str:
    return f"live/weekly_demand/from-{settings.forecast.first_year}"


def _table(outputs: OutputStore, settings: Settings) -> MergeOnReadTable:
    return MergeOnReadTable(
        outputs.editions(_get_output_name(settings)),
        StructType.fromDDL(_SCHEMA),
        ["part_code", "ds"],
    )
