"""Fit an additive model to each of any number of weekly time series.

Spark aggregates the lines to weekly totals and packs each series into one row. Tasks then process these
rows in Arrow batches, so Python is invoked once per batch rather than once per series.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from caskline.functions.dates import DateRange
from caskline.operators import additive_model
from caskline.operators.series import pack_series

MIN_SERIES_WEEKS = 2
ALL_WEEKS = DateRange()

_COMPONENTS = ("trend", "yearly", "half_width")
_DateBounds = tuple[np.datetime64, np.datetime64]

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(additive_model)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forecast_series(
    weekly: DataFrame,
    keys: Sequence[str],
    horizon: int,
    output_period: DateRange = ALL_WEEKS,
    judged: DateRange | None = None,
) -> DataFrame:
    """Predict every historical week of each series, plus ``horizon`` weeks after its last observation.

    ``weekly`` has one row per ``keys`` and week; gaps within a series are filled with 0, and single-week
    series are skipped. Only weeks within ``output_period`` are returned. ``y`` is the actual value, null for
    future weeks; ``yhat`` is ``trend`` plus ``yearly``, between ``yhat_lower`` and ``yhat_upper``. For unit
    sales, ``judged`` sets an optional evaluation period in which no fit may be worse than its series' mean.
    """
    series = pack_series(weekly, keys).filter(f"size(weeks) >= {MIN_SERIES_WEEKS}")
    schema = StructType(
        [StructField(name, weekly.schema[name].dataType) for name in (*keys, "ds", "y")]
        + [StructField(name, DoubleType()) for name in _COMPONENTS]
    )
    date_bounds = {
        "kept": _to_date_bounds(output_period),
        "judged": judged and _to_date_bounds(judged),
    }
    predict = partial(_predict_batches, keys=list(keys), horizon=horizon, **date_bounds)
    return series.mapInArrow(predict, schema).selectExpr(
        *keys,
        "ds",
        "y",
        "trend + yearly AS yhat",
        "trend + yearly - half_width AS yhat_lower",
        "trend + yearly + half_width AS yhat_upper",
        "trend",
        "yearly",
    )


def _predict_batches(
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    horizon: int,
    kept: _DateBounds,
    judged: _DateBounds | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weeks = batch["weeks"]
        dates = _to_numpy_dates(weeks.values.field("ds"))
        offsets = weeks.offsets.to_numpy()
        start_dates = dates[offsets[:-1]]
        lengths = (dates[offsets[1:] - 1] - start_dates).astype(int) // 7 + 1
        end_dates = start_dates + 7 * (lengths + horizon - 1)
        overlaps_output = (start_dates <= kept[1]) & (end_dates >= kept[0])
        for length in np.unique(lengths[overlaps_output]):
            indices = np.flatnonzero(overlaps_output & (lengths == length))
            date_grid = start_dates[indices, None] + 7 * np.arange(length + horizon)
            yield _predict_block(
                batch.take(indices), keys, date_grid, horizon, kept, judged
            )


def _predict_block(
    block: pa.RecordBatch,
    keys: list[str],
    date_grid: np.ndarray,
    horizon: int,
    kept: _DateBounds,
    judged: _DateBounds | None,
) -> pa.RecordBatch:
    """Predict a block of equal-length series. ``date_grid`` holds the date of each series' past and future weeks."""
    history_length = date_grid.shape[1] - horizon
    observations = block["weeks"].flatten()
    observed_values = observations.field("y")
    series_indices = block["weeks"].value_parent_indices().to_numpy()
    week_indices = (
        _to_numpy_dates(observations.field("ds")) - date_grid[series_indices, 0]
    ).astype(int) // 7

    # Each week indexes its observed value, or one of two appended sentinels: zero for gaps, null for future weeks.
    actuals = pa.concat_arrays(
        [observed_values, pa.array([0, None], observed_values.type)]
    )
    value_indices = np.full(date_grid.shape, len(observed_values))
    value_indices[:, history_length:] += 1
    value_indices[series_indices, week_indices] = np.arange(len(observed_values))

    history = actuals.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)[
        value_indices[:, :history_length]
    ]
    trend, yearly, half_width = additive_model.fit_and_predict(history, horizon)
    if judged:
        trend, yearly = additive_model.shrink_to_mean(
            history,
            trend,
            yearly,
            _is_within_bounds(date_grid[:, :history_length], judged),
        )
    output_mask = _is_within_bounds(date_grid, kept)
    output_series_indices = np.nonzero(output_mask)[0]
    return pa.RecordBatch.from_pydict(
        {
            **{key: block[key].take(output_series_indices) for key in keys},
            "ds": date_grid[output_mask],
            "y": actuals.take(value_indices[output_mask]),
            **{
                name: values[output_mask]
                for name, values in zip(_COMPONENTS, (trend, yearly, half_width))
            },
        }
    )


def _to_numpy_dates(dates: pa.Array) -> np.ndarray:
    return dates.to_numpy(zero_copy_only=False)


def _to_date_bounds(period: DateRange) -> _DateBounds:
    return np.datetime64(period.start), np.datetime64(period.end)


def _is_within_bounds(dates: np.ndarray, bounds: _DateBounds) -> np.ndarray:
    return (dates >= bounds[0]) & (dates <= bounds[1])
