"""Run configuration: dates and business rules. The library never reads the system clock."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date

from caskline.functions.dates import DateRange


@dataclass(frozen=True)
class PurchasingPolicy:
    """Parameters for measuring demand and setting target stock levels."""

    target_weeks: int = 16
    """Target weeks of stock cover after a reorder."""
    order_size_weeks: int = 16
    """Lookback window, in weeks, for profiling line quantities."""
    account_weeks: int = 12
    """Lookback window, in weeks, for counting key-account and chain orders."""
    bill_back_desk: str = "Bill Back"
    """Salesperson name substring that identifies rebate lines, which do not reflect order sizes."""
    house_desk: str = "House Account"
    """Salesperson name substring that identifies house sales, which do not count as account demand."""
    chain_name: str = "quillmarket"
    """Case-insensitive name substring that identifies stores of the main retail chain."""
    priority_weights: tuple[float, float, float, float] = (0.25, 0.25, 0.25, 0.25)
    """Priority score weights for order frequency, key-account lines, account sprawl and stock cover."""


@dataclass(frozen=True)
class SegmentPolicy:
    """Parameters for customer segmentation and segment-based product scoring."""

    first_year: int = 2025
    count: int = 5
    seed: int = 42
    largest_count: int = 10
    """Maximum number of segments evaluated for the elbow curve, which starts at one."""
    weights: tuple[int, ...] = (5, 10, 4, 6, 3)
    """Revenue weight for each segment, ordered from highest to lowest spend."""
    keep_from: float = 4
    reduce_from: float = 1


@dataclass(frozen=True)
class ForecastPolicy:
    """Parameters for the forecast period, training history and backtests."""

    first_year: int = 2022
    """First year of the product series. Revenue series use the full history."""
    year: int = 2025
    horizon: int = 52
    """Number of weeks to forecast after the last week of each series."""
    backtest_weeks: int = 13
    backtest_cutoffs: int = 4


@dataclass(frozen=True)
class Settings:
    """All parameters that a report depends on, apart from its input files.

    The claim period and the policy years are set independently; only the CLI derives them from ``as_of``.
    """

    as_of: date = date(2025, 8, 6)
    claim_period: DateRange = DateRange(date(2025, 6, 1), date(2025, 6, 30))
    purchasing: PurchasingPolicy = PurchasingPolicy()
    segments: SegmentPolicy = SegmentPolicy()
    forecast: ForecastPolicy = ForecastPolicy()


DEFAULTS = Settings()


def hash_settings(*values: object) -> str:
    """Return a short hash of the given settings, used to check whether earlier results used the same ones."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:12]
