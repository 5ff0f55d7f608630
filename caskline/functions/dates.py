"""Reporting periods and date helpers. Weeks run from Monday to Sunday."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK = timedelta(weeks=1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. Null dates never match a range."""

    start: date = date.min
    end: date = date.max

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def trailing_days(cls, as_of: date, days: int) -> DateRange:
        return cls(as_of - timedelta(days=days - 1), as_of)

    @classmethod
    def trailing_weeks(cls, as_of: date, weeks: int) -> DateRange:
        return cls.trailing_days(as_of, 7 * weeks)

    @classmethod
    def month_to_date(cls, as_of: date) -> DateRange:
        return cls(as_of.replace(day=1), as_of)

    @classmethod
    def year_to_date(cls, as_of: date) -> DateRange:
        return cls(date(as_of.year, 1, 1), as_of)

    @classmethod
    def calendar_year(cls, year: int) -> DateRange:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def since_year(cls, year: int) -> DateRange:
        return cls(start=date(year, 1, 1))

    @property
    def weeks(self) -> float:
        return ((self.end - self.start).days + 1) / 7

    def year_earlier(self) -> DateRange:
        """Return the same range one year earlier. 29 February maps to the 28th."""
        return DateRange(_subtract_year(self.start), _subtract_year(self.end))

    def sundays(self) -> list[date]:
        first_sunday = get_week_end(self.start)
        return [
            first_sunday + week * WEEK
            for week in range((self.end - first_sunday).days // 7 + 1)
        ]

    def contains(self, name: str = "invoice_date") -> Column:
        """Build a range predicate from date literals, which Spark can push down to typed Parquet."""
        bounds = []
        if self.start > date.min:
            bounds.append(f"{name} >= DATE '{self.start}'")
        if self.end < date.max:
            bounds.append(f"{name} <= DATE '{self.end}'")
        return F.expr(" AND ".join(bounds) or f"{name} IS NOT NULL")


def get_week_end(day: date) -> date:
    """Return the Sunday that ends the week containing ``day``."""
    return day + timedelta(days=6 - day.weekday())


def get_last_full_week_end(as_of: date) -> date:
    """Return the latest Sunday on or before ``as_of``."""
    return get_week_end(as_of - timedelta(days=6))


def week_ending(name: str = "invoice_date") -> Column:
    """Return the week-ending Sunday for each date."""
    return F.expr(f"next_day(date_sub({name}, 1), 'SUN')")


def month_start(name: str = "invoice_date") -> Column:
    """Truncate each date to the first day of its month."""
    return F.trunc(name, "month")


def days_before(as_of: date, date_expr: str) -> Column:
    """Return the number of days from the SQL expression ``date_expr`` to ``as_of``; negative for later dates."""
    return F.expr(f"datediff(DATE '{as_of}', {date_expr})")


def _subtract_year(day: date) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)
