"""Report periods.

A period ``(as_of, days)`` spans from ``as_of - days`` 00:00:00 to ``as_of``
00:00:00 with **both** midnights included, so an event at exactly midnight is
in two consecutive daily reports while the rest of ``as_of`` itself is not.
Monthly reports are 30 trailing days, not calendar months.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY, WEEKLY, MONTHLY = 1, 7, 30


@dataclass(frozen=True)
class Period:
    as_of: dt.date
    days: int

    def __post_init__(self) -> None:
        if isinstance(self.as_of, dt.datetime):
            object.__setattr__(self, "as_of", self.as_of.date())
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))
        if int(self.days) < 1:
            raise ValueError(f"a report period needs at least one day, got {self.days}")
        object.__setattr__(self, "days", int(self.days))

    @property
    def start(self) -> dt.date:
        return period_bounds(self.as_of, self.days)[0]

    @property
    def label(self) -> str:
        return period_label(self.days)


def period_bounds(as_of: dt.date | dt.datetime, days: int) -> tuple[dt.date, dt.date]:
    """Start and end midnight of the ``days``-day period ending at ``as_of``."""
    end = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return end - dt.timedelta(days=days), end


def period_label(days: int) -> str:
    """Report name of a period length: Daily, Weekly, Monthly, else empty."""
    return {DAILY: "Daily", WEEKLY: "Weekly", MONTHLY: "Monthly"}.get(days, "")


def period_label_col(days: Column) -> Column:
    return (
        F.when(days == DAILY, "Daily")
        .when(days == WEEKLY, "Weekly")
        .when(days == MONTHLY, "Monthly")
        .otherwise("")
    )


def midnight(day: dt.date) -> Column:
    """A ``timestamp_ntz`` literal at 00:00:00 of ``day``; no time zone involved."""
    return F.lit(day).cast("timestamp_ntz")


def in_period(ts: Column, period: Period) -> Column:
    """Closed-interval predicate; null timestamps are out."""
    return ts.between(midnight(period.start), midnight(period.as_of))


def day_of(ts: Column) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(ts)


def at_midnight(ts: Column) -> Column:
    """True when ``ts`` is exactly 00:00:00.000000 of its day."""
    return ts == F.to_date(ts).cast("timestamp_ntz")
