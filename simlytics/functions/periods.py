"""The reporting month of a daily run.

A run on ``as_of`` reports the day before, ``snapshot_date``; the reporting
month is the calendar month of that day.  Comparing whole dates rather than
bare month numbers keeps December-to-January cycles, and reporting the day
before keeps the run on the 1st inside the finished month.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after the month of ``d``."""
    k = d.year * 12 + (d.month - 1) + n
    return dt.date(k // 12, k % 12 + 1, 1)


@dataclass(frozen=True)
class ReportingPeriod:
    as_of: dt.date

    @property
    def snapshot_date(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    @property
    def month_start(self) -> dt.date:
        return self.snapshot_date.replace(day=1)

    @property
    def month_end(self) -> dt.date:
        s = self.snapshot_date
        return s.replace(day=self.days_in_month)

    @property
    def days_in_month(self) -> int:
        s = self.snapshot_date
        return calendar.monthrange(s.year, s.month)[1]

    @property
    def prev_month_start(self) -> dt.date:
        return add_months(self.month_start, -1)

    @property
    def next_month_start(self) -> dt.date:
        return add_months(self.month_start, 1)

    @property
    def month_after_next_start(self) -> dt.date:
        return add_months(self.month_start, 2)

    @property
    def live_date(self) -> dt.date:
        """Date a cohort must span to count as live: the run date, or the day
        before when the run falls on the 1st (the finished month's last day)."""
        return self.snapshot_date if self.as_of.day == 1 else self.as_of


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period(as_of: dt.date | str) -> ReportingPeriod:
    return ReportingPeriod(as_date(as_of))
