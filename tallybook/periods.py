"""The reporting calendar: six overlapping periods, all derived from one report date.

No result in the library depends on the system clock, so any past report can be reproduced.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

DAY = timedelta(days=1)

# Defaults for the built-in queries: the date and UTC time of the extract they describe, and the start of its history.
DEFAULT_REPORT_DATE = date(2026, 6, 18)
DEFAULT_EXTRACT_TIME = datetime(2026, 6, 18, 19)
DEFAULT_HISTORY_START = date(2023, 1, 1)

PERIOD_NAMES = ("yesterday", "mtd", "prev_full", "prev_same", "ytd", "lifetime")

# Hardcoded so that labels are in English regardless of the process locale.
_MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def month_name(day: date) -> str:
    return _MONTH_NAMES[day.month - 1]


def month_number(day: date) -> int:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return day.year * 12 + day.month - 1


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is ``month_offset`` months after the month of ``day``."""
    year, month = divmod(month_number(day) + month_offset, 12)
    return date(year, month + 1, 1)


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from the month of ``start_date`` through the month of ``end_date``."""
    return [
        month_start(start_date, offset)
        for offset in range(month_number(end_date) - month_number(start_date) + 1)
    ]


def same_day_each_month(start_date: date, end_date: date) -> list[date]:
    """Return one date per month in the range, on the same day of the month as ``end_date``, clamped to month end."""
    return [
        min(start + (end_date.day - 1) * DAY, month_start(start, 1) - DAY)
        for start in month_starts(start_date, end_date)
    ]


@dataclass(frozen=True)
class Period:
    """An inclusive range of local dates; empty when ``start`` is after ``end``.

    ``averaged`` periods span many months, so their rates use the mean of the month-start
    populations as the denominator instead of the population at the start of the period.
    """

    name: str
    start: date
    end: date
    averaged: bool = False

    @property
    def days(self) -> int:
        return max(0, (self.end - self.start).days + 1)

    @property
    def label(self) -> str:
        """The range in short form: 'Jun 7', 'Jun 1–7' or 'May 15–Jun 7'."""
        start_label = f"{month_name(self.start)} {self.start.day}"
        if self.start == self.end:
            return start_label
        same_month = month_number(self.start) == month_number(self.end)
        end_month_prefix = "" if same_month else f"{month_name(self.end)} "
        return f"{start_label}–{end_month_prefix}{self.end.day}"


@dataclass(frozen=True)
class Calendar:
    """The dates and reporting periods for one report.

    Attributes:
        today: The report date. Its data is incomplete, so periods end the day before.
        history_start: The start of daily and month-end time series. It does not affect the periods.
    """

    today: date
    history_start: date = DEFAULT_HISTORY_START

    @property
    def yesterday(self) -> date:
        return self.today - DAY

    @property
    def month_start(self) -> date:
        return month_start(self.today)

    @property
    def year_start(self) -> date:
        return date(self.today.year, 1, 1)

    @property
    def periods(self) -> tuple[Period, ...]:
        """The six periods. ``prev_same`` matches the month-to-date length, even if it runs past a shorter month's end."""
        prev_month_start = month_start(self.today, -1)
        return (
            Period("yesterday", self.yesterday, self.yesterday),
            Period("mtd", self.month_start, self.yesterday),
            Period("prev_full", prev_month_start, self.month_start - DAY),
            Period(
                "prev_same",
                prev_month_start,
                prev_month_start + (self.yesterday.day - 1) * DAY,
            ),
            Period("ytd", self.year_start, self.yesterday, averaged=True),
            Period("lifetime", date.min, self.yesterday, averaged=True),
        )

    def period(self, name: str) -> Period:
        return self.periods[PERIOD_NAMES.index(name)]
