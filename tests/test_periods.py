from datetime import date

import pytest

from tallybook.periods import Calendar, Period, month_start, month_starts


def bounds(today: str, name: str) -> tuple[str, str]:
    period = Calendar(date.fromisoformat(today)).period(name)
    return period.start.isoformat(), period.end.isoformat()


@pytest.mark.parametrize(
    ("today", "name", "expected"),
    [
        ("2026-06-18", "yesterday", ("2026-06-17", "2026-06-17")),
        ("2026-06-18", "prev_same", ("2026-05-01", "2026-05-17")),
        ("2026-03-31", "prev_same", ("2026-02-01", "2026-03-02")),
        ("2024-03-01", "prev_same", ("2024-02-01", "2024-02-29")),
        ("2026-01-01", "prev_full", ("2025-12-01", "2025-12-31")),
    ],
)
def test_period_bounds(today, name, expected):
    assert bounds(today, name) == expected


def test_mtd_and_ytd_are_empty_on_first_day_of_year():
    calendar = Calendar(date(2026, 1, 1))
    assert calendar.period("mtd").days == calendar.period("ytd").days == 0


@pytest.mark.parametrize(
    ("start", "end", "label"),
    [
        (date(2026, 6, 7), date(2026, 6, 7), "Jun 7"),
        (date(2026, 6, 1), date(2026, 6, 7), "Jun 1–7"),
        (date(2026, 5, 15), date(2026, 6, 7), "May 15–Jun 7"),
        (date(2025, 6, 1), date(2026, 6, 7), "Jun 1–Jun 7"),
    ],
)
def test_period_labels(start, end, label):
    assert Period("any", start, end).label == label


def test_month_helpers_handle_year_boundaries():
    assert month_start(date(2026, 1, 31), -1) == date(2025, 12, 1)
    assert month_starts(date(2025, 12, 9), date(2026, 1, 2)) == [
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]
    assert month_starts(date(2026, 1, 1), date(2025, 12, 31)) == []
