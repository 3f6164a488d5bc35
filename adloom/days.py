"""Calendar day and date range utilities. All jobs are scheduled by day."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date


def parse_day(day: date | str) -> date:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` string. Dates are returned unchanged."""
    return day if isinstance(day, date) else date.fromisoformat(day)


def format_day(day: date) -> str:
    """Format a date as ``yyyyMMdd``, as used in tables and directory names."""
    return f"{day.year:04d}{day.month:02d}{day.day:02d}"


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching Spark's ``unix_date``."""
    return (day - date(1970, 1, 1)).days


def add_days(day: date, n_days: int) -> date:
    """Add ``n_days`` (which may be negative) to a date, clamping to ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + n_days, 1), date.max.toordinal()))


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def of(cls, first: date | str, last: date | str | None = None) -> DayRange:
        """Create a range from ``first`` to ``last``, or a single-day range if ``last`` is omitted."""
        days = cls(parse_day(first), parse_day(last or first))
        if not days:
            raise ValueError(f"{days.first} comes after {days.last}.")
        return days

    @classmethod
    def ending(cls, last: date, n_days: int) -> DayRange:
        """Create a range of ``n_days`` days ending on ``last``."""
        return cls(add_days(last, 1 - n_days), last)

    def moved(self, first: int = 0, last: int = 0) -> DayRange:
        """Return a new range with each bound shifted by the given number of days."""
        return DayRange(add_days(self.first, first), add_days(self.last, last))

    def __bool__(self) -> bool:
        return self.first <= self.last

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )


def parse_days(text: str) -> DayRange:
    """Parse a single day or a ``first:last`` range."""
    return DayRange.of(*text.split(":", 1))


ALL_DAYS = DayRange()
EMPTY_DAY_RANGE = DayRange(date.max, date.min)
