"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.days import to_epoch_day, format_day

_SECONDS_PER_DAY = 86_400


def partition_date() -> Column:
    """Build the partition date that jobs use from a log's ``year``, ``month`` and ``day`` columns."""
    return F.make_date(*(F.col(part).cast("int") for part in ("year", "month", "day")))


def key_to_date(date_key: Column) -> Column:
    """Parse a ``yyyyMMdd`` date key into a date."""
    parts = (date_key.substr(1, 4), date_key.substr(5, 2), date_key.substr(7, 2))
    return F.make_date(*(part.cast("int") for part in parts))


def date_to_key(date_col: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` date key."""
    return F.replace(date_col.cast("string"), F.lit("-"))


def date_literal(day: date) -> Column:
    """Create a literal date column."""
    return F.lit(day.isoformat()).cast("date")


def date_in_range(date_col: Column, days: Iterable[date]) -> Column:
    """Check whether a date is in ``days``."""
    return F.unix_date(date_col).isin([to_epoch_day(day) for day in days])


def date_key_in_range(date_key: Column, days: Iterable[date]) -> Column:
    """Check whether a ``yyyyMMdd`` date key matches one of ``days``."""
    return date_key.isin([format_day(day) for day in days])


def midnight_epoch(date_col: Column) -> Column:
    """Return the epoch seconds at 00:00 UTC on the given date."""
    return F.unix_date(date_col).cast("bigint") * _SECONDS_PER_DAY


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. Zero and negative values mean "unknown" and return null."""
    return F.when(
        seconds > 0,
        F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).try_cast("int")),
    )


def epoch_micros(time: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    elapsed = time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def calendar_features(time: Column) -> dict[str, Column]:
    """Extract an event's hour (``day_h``, 0 to 23) and day of week (``week_day``, 1 to 7, starting on Sunday)."""
    return {"day_h": F.hour(time), "week_day": F.dayofweek(time)}
