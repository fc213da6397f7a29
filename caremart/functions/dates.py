"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END_DATE = date(9999, 12, 31)


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE'{day.isoformat()}'")


def date_array(dates: Iterable[date]) -> Column:
    """Return an array literal of ``dates`` in ascending order."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"CAST(array({literals}) AS ARRAY<DATE>)")


def date_position(day: Column, dates: Iterable[date]) -> Column:
    """Return the 1-based position of ``day`` in the sorted ``dates``."""
    return F.array_position(date_array(dates), day).cast("int")


def next_date_in(day: Column, dates: Sequence[date]) -> Column:
    """Return the next date in ``dates``, or null if ``day`` is the latest. ``day`` must be in ``dates``."""
    return F.get(date_array(dates), date_position(day, dates))


def latest_date_on_or_before(day: Column, dates: Iterable[date]) -> Column:
    """Return the latest of ``dates`` on or before ``day``, or null if there is none."""
    return F.array_max(F.filter(date_array(dates), lambda candidate: candidate <= day))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` would shift the value by the system time zone offset."""
    return F.expr(f"TIMESTAMP_NTZ'{timestamp.isoformat(sep=' ')}'")


def date_key(day: Column) -> Column:
    """Return the date dimension key as a yyyymmdd integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
