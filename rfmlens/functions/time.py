"""Zone-less time literals and whole-period arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def ts(iso: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal built from an ISO string, never shifted by time zone."""
    return F.lit(iso).cast("timestamp_ntz")


def as_column(value: str | Column) -> Column:
    return ts(value) if isinstance(value, str) else value


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounded toward minus infinity, exact for long values."""
    exact_multiple = numerator - F.pmod(numerator, F.lit(divisor))
    return F.floor(exact_multiple / F.lit(divisor)).cast("long")


def ceil_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounded toward plus infinity, exact for long values."""
    return floor_div(numerator + F.lit(divisor - 1), divisor)


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when ``end`` is earlier).

    Subtracting two zone-less times gives a day-time interval on the wall clock, and its
    parts add up to the span.  ``timestamp_diff`` is not used: it reads zone-less times
    through the session time zone, which moves a wall time inside a daylight-saving gap
    by an hour.
    """
    span = end - start

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), span)

    return (
        part("DAY").cast("long") * F.lit(MICROS_PER_DAY)
        + part("HOUR").cast("long") * F.lit(MICROS_PER_HOUR)
        + part("MINUTE").cast("long") * F.lit(60_000_000)
        + (part("SECOND") * F.lit(1_000_000)).cast("long")
    )


def epoch_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the wall clock, whatever the session zone."""
    return micros_between(ts("1970-01-01 00:00:00"), ntz)


def whole_periods(start: Column, end: Column, period_micros: int) -> Column:
    """Number of whole elapsed periods from ``start`` to ``end``, rounded down.

    Counts elapsed time, not calendar boundaries: 17:00 to the next midnight is zero
    days.  Negative spans round toward minus infinity.
    """
    return floor_div(micros_between(start, end), period_micros)


def whole_days(start: Column, end: Column) -> Column:
    return whole_periods(start, end, MICROS_PER_DAY)


def whole_hours(start: Column, end: Column) -> Column:
    return whole_periods(start, end, MICROS_PER_HOUR)


def next_midnight(ts_col: Column) -> Column:
    """Midnight at the end of the calendar day of ``ts_col``, zone-less.

    Built from the date, because ``date_trunc`` returns a time in the session zone.
    """
    return F.date_add(F.to_date(ts_col), 1).cast("timestamp_ntz")


def month_start(ts_col: Column) -> Column:
    """Midnight at the start of the calendar month of ``ts_col``, zone-less."""
    return F.trunc(F.to_date(ts_col), "month").cast("timestamp_ntz")


def next_month_start(ts_col: Column) -> Column:
    """Midnight at the start of the month after the one of ``ts_col``, zone-less."""
    return F.add_months(F.trunc(F.to_date(ts_col), "month"), 1).cast("timestamp_ntz")
