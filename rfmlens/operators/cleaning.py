"""Line filters: the analysis window, identified customers and purchase lines.

Every filter tests stored columns directly (never an expression on them), so the
range, not-null and prefix tests reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.config import CANCEL_PREFIX, AnalysisWindow
from rfmlens.functions.time import as_column, ts


def in_window(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Lines with ``start <= invoice_ts <= end``, comparing full timestamps.

    Both bounds are inclusive instants: with an end of midnight, a line later that day is
    outside.  NULL times drop out; nothing else is filtered.
    """
    return lines.where(F.col("invoice_ts").between(ts(window.start), ts(window.end)))


def identified(lines: DataFrame) -> DataFrame:
    """Lines that carry a customer; guest checkouts drop out."""
    return lines.where(F.col("customer_id").isNotNull())


def is_cancellation(prefix: str = CANCEL_PREFIX) -> Column:
    """Whether the raw invoice number starts with the cancellation prefix (case-sensitive).

    NULL for a NULL invoice number.
    """
    return F.col("invoice_no").startswith(prefix)


def not_cancelled(lines: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Drop cancellations and lines without an invoice number (``NOT LIKE 'C%'``)."""
    return lines.where(F.col("invoice_no").isNotNull() & ~is_cancellation(prefix))


def identified_lines(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Window lines with a customer."""
    return identified(in_window(lines, window))


def purchase_lines(lines: DataFrame, window: AnalysisWindow, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """The clean purchase lines every metric is built on.

    In the window, with a customer, cancellations dropped rather than netted.  There is
    deliberately no sign filter: negative quantities or prices without the prefix stay,
    and so do NULL quantities and prices (they still count towards recency and
    frequency).
    """
    return not_cancelled(identified_lines(lines, window), prefix)


def lines_at_instant(lines: DataFrame, instant: str | Column) -> DataFrame:
    """Lines stamped exactly at one instant, to the microsecond."""
    return lines.where(F.col("invoice_ts") == as_column(instant))


def lines_on_date(lines: DataFrame, date: str) -> DataFrame:
    """Lines stamped anywhere on one calendar date: ``date <= invoice_ts < next midnight``."""
    start = ts(f"{date} 00:00:00")
    return lines.where((F.col("invoice_ts") >= start) & (F.col("invoice_ts") < start + F.expr("INTERVAL 1 DAY")))
