"""Purchase cohorts: customers grouped by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.config import AnalysisWindow
from rfmlens.operators.cleaning import purchase_lines


def active_months(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Per customer, the set of calendar months with at least one purchase line in the window.

    One aggregate on the customer key.  The month set is bounded by the months of the
    window, and Spark builds it partially on every map task, so a customer with millions
    of lines leaves each task as one short array.
    """
    month = F.trunc(F.to_date("invoice_ts"), "month")
    return purchase_lines(lines, window).groupBy("customer_id").agg(F.collect_set(month).alias("months"))


def cohort_retention(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Per first-purchase month and later month, how many of the cohort bought again.

    ``cohort_month`` is the month of a customer's first purchase in the window,
    ``month_offset`` counts calendar months from it (0 is the cohort month itself, so its
    retention is 1.0), ``active_customers`` is how many of the cohort bought in that
    month and ``retention`` is that number over ``cohort_size``.  Months in which no
    cohort member bought do not appear.

    The only shuffle of lines is the customer aggregate; the counts that follow have at
    most one row per pair of months.
    """
    tagged = active_months(lines, window).select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("activity_month")
    )
    offsets = tagged.select(
        "cohort_month", F.months_between("activity_month", "cohort_month").cast("int").alias("month_offset")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "month_offset",
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers").cast("double") / size.cast("double")).alias("retention"),
    )
