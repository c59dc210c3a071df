"""Data profiling of the raw line table: ranges, completeness, conflicts and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.config import CANCEL_PREFIX, AnalysisWindow
from rfmlens.functions.time import MICROS_PER_DAY, micros_between, whole_hours
from rfmlens.operators.cleaning import identified_lines, in_window, is_cancellation
from rfmlens.sources.schemas import LINE_COLUMNS


def range_profile(lines: DataFrame) -> DataFrame:
    """Extremes of invoice time, quantity and unit price over the unfiltered table."""
    return lines.agg(
        F.min("invoice_ts").alias("min_date"),
        F.max("invoice_ts").alias("max_date"),
        F.min("quantity").alias("min_qty"),
        F.max("quantity").alias("max_qty"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )


def completeness(lines: DataFrame) -> DataFrame:
    """Row count, time range and NULL counts of the given lines."""
    return lines.agg(
        F.count(F.lit(1)).alias("number_rows"),
        F.min("invoice_ts").alias("min_invoicedate"),
        F.max("invoice_ts").alias("max_invoicedate"),
        F.sum(F.when(F.col("quantity").isNull(), 1).otherwise(0)).cast("long").alias("null_quantity"),
        F.sum(F.when(F.col("invoice_ts").isNull(), 1).otherwise(0)).cast("long").alias("null_invoicedate"),
        F.sum(F.when(F.col("unit_price").isNull(), 1).otherwise(0)).cast("long").alias("null_unitprice"),
        F.sum(F.when(F.col("customer_id").isNull(), 1).otherwise(0)).cast("long").alias("null_customerid"),
    )


def null_profile(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Completeness of the window lines (NULL times are already outside the window)."""
    return completeness(in_window(lines, window))


def lines_per_customer(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Window lines per customer (guests as one NULL group) beside the grand total.

    The total is a scalar subquery (a column-pruned count of the window lines) that
    Spark evaluates once and inlines, instead of a window spanning all customers.
    """
    scoped = in_window(lines, window)
    per_customer = scoped.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records_per_customer"))
    total = scoped.agg(F.count(F.lit(1)).alias("total_records"))
    return per_customer.withColumn("total_records", total.scalar()).orderBy(
        F.desc("records_per_customer"), F.asc_nulls_first("customer_id")
    )


def anonymous_invoices(lines: DataFrame) -> DataFrame:
    """Line counts of guest-checkout invoices by invoice number and time, all dates."""
    return (
        lines.where(F.col("customer_id").isNull())
        .groupBy("invoice_no", "invoice_ts")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select(F.lit(None).cast("long").alias("customer_id"), "invoice_no", "invoice_ts", "record_count")
    )


def negative_quantity_lines(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Identified window lines with a negative quantity, ordered by customer."""
    return identified_lines(lines, window).where(F.col("quantity") < 0).orderBy("customer_id")


def cancellation_check(lines: DataFrame, window: AnalysisWindow, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Cross-tabulate the cancellation prefix against negative quantity and price."""
    return (
        identified_lines(lines, window)
        .select(
            is_cancellation(prefix).alias("is_cancelled"),
            (F.col("quantity") < 0).alias("negative_quantity"),
            (F.col("unit_price") < 0).alias("negative_price"),
        )
        .groupBy("is_cancelled", "negative_quantity", "negative_price")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


#: Lines that one task compares on average.
COMPARED_LINES = 500_000


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but loaded_at, with two or more copies.

    Few lines have copies, so nearly every line stays in memory as a group of its own.  The
    number of tasks therefore grows with the lines.
    """
    compared = [c for c in LINE_COLUMNS if c != "loaded_at"]
    return (
        lines.repartition(lines.count() // COMPARED_LINES + 1, *compared)
        .groupBy(*compared)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


def _distinct_with_null(column: str) -> Column:
    """Distinct values of ``column`` counting NULL as one value (partial-aggregatable)."""
    return (F.count_distinct(F.col(column)) + F.max(F.when(F.col(column).isNull(), 1).otherwise(0))).cast("long")


def customer_country_conflicts(purchases: DataFrame) -> DataFrame:
    """Customers whose purchase lines carry two or more country texts (NULL counted)."""
    return (
        purchases.groupBy("customer_id")
        .agg(
            _distinct_with_null("country").alias("country_count"),
            F.array_sort(F.collect_set("country")).alias("countries"),
            F.max(F.col("country").isNull()).alias("has_null_country"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("country_count") >= 2)
    )


def invoice_conflicts(lines: DataFrame) -> DataFrame:
    """Invoice numbers whose lines disagree on customer, country or time.

    Lines that agree are counted first, so that the distinct counts run over about one row
    per invoice.
    """
    compared = ["invoice_no", "customer_id", "country", "invoice_ts"]
    return (
        lines.where(F.col("invoice_no").isNotNull())
        .groupBy(*compared)
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("invoice_no")
        .agg(
            _distinct_with_null("customer_id").alias("customers"),
            _distinct_with_null("country").alias("countries"),
            _distinct_with_null("invoice_ts").alias("stamps"),
            F.sum("lines").alias("lines"),
        )
        .where((F.col("customers") > 1) | (F.col("countries") > 1) | (F.col("stamps") > 1))
    )


def late_lines(lines: DataFrame, allowance_hours: int = 24) -> DataFrame:
    """Lines that arrived more than ``allowance_hours`` after their invoice time."""
    late = micros_between(F.col("invoice_ts"), F.col("loaded_at")) > F.lit(
        allowance_hours * MICROS_PER_DAY // 24
    )
    return lines.where(F.col("invoice_ts").isNotNull() & late).withColumn(
        "delay_hours", whole_hours(F.col("invoice_ts"), F.col("loaded_at"))
    )


def country_profile(lines: DataFrame, window: AnalysisWindow, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Per country: window lines, guest lines, customers and purchase value."""
    scoped = in_window(lines, window)
    purchase = F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull() & ~is_cancellation(prefix)
    value = F.when(purchase, F.col("quantity") * F.col("unit_price"))
    return scoped.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("customer_id").isNull(), 1).otherwise(0)).cast("long").alias("guest_lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(value).cast("decimal(38,4)").alias("purchase_value"),
    )


def quarantine_checks() -> list[tuple[str, Column]]:
    """Quarantine checks in the order they are tested; the first failing one is the reason."""
    return [
        ("missing_invoice_no", F.col("invoice_no").isNull() | F.col("invoice_no").rlike("^\\s*$")),
        ("missing_invoice_ts", F.col("invoice_ts").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("missing_unit_price", F.col("unit_price").isNull()),
    ]


def quarantine_reason() -> Column:
    """The first failing check of a line, or NULL for a valid line."""
    expr = None
    for reason, failed in quarantine_checks():
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def with_quarantine_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", quarantine_reason())


def quarantined(lines: DataFrame) -> DataFrame:
    """Lines missing a field the metrics need, each with its first reason."""
    return with_quarantine_reason(lines).where(F.col("reason").isNotNull())


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines passing every quarantine check, unchanged."""
    return with_quarantine_reason(lines).where(F.col("reason").isNull()).drop("reason")

