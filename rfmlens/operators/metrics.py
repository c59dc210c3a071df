"""Customer metrics: recency, frequency and monetary value, and their relatives.

All aggregates are exact.  Grouping by customer is skew-safe: the partial aggregate
runs before the shuffle, so a trade customer holding a tenth of all lines reaches the
reducer as one row per map task; the distinct invoice count is planned by Spark as a
two-level aggregation keyed first by (customer, invoice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.config import CANCEL_PREFIX, AnalysisWindow
from rfmlens.functions.money import MONEY, sum_value, to_cents
from rfmlens.functions.time import as_column, month_start, next_month_start, whole_days
from rfmlens.operators.cleaning import identified_lines, is_cancellation, purchase_lines


def rfm_metrics(purchases: DataFrame, as_of: str | Column, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Recency, frequency and unrounded monetary value per ``keys`` over purchase lines.

    recency is whole elapsed days from the latest purchase to ``as_of``; frequency the
    number of distinct invoice numbers (exact text); monetary the exact sum of quantity x
    unit price over lines with both values, NULL if none.  Repeated lines add to
    monetary, not to frequency.
    """
    return purchases.groupBy(*keys).agg(
        whole_days(F.max("invoice_ts"), as_column(as_of)).alias("recency"),
        F.count_distinct("invoice_no").alias("frequency"),
        sum_value().alias("monetary"),
    )


def rfm_by_customer(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """One row per customer over all countries, unordered (callers sort for display)."""
    return rfm_metrics(purchase_lines(lines, window), window.as_of_instant)


def rfm_by_customer_country(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """One row per (customer, country text), monetary rounded to cents.

    This is the grain of the segment table: a customer seen under two country spellings
    is scored twice.
    """
    metrics = rfm_metrics(purchase_lines(lines, window), window.as_of_instant, ("customer_id", "country"))
    return metrics.withColumn("monetary", to_cents(F.col("monetary")))


def purchase_recency(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Age in whole days of each distinct purchase time per customer."""
    as_of = as_column(window.as_of_instant)
    return (
        purchase_lines(lines, window)
        .select("customer_id", "invoice_ts")
        .distinct()
        .select(
            "customer_id",
            "invoice_ts",
            as_of.alias("reference"),
            whole_days(F.col("invoice_ts"), as_of).alias("recency"),
        )
    )


def customer_audit(lines: DataFrame, window: AnalysisWindow, customer_ids: Sequence[int]) -> DataFrame:
    """Purchase lines of chosen customers beside their frequency and monetary totals.

    The totals come from a grouped aggregate joined back to the lines instead of a
    window over each customer, so a very large customer is aggregated partially on every
    map task instead of in one task.  The totals table has at most one row per chosen id,
    which bounds the broadcast.
    """
    chosen = purchase_lines(lines, window).where(F.col("customer_id").isin(list(customer_ids)))
    totals = chosen.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("frequency"),
        sum_value().alias("monetary"),
    )
    return chosen.join(F.broadcast(totals), "customer_id").select(*chosen.columns, "frequency", "monetary")


def returns_by_customer(lines: DataFrame, window: AnalysisWindow, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Per customer, the cancellation invoices in the window and their value."""
    cancels = identified_lines(lines, window).where(is_cancellation(prefix))
    return cancels.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("cancelled_invoices"),
        F.count(F.lit(1)).alias("cancelled_lines"),
        sum_value().alias("cancelled_value"),
    )


def net_rfm_by_customer(lines: DataFrame, window: AnalysisWindow, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Metrics with cancellations netted against purchases instead of dropped.

    recency and frequency use the non-cancellation lines only (recency is NULL for a
    customer with nothing but cancellations); net_monetary sums all lines.
    """
    scoped = identified_lines(lines, window).where(F.col("invoice_no").isNotNull())
    purchase = ~is_cancellation(prefix)
    return scoped.groupBy("customer_id").agg(
        whole_days(F.max(F.when(purchase, F.col("invoice_ts"))), as_column(window.as_of_instant)).alias("recency"),
        F.count_distinct(F.when(purchase, F.col("invoice_no"))).alias("frequency"),
        sum_value().alias("net_monetary"),
    )


def customer_first_last_purchase(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """First and last purchase per customer, whole days between, distinct purchase dates."""
    return (
        purchase_lines(lines, window)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_ts").alias("first_purchase_ts"),
            F.max("invoice_ts").alias("last_purchase_ts"),
            F.count_distinct(F.to_date("invoice_ts")).alias("purchase_days"),
        )
        .select(
            "customer_id",
            "first_purchase_ts",
            "last_purchase_ts",
            whole_days(F.col("first_purchase_ts"), F.col("last_purchase_ts")).alias("tenure_days"),
            "purchase_days",
        )
    )


def invoice_totals(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Per purchase invoice and customer: lines, units, value and time span."""
    return purchase_lines(lines, window).groupBy("invoice_no", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        sum_value().alias("value"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def monthly_revenue_by_country(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Purchase revenue, invoices and customers per calendar month and country.

    Lines are summed up per invoice first, so that the distinct counts run over invoices.
    """
    return (
        purchase_lines(lines, window)
        .withColumn("month", F.trunc(F.to_date("invoice_ts"), "month"))
        .groupBy("month", "country", "invoice_no", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), sum_value().alias("value"))
        .groupBy("month", "country")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("value").cast(MONEY).alias("revenue"),
        )
    )


def approx_customers_by_country(lines: DataFrame, window: AnalysisWindow, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country, in bounded memory."""
    return purchase_lines(lines, window).groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def monthly_as_of_bucket(ts_col: Column) -> Column:
    """The first month start at or after ``ts_col``: the earliest monthly as-of it counts in."""
    start = month_start(ts_col)
    return F.when(ts_col == start, start).otherwise(next_month_start(ts_col))


def rfm_monthly_snapshots(lines: DataFrame, start: str, as_ofs: Sequence[str]) -> DataFrame:
    """Customer metrics as of each month start, over all purchases since ``start``.

    Each line belongs to the first as-of instant at or after its time and to every later
    one.  Lines are summed up once per (customer, invoice, first as-of), and an invoice counts
    from the as-of of its earliest line.  Only sums per customer and first as-of are expanded
    to the later as-of instants, at most ``len(as_ofs)`` copies each.
    """
    last = as_ofs[-1]
    window = AnalysisWindow(start, last, last)
    instants = F.array(*[as_column(a) for a in as_ofs])
    base = purchase_lines(lines, window).withColumn("bucket", monthly_as_of_bucket(F.col("invoice_ts")))

    invoices = base.groupBy("customer_id", "invoice_no", "bucket").agg(F.max("invoice_ts").alias("last_ts"), sum_value().alias("monetary"))
    first = F.min("bucket").over(Window.partitionBy("customer_id", "invoice_no"))
    per_bucket = invoices.withColumn("new", (F.col("bucket") == first).cast("long")).groupBy("customer_id", "bucket").agg(
        F.max("last_ts").alias("last_ts"), F.sum("new").alias("new"), F.sum("monetary").cast(MONEY).alias("monetary")
    )
    return (
        per_bucket.withColumn("as_of", F.explode(F.filter(instants, lambda a: a >= F.col("bucket"))))
        .groupBy("as_of", "customer_id")
        .agg(
            whole_days(F.max("last_ts"), F.col("as_of")).alias("recency"),
            F.sum("new").alias("frequency"),
            F.sum("monetary").cast(MONEY).alias("monetary"),
        )
    )
