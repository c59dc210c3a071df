"""The standard segmentation analysis as ready-to-run reports.

Every function takes a Spark session and a *tables folder* (one Parquet table per name)
and returns a DataFrame.  They share the shop's standard parameters: the fiscal year
2023 window (2023-01-01 00:00 to 2024-01-01 00:00, both inclusive) with recency measured
to 2024-01-01 00:00.  The building blocks in :mod:`rfmlens.operators` take any window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.config import FISCAL_2023, AnalysisWindow
from rfmlens.operators import (
    baskets, bridge, categories, cleaning, clusters, cohorts, metrics, outlook, profiling, quantiles, returns, scoring, segments, sensitivity, snapshots, windows,
)
from rfmlens.session import materialize
from rfmlens.sources import tables

WINDOW = FISCAL_2023
#: Customers whose lines the audit report lists: the largest trade account and one
#: ordinary customer.
AUDIT_CUSTOMERS = (17841, 100000)
#: The instant and the calendar date probed for data at the end of the window.
PROBE_INSTANT = "2024-01-01 00:00:00"
PROBE_DATE = "2024-01-01"
#: The stored snapshot the current run is compared with.
PREVIOUS_SNAPSHOT = "2023-12-01"
#: Quarter starts at which segments are tested against later purchases.
BACKTEST_AS_OFS = ("2023-04-01 00:00:00", "2023-07-01 00:00:00", "2023-10-01 00:00:00")
#: The quarter whose purchase frequency the revenue forecast carries on.
RECENT_QUARTER = AnalysisWindow("2023-10-01 00:00:00", "2024-01-01 00:00:00")
#: Ends of the quarters whose revenue is compared.
QUARTER_ENDS = (*BACKTEST_AS_OFS, "2024-01-01 00:00:00")
#: Month starts at which the monthly metric snapshots are taken.
MONTHLY_AS_OFS = tuple(f"{y}-{m:02d}-01 00:00:00" for y, m in [(2023, i) for i in range(2, 13)] + [(2024, 1)])


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.invoice_lines(spark, tables_dir)


# --- cleaning ---------------------------------------------------------------------


def in_window_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines inside the analysis window, bounds included."""
    return cleaning.in_window(_lines(spark, tables_dir), WINDOW)


def identified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window lines that carry a customer."""
    return cleaning.identified_lines(_lines(spark, tables_dir), WINDOW)


def purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchase lines: in window, with a customer, cancellations removed."""
    return cleaning.purchase_lines(_lines(spark, tables_dir), WINDOW)


def lines_at_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines stamped exactly at the window end."""
    return cleaning.lines_at_instant(_lines(spark, tables_dir), PROBE_INSTANT)


def lines_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines stamped anywhere on the window's end date."""
    return cleaning.lines_on_date(_lines(spark, tables_dir), PROBE_DATE)


# --- profiling ---------------------------------------------------------------------


def range_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes of time, quantity and price over the whole line table."""
    return profiling.range_profile(_lines(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, time range and NULL counts of the window lines."""
    return profiling.null_profile(_lines(spark, tables_dir), WINDOW)


def lines_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window lines per customer beside the grand total, largest first."""
    return profiling.lines_per_customer(_lines(spark, tables_dir), WINDOW)


def anonymous_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of guest-checkout invoices by number and time."""
    return profiling.anonymous_invoices(_lines(spark, tables_dir))


def negative_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified window lines with negative quantity, by customer."""
    return profiling.negative_quantity_lines(_lines(spark, tables_dir), WINDOW)


def cancellation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation prefix against negative quantity and price."""
    return profiling.cancellation_check(_lines(spark, tables_dir), WINDOW)


def cancellation_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled lines with the latest earlier purchase that each can reverse."""
    return returns.cancellation_matches(_lines(spark, tables_dir), WINDOW)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring more than once, ignoring arrival time."""
    return profiling.duplicate_lines(_lines(spark, tables_dir))


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose purchase lines carry more than one country text."""
    return profiling.customer_country_conflicts(cleaning.purchase_lines(_lines(spark, tables_dir), WINDOW))


def invoice_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers whose lines disagree on customer, country or time."""
    return profiling.invoice_conflicts(_lines(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that reached the warehouse more than a day after their invoice time."""
    return profiling.late_lines(_lines(spark, tables_dir))


def country_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: window lines, guest lines, customers and purchase value."""
    return profiling.country_profile(_lines(spark, tables_dir), WINDOW)


# --- metrics ----------------------------------------------------------------------


def purchase_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age in whole days of each distinct purchase time per customer."""
    return metrics.purchase_recency(_lines(spark, tables_dir), WINDOW)


def rfm_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, ordered by customer."""
    return metrics.rfm_by_customer(_lines(spark, tables_dir), WINDOW).orderBy("customer_id")


def rfm_by_customer_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per customer and country text, money in cents."""
    return metrics.rfm_by_customer_country(_lines(spark, tables_dir), WINDOW)


def customer_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines of the audited customers beside their frequency and monetary."""
    return metrics.customer_audit(_lines(spark, tables_dir), WINDOW, AUDIT_CUSTOMERS)


def returns_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation invoices per customer and their value."""
    return metrics.returns_by_customer(_lines(spark, tables_dir), WINDOW)


def net_rfm_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer metrics with cancellations netted against purchases."""
    return metrics.net_rfm_by_customer(_lines(spark, tables_dir), WINDOW)


def customer_first_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase per customer and the days between."""
    return metrics.customer_first_last_purchase(_lines(spark, tables_dir), WINDOW)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and value per purchase invoice and customer."""
    return metrics.invoice_totals(_lines(spark, tables_dir), WINDOW)


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase revenue, invoices and customers per month and country."""
    return metrics.monthly_revenue_by_country(_lines(spark, tables_dir), WINDOW)


def approx_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per country among purchase lines."""
    return metrics.approx_customers_by_country(_lines(spark, tables_dir), WINDOW)


def rfm_monthly_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer metrics as of each month start of the year."""
    return metrics.rfm_monthly_snapshots(_lines(spark, tables_dir), WINDOW.start, MONTHLY_AS_OFS)


# --- quantiles and scores -----------------------------------------------------------


def _rounded_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = metrics.rfm_by_customer(_lines(spark, tables_dir), WINDOW)
    return materialize(rfm.withColumn("monetary", F.round("monetary", 1).cast("decimal(38,1)")))


def quartile_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five-point quartile arrays of the customer metrics (monetary to 0.1)."""
    table = _rounded_customer_metrics(spark, tables_dir)
    return quantiles.boundary_arrays(table, scoring.METRICS, range(5), 4, method="exact")


def quartile_arrays_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartile arrays in one bounded-memory pass."""
    table = _rounded_customer_metrics(spark, tables_dir)
    return quantiles.boundary_arrays(table, scoring.METRICS, range(5), 4, method="approx")


def _percentiles(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    table = materialize(metrics.rfm_by_customer(_lines(spark, tables_dir), WINDOW))
    answer = quantiles.quantiles(table, scoring.METRICS, range(101), 100, method=method)
    return answer.select("metric", F.col("idx").cast("int").alias("pct"), F.col("value").cast("double").alias("value"))


def percentile_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 101 exact percentile boundaries of each customer metric, one row each."""
    return _percentiles(spark, tables_dir, "exact")


def percentile_arrays_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 101 approximate percentile boundaries of each customer metric."""
    return _percentiles(spark, tables_dir, "approx")


def rfm_cutpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer metrics with the twelve global cut points on every row."""
    return scoring.attach_cutpoints(metrics.rfm_by_customer(_lines(spark, tables_dir), WINDOW))


def rfm_scores(spark: SparkSession, tables_dir: str, method: str = "exact") -> DataFrame:
    """Quartile scores and the three-digit code per customer and country."""
    return scoring.rfm_scores(metrics.rfm_by_customer_country(_lines(spark, tables_dir), WINDOW), method)


def fm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores plus the combined frequency-monetary score."""
    return scoring.add_fm_score(rfm_scores(spark, tables_dir))


def rfm_score_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows per R, F, M cell and their share."""
    return scoring.score_grid(rfm_scores(spark, tables_dir))


def rf_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency by frequency grid with customers and spend."""
    return scoring.rf_grid(rfm_scores(spark, tables_dir))


def rfm_scores_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores against the quartiles of each customer's own country."""
    rows = metrics.rfm_by_customer_country(_lines(spark, tables_dir), WINDOW)
    return scoring.rfm_scores_by_group(rows, ["country"])


# --- segments ---------------------------------------------------------------------


def customer_segment_table(spark: SparkSession, tables_dir: str, method: str = "exact") -> DataFrame:
    """The final detailed segment table (computed, not written)."""
    return segments.detailed_segments(rfm_scores(spark, tables_dir, method))


def simplified_segment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simplified segment table (computed, not written)."""
    return segments.simplified_segments(fm_scores(spark, tables_dir))


def customer_segments_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed segment table on approximate quartiles."""
    return customer_segment_table(spark, tables_dir, method="approx")


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each detailed segment and the total, largest first."""
    return segments.segment_counts(customer_segment_table(spark, tables_dir))


def segment_counts_simplified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each simplified segment and the total, largest first."""
    return segments.segment_counts(simplified_segment_table(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, shares and average metrics per detailed segment."""
    return segments.segment_summary(customer_segment_table(spark, tables_dir))


def segment_summary_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment summary per country."""
    return segments.segment_summary(customer_segment_table(spark, tables_dir), by=["country"])


def segment_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country and segment with the country's total."""
    return segments.segment_counts_by(customer_segment_table(spark, tables_dir), ["country"], "country_total")


def top_customers_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest-spending rows of every detailed segment."""
    return segments.top_by_segment(customer_segment_table(spark, tables_dir), 10)


def segments_by_rule_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored row labelled under each stored rule set."""
    return segments.segments_by_rule_set(fm_scores(spark, tables_dir), tables.segment_rules(spark, tables_dir))


def rule_set_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment sizes under each stored rule set."""
    return segments.rule_set_counts(rfm_scores(spark, tables_dir), tables.segment_rules(spark, tables_dir))


def segment_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the segment table under other cleaning choices, and how many of them differ."""
    return sensitivity.segment_sensitivity(_lines(spark, tables_dir), WINDOW)


# --- report windows -----------------------------------------------------------------


def segment_report_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed segmentation for every stored report window."""
    return windows.segments_by_window(_lines(spark, tables_dir), tables.report_windows(spark, tables_dir))


def segment_counts_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed segment sizes per stored report window."""
    return windows.segment_counts_by_window(segment_report_by_window(spark, tables_dir))


def rfm_scores_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and scores of every customer under each stored report window, gaps included."""
    return windows.score_history(_lines(spark, tables_dir), tables.report_windows(spark, tables_dir))


# --- outlook ------------------------------------------------------------------------


def segment_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each segment bought again in the following quarter."""
    return outlook.segment_backtest(_lines(spark, tables_dir), WINDOW.start, BACKTEST_AS_OFS)


def segment_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected spend of each segment in the quarter after the window."""
    return outlook.segment_revenue_forecast(customer_segment_table(spark, tables_dir), _lines(spark, tables_dir), RECENT_QUARTER)


def customer_category_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product category that each customer spends most on."""
    return categories.main_categories(purchase_lines(spark, tables_dir), tables.products(spark, tables_dir))


def customer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five natural groups of customers by recency, frequency and spend."""
    return clusters.customer_clusters(metrics.rfm_by_customer(_lines(spark, tables_dir), WINDOW))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products that customers often buy on one invoice."""
    return baskets.products_bought_together(purchase_lines(spark, tables_dir), tables.products(spark, tables_dir))


def customer_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue change per quarter by customers won, lost, won back, growing and shrinking."""
    return bridge.customer_revenue_bridge(purchase_lines(spark, tables_dir), QUARTER_ENDS)


# --- snapshot history -----------------------------------------------------------------


def latest_segment_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per snapshot date, customer and country."""
    return snapshots.latest_snapshots(tables.segment_snapshots(spark, tables_dir))


def snapshot_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment distribution of every stored snapshot date."""
    return snapshots.snapshot_segment_counts(latest_segment_snapshots(spark, tables_dir))


def _previous_and_current(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    previous = snapshots.snapshot_on(latest_segment_snapshots(spark, tables_dir), PREVIOUS_SNAPSHOT)
    return previous, customer_segment_table(spark, tables_dir)


def segment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose segment changed since the previous snapshot."""
    previous, current = _previous_and_current(spark, tables_dir)
    return snapshots.segment_changes(previous, current)


def segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer counts per (previous segment, current segment) pair."""
    previous, current = _previous_and_current(spark, tables_dir)
    return snapshots.segment_transitions(previous, current)


def segment_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spell of consecutive stored snapshots a customer spends in one segment."""
    return snapshots.segment_spells(latest_segment_snapshots(spark, tables_dir))


def segment_dwell_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long customers stay in each segment before moving, over the snapshot history."""
    return snapshots.segment_dwell_summary(segment_dwell_time(spark, tables_dir))


def snapshot_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment moves between every pair of consecutive stored snapshots."""
    return snapshots.snapshot_transitions(latest_segment_snapshots(spark, tables_dir))


# --- cohorts ------------------------------------------------------------------------


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again in each later month."""
    return cohorts.cohort_retention(_lines(spark, tables_dir), WINDOW)
