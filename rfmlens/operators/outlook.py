"""What segments say about later purchases: a back-test and a simple forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.config import AnalysisWindow
from rfmlens.functions.money import MONEY
from rfmlens.functions.time import ts
from rfmlens.operators.cleaning import identified, not_cancelled, purchase_lines
from rfmlens.operators.joins import join_null_safe
from rfmlens.operators.windows import metrics_by_window, segments_by_window


def segment_backtest(lines: DataFrame, start: str, as_ofs: Sequence[str]) -> DataFrame:
    """Per past instant and segment: how many customers bought again within three months, and for how much.

    Customers are segmented by their purchases from ``start`` to the instant; later
    purchases count from just after it.  Those first seen later do not count.
    """
    dates = lines.sparkSession.createDataFrame(list(enumerate(as_ofs)), "window_id long, window_name string")
    dates = dates.withColumn("as_of_ts", F.col("window_name").cast("timestamp_ntz"))
    past = dates.withColumn("start_ts", ts(start)).withColumn("end_ts", F.col("as_of_ts"))
    later = dates.withColumn("start_ts", F.expr("as_of_ts + INTERVAL 1 MICROSECOND")).withColumn("end_ts", F.expr("as_of_ts + INTERVAL 3 MONTHS"))
    keys = ["window_id", "customer_id", "country"]
    bought = metrics_by_window(not_cancelled(identified(lines)), later)
    bought = bought.select(*keys, F.lit(1).alias("back"), F.col("monetary").alias("spend"))
    segments = segments_by_window(lines, past).select(*keys, F.col("window_name").cast("timestamp_ntz").alias("as_of"), "rfm_segment")
    counts = join_null_safe(segments, bought, keys, "left").groupBy("as_of", "rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_cnt"), F.count("back").alias("returned"), F.sum("spend").cast(MONEY).alias("next_spend")
    )
    return counts.select("as_of", "rfm_segment", "customer_cnt", "returned", (F.col("returned") / F.col("customer_cnt")).alias("return_rate"), "next_spend")


def segment_revenue_forecast(segments: DataFrame, lines: DataFrame, recent: AnalysisWindow) -> DataFrame:
    """Expected spend of each segment in the next period as long as ``recent``.

    Customers are expected to buy as often as in the recent window, at the average invoice
    value of the whole segmented period.  There is no seasonal correction.
    """
    keys = ["customer_id", "country"]
    invoices = purchase_lines(lines, recent).groupBy(*keys).agg(F.count_distinct("invoice_no").alias("invoices"))
    valued = F.when(F.col("monetary").isNotNull(), F.col("frequency"))
    totals = join_null_safe(segments, invoices, keys, "left").groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_cnt"),
        F.coalesce(F.sum("invoices"), F.lit(0)).cast("long").alias("recent_invoices"),
        (F.sum("monetary").cast("double") / F.sum(valued)).alias("avg_basket"),
    )
    frequency = F.col("recent_invoices") / F.col("customer_cnt")
    return totals.select(
        "rfm_segment", "customer_cnt", "recent_invoices", frequency.alias("recent_frequency"), "avg_basket",
        (F.col("customer_cnt") * frequency * F.col("avg_basket")).alias("expected_spend"),
    )
