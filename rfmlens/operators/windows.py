"""The whole segmentation repeated for many report windows in one distributed job.

The bounds of all windows cut time into intervals.  Lines are summed up per interval and
invoice first; only these sums are copied to the windows that cover their interval.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.config import CANCEL_PREFIX
from rfmlens.functions.money import MONEY, sum_value, to_cents
from rfmlens.functions.time import ts, whole_days
from rfmlens.operators.cleaning import identified, not_cancelled
from rfmlens.operators.joins import join_null_safe
from rfmlens.operators.quantiles import DEFAULT_ACCURACY
from rfmlens.operators.scoring import CUT_PERCENTS, METRICS, apply_scores, group_cutpoints
from rfmlens.operators.segments import label_detailed, segment_counts_by
from rfmlens.session import materialize
from rfmlens.sources.schemas import SEGMENT_COLUMNS

WINDOW_KEYS = ["window_id", "window_name", "as_of_ts"]
SCORE_COLUMNS = SEGMENT_COLUMNS[2:-1]


def _bounds_passed(instant: Column, starts: set[datetime], ends: set[datetime]) -> Column:
    """Number of the interval an instant lies in: how many starts it has reached and ends it is past."""

    def count(stamps: set[datetime], passed) -> Column:
        return F.size(F.filter(F.array(*[ts(str(s)) for s in sorted(stamps)]), passed))

    return count(starts, lambda s: s <= instant) + count(ends, lambda e: e < instant)


def metrics_by_window(purchases: DataFrame, windows: DataFrame) -> DataFrame:
    """Recency, frequency and unrounded monetary value per window, customer and country.

    Both bounds of a window are inclusive; one that ends before it starts has no rows.  The
    window table is a short list kept by people, so its bounds are collected: they become a
    time range that reaches the scan.
    """
    windows = windows.where("start_ts <= end_ts")
    bounds = windows.select("start_ts", "end_ts").distinct().collect()
    if not bounds:
        # No instant lies in any window; one made-up bound keeps the plan and its schema.
        purchases, bounds = purchases.limit(0), [(datetime(1970, 1, 1), datetime(1970, 1, 1))]
    starts, ends = {b[0] for b in bounds}, {b[1] for b in bounds}
    interval = lambda column: _bounds_passed(F.col(column), starts, ends)
    covered = windows.select(*WINDOW_KEYS, F.explode(F.sequence(interval("start_ts"), interval("end_ts"))).alias("interval"))
    invoices = (
        purchases.where(F.col("invoice_ts").between(ts(str(min(starts))), ts(str(max(ends)))))
        .groupBy(interval("invoice_ts").alias("interval"), "customer_id", "country", "invoice_no")
        .agg(F.max("invoice_ts").alias("last_ts"), sum_value().alias("value"))
    )
    return invoices.join(covered, "interval").groupBy(*WINDOW_KEYS, "customer_id", "country").agg(
        whole_days(F.max("last_ts"), F.col("as_of_ts")).alias("recency"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("value").cast(MONEY).alias("monetary"),
    )


def scores_by_window(
    lines: DataFrame, windows: DataFrame, prefix: str = CANCEL_PREFIX, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Scores per report window, customer and country, with exact cut points of each window."""
    metrics = metrics_by_window(not_cancelled(identified(lines), prefix), windows)
    table = materialize(metrics.withColumn("monetary", to_cents(F.col("monetary"))))
    cuts = group_cutpoints(table, ["window_id"], "exact", accuracy)
    joined = join_null_safe(table, cuts, ["window_id"], "left")
    return apply_scores(joined, {m: [F.col(f"{m}_p{p}") for p in CUT_PERCENTS] for m in METRICS})


def segments_by_window(
    lines: DataFrame, windows: DataFrame, prefix: str = CANCEL_PREFIX, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Detailed segments per report window, each with its own bounds, as-of and cut points."""
    labelled = label_detailed(scores_by_window(lines, windows, prefix, accuracy))
    return labelled.select("window_id", "window_name", *SEGMENT_COLUMNS)


def score_history(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Every customer and country under every window, to follow them across periods.

    Metrics and scores are NULL where a window has no purchase of theirs; customers without
    any purchase in any window are left out.
    """
    own = F.struct("window_id", *SCORE_COLUMNS)
    customers = scores_by_window(lines, windows).groupBy("customer_id", "country").agg(F.collect_list(own).alias("held"))
    listed = [F.struct(F.lit(w.window_id).cast("long").alias("id"), F.lit(w.window_name).cast("string").alias("name")) for w in windows.collect()]
    every = customers.withColumn("window", F.explode(F.array(*listed).cast("array<struct<id:bigint,name:string>>")))
    scores = F.get(F.filter("held", lambda h: h["window_id"] == F.col("window.id")), F.lit(0))
    return every.withColumn("scores", scores).select(
        F.col("window.id").alias("window_id"), F.col("window.name").alias("window_name"), "customer_id", "country", *[f"scores.{c}" for c in SCORE_COLUMNS]
    )


def segment_counts_by_window(segments: DataFrame) -> DataFrame:
    """Segment sizes per report window with the window's total."""
    return segment_counts_by(segments, ["window_id", "window_name"], "total_customers")
