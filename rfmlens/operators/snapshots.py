"""Stored segment history: de-duplication, change lists, transitions and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions.time import epoch_micros
from rfmlens.operators.joins import join_null_safe
from rfmlens.sources.schemas import SNAPSHOT_COLUMNS

SNAPSHOT_KEY = ["snapshot_date", "customer_id", "country"]


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One current row per (snapshot_date, customer_id, country), NULL country a value.

    The kept row has the latest written_at, then the smallest rfm_segment, then the
    smallest rfm_score (NULL first).  Chosen with ``min`` over an ordered struct, which
    Spark aggregates partially before the shuffle, so repeated keys never pile up in
    one task.
    """
    newest_first = F.lit(0) - epoch_micros(F.col("written_at"))
    payload = [c for c in SNAPSHOT_COLUMNS if c not in SNAPSHOT_KEY]
    pick = F.min(
        F.struct(
            newest_first.alias("o1"),
            F.col("rfm_segment").alias("o2"),
            F.col("rfm_score").alias("o3"),
            *[F.col(c) for c in payload],
        )
    ).alias("row")
    return snapshots.groupBy(*SNAPSHOT_KEY).agg(pick).select(*SNAPSHOT_KEY, *[F.col(f"row.{c}").alias(c) for c in payload]).select(*SNAPSHOT_COLUMNS)


def snapshot_on(latest: DataFrame, snapshot_date: str) -> DataFrame:
    return latest.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))


def segment_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers whose label differs (exact text) between a stored snapshot and now."""
    prev = previous.select(
        "customer_id", "country", F.col("rfm_segment").alias("previous_segment"), F.col("rfm_score").alias("previous_score")
    )
    cur = current.select(
        "customer_id", "country", F.col("rfm_segment").alias("current_segment"), F.col("rfm_score").alias("current_score"), "monetary"
    )
    joined = join_null_safe(prev, cur, ["customer_id", "country"])
    return joined.where(~F.col("previous_segment").eqNullSafe(F.col("current_segment"))).select(
        "customer_id", "country", "previous_segment", "current_segment", "previous_score", "current_score", "monetary"
    )


def segment_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Counts of (previous label, current label) pairs; an unmatched side is NULL."""
    prev = previous.select("customer_id", "country", F.col("rfm_segment").alias("from_segment"))
    cur = current.select("customer_id", "country", F.col("rfm_segment").alias("to_segment"))
    joined = join_null_safe(prev, cur, ["customer_id", "country"], "full")
    return joined.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def snapshot_segment_counts(latest: DataFrame) -> DataFrame:
    """Label distribution of every snapshot date with each date's total and the share."""
    counts = latest.groupBy("snapshot_date", "rfm_segment").agg(F.count(F.lit(1)).alias("customer_cnt"))
    total = F.sum("customer_cnt").over(Window.partitionBy("snapshot_date")).cast("long")
    return counts.withColumn("snapshot_total", total).withColumn(
        "share", F.col("customer_cnt").cast("double") / F.col("snapshot_total").cast("double")
    )


def snapshot_rows(segments: DataFrame, snapshot_date: str, written_at: Column) -> DataFrame:
    """A run's segment table in the stored snapshot layout."""
    return segments.select(
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        "customer_id",
        "country",
        "recency",
        "frequency",
        F.col("monetary").cast("decimal(38,2)").alias("monetary"),
        "rfm_score",
        "rfm_segment",
        written_at.cast("timestamp_ntz").alias("written_at"),
    )


def numbered_dates(dated: DataFrame) -> DataFrame:
    """The distinct snapshot dates numbered 1, 2, ... in order, with the latest date.

    One row per stored date; the window runs over that short list only.
    """
    dates = dated.select("snapshot_date").distinct()
    return dates.select(
        "snapshot_date",
        F.row_number().over(Window.orderBy("snapshot_date")).alias("date_no"),
        F.max("snapshot_date").over(Window.partitionBy()).alias("latest_date"),
    )


def segment_spells(latest: DataFrame) -> DataFrame:
    """Runs of consecutive stored snapshots in which a customer keeps one segment.

    Snapshot dates are numbered in order across the whole history; a spell of
    (customer_id, country) in ``rfm_segment`` (NULL a value) ends when the label changes
    or when the customer is missing from the next stored snapshot.  Each spell gives its
    first and last snapshot date, ``snapshot_count`` (how many snapshots it lasted) and
    ``is_open`` (whether it reaches the latest stored snapshot, so it may still go on).
    Rows without a snapshot date cannot be placed in the sequence and are left out.

    The classic gaps-and-islands form: within one customer and segment, the date number
    minus the row number is constant along a spell.  The date list holds one row per
    stored date and is joined by key, so the planner may broadcast it when it is small;
    every other step is partitioned by customer and holds at most one row per date.
    """
    dated = latest.where(F.col("snapshot_date").isNotNull())
    numbered = numbered_dates(dated)
    rows = dated.select("customer_id", "country", "rfm_segment", "snapshot_date").join(numbered, "snapshot_date")
    along = Window.partitionBy("customer_id", "country", "rfm_segment").orderBy("snapshot_date")
    islands = rows.withColumn("spell", F.col("date_no") - F.row_number().over(along))
    return islands.groupBy("customer_id", "country", "rfm_segment", "spell").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count(F.lit(1)).alias("snapshot_count"),
        (F.max("snapshot_date") == F.max("latest_date")).alias("is_open"),
    ).drop("spell")


def segment_dwell_summary(spells: DataFrame) -> DataFrame:
    """Per segment: spells, how many are closed, and the mean length of closed spells.

    Only closed spells show how long customers stay before moving; open ones are counted
    apart because their length is not known yet.
    """
    closed = ~F.col("is_open")
    return spells.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("spells"),
        F.count(F.when(closed, 1)).alias("closed_spells"),
        F.avg(F.when(closed, F.col("snapshot_count"))).alias("avg_closed_snapshots"),
        F.max("snapshot_count").cast("long").alias("longest_spell"),
    )


def snapshot_transitions(latest: DataFrame) -> DataFrame:
    """Customer counts per segment move between every pair of consecutive stored snapshots.

    Each (customer_id, country) row of one snapshot is matched with its row in the next
    stored snapshot.  ``is_new`` marks customers absent from the earlier snapshot and
    ``is_gone`` those absent from the later one; their missing segment is NULL, kept
    apart from a stored NULL label by the flags.  Rows without a snapshot date are left
    out.

    A full outer equi-join on the customer key and the date number: every customer has
    at most one row per date on each side, so the join emits one row per customer and
    pair of dates, never pairs within a group.
    """
    dated = latest.where(F.col("snapshot_date").isNotNull())
    numbered = numbered_dates(dated)
    rows = dated.select("customer_id", "country", "rfm_segment", "snapshot_date").join(
        numbered.select("snapshot_date", "date_no"), "snapshot_date"
    )
    earlier = rows.select("customer_id", "country", F.col("date_no").alias("pair"), F.col("rfm_segment").alias("from_segment"))
    later = rows.select(
        "customer_id", "country", (F.col("date_no") - 1).alias("pair"), F.col("rfm_segment").alias("to_segment"),
        F.lit(True).alias("in_later"),
    )
    marked = earlier.withColumn("in_earlier", F.lit(True))
    joined = join_null_safe(marked, later, ["customer_id", "country", "pair"], "full")
    counts = joined.groupBy(
        "pair",
        "from_segment",
        "to_segment",
        F.col("in_earlier").isNull().alias("is_new"),
        F.col("in_later").isNull().alias("is_gone"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    first = numbered.select(F.col("date_no").alias("pair"), F.col("snapshot_date").alias("from_snapshot"))
    second = numbered.select((F.col("date_no") - 1).alias("pair"), F.col("snapshot_date").alias("to_snapshot"))
    return counts.join(first, "pair").join(second, "pair").select(
        "from_snapshot", "to_snapshot", "from_segment", "to_segment", "is_new", "is_gone", "customers"
    )
