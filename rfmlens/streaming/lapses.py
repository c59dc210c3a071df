"""Alerts for customers who stop buying, raised by timers in streaming state.

A customer lapses when a time limit passes after a purchase without another one.  Time is
cut into slots as long as the limit.  Purchases in one slot are always close enough, so only the
first and the last of each slot matter, and a customer's state stays small however much they buy.

The job writes changes: an alert is raised, gets the time of the customer's return, or is
withdrawn because a line arrived late.  The last change of an alert counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rfmlens.config import AnalysisWindow
from rfmlens.functions.time import epoch_micros, ts
from rfmlens.operators.cleaning import purchase_lines
from rfmlens.sources.files import read_file_stream, run_until_drained
from rfmlens.sources.schemas import INVOICE_LINE_SCHEMA

LIMIT = dt.timedelta(days=90)
_CHANGES = "customer_id long, last_purchase long, returned long, holds boolean"
_EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_MICROSECOND = dt.timedelta(microseconds=1)


def slot_ends(times: Iterable[int], limit: int) -> list[int]:
    """The first and the last time of every slot, in order."""
    slots: dict[int, tuple[int, int]] = {}
    for t in times:
        first, last = slots.get(t // limit, (t, t))
        slots[t // limit] = (min(first, t), max(last, t))
    return sorted({t for ends in slots.values() for t in ends})


def lapses(times: list[int], limit: int, now: int) -> dict[int, int | None]:
    """Last purchase before each lapse up to ``now``: the next purchase, or None."""
    pairs = zip(times, [*times[1:], None])
    return {t: after for t, after in pairs if t + limit <= now and (after is None or after - t > limit)}


def lapse_changes(purchases: DataFrame, as_of: str, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Changes of alerts from a stream of purchase lines.

    Alerts fall due by the clock of the machines, read as UTC, up to ``as_of``.  Each batch of
    lines is reduced to slot ends before it is shuffled, so a very large customer sends few rows.
    """
    span = limit // _MICROSECOND
    stop = (dt.datetime.fromisoformat(as_of) - dt.datetime(1970, 1, 1)) // _MICROSECOND

    def reduce_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ends = frame.groupby(["customer_id", frame["at"] // span])["at"].agg(["min", "max"])
            ends = ends.reset_index(level=0)
            yield pd.concat([ends[["customer_id", end]].set_axis(["customer_id", "at"], axis=1) for end in ("min", "max")])

    def judge(key, frames, state):
        known, judged_at = state.get if state.exists else ([], 0)
        told = lapses(list(known), span, judged_at)
        times = list(known)
        for frame in frames:
            times = slot_ends([*times, *frame["at"].tolist()], span)
        now = min(state.getCurrentProcessingTimeMs() * 1000, stop)
        state.update((times, now))
        if now < times[-1] + span <= stop:
            state.setTimeoutDuration((times[-1] + span - now) // 1000 + 1)
        found = lapses(times, span, now)
        rows = [(key[0], t, after, True) for t, after in found.items() if t not in told or told[t] != after]
        rows += [(key[0], t, None, False) for t in told if t not in found]
        changes = pd.DataFrame(rows, columns=["customer_id", "last_purchase", "returned", "holds"])
        yield changes.astype({"customer_id": "int64", "last_purchase": "int64", "returned": "Int64", "holds": "bool"})

    times = purchases.select("customer_id", epoch_micros(F.col("invoice_ts")).alias("at"))
    return (
        times.mapInPandas(reduce_lines, "customer_id long, at long")
        .groupBy("customer_id")
        .applyInPandasWithState(judge, _CHANGES, "times array<long>, judged_at long", "update", "ProcessingTimeTimeout")
    )


def start_lapse_alerts(
    spark: SparkSession,
    source: str,
    root: str,
    window: AnalysisWindow,
    limit: dt.timedelta = LIMIT,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start writing alert changes below ``root``; ``trigger`` is that of the streaming query.

    A repeated micro-batch replaces its own changes.
    """

    def store(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{root}/lapse_changes/batch_id={batch_id}")

    lines = purchase_lines(read_file_stream(spark, source, INVOICE_LINE_SCHEMA, max_files_per_trigger), window)
    return (
        lapse_changes(lines, window.as_of_instant, limit)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/lapses")
        .foreachBatch(store)
        .trigger(**trigger)
        .start()
    )


def run_lapse_alerts(
    spark: SparkSession,
    source: str,
    root: str,
    window: AnalysisWindow,
    limit: dt.timedelta = LIMIT,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process the files that have arrived since the last run, then stop.

    Alerts that fall due between two runs come with the next files.  To get them without any
    new file, keep the query of ``start_lapse_alerts`` running.
    """
    before = spark.conf.get(_EMPTY_BATCHES)
    # With timers, empty batches would follow one another without end.
    spark.conf.set(_EMPTY_BATCHES, "false")
    try:
        query = start_lapse_alerts(spark, source, root, window, limit, max_files_per_trigger, availableNow=True)
    finally:
        spark.conf.set(_EMPTY_BATCHES, before)
    run_until_drained(query)


def _instant(micros: Column) -> Column:
    return ts("1970-01-01 00:00:00") + F.make_dt_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))


def read_lapse_alerts(spark: SparkSession, root: str, limit: dt.timedelta = LIMIT) -> DataFrame:
    """The alerts that hold after all changes so far."""
    changes = spark.read.schema(f"{_CHANGES}, batch_id long").parquet(f"{root}/lapse_changes")
    latest = changes.groupBy("customer_id", "last_purchase").agg(F.max_by(F.struct("returned", "holds"), "batch_id").alias("last"))
    return latest.where("last.holds").select(
        "customer_id",
        _instant(F.col("last_purchase")).alias("last_purchase_ts"),
        _instant(F.col("last_purchase") + limit // _MICROSECOND).alias("lapsed_at"),
        _instant(F.col("last.returned")).alias("returned_at"),
    )
