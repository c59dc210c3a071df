"""Stopping, restarting and repeating jobs leaves their outputs as one clean run would.

Input files are the odd test tables' invoice lines split by arrival month and delivered
in two waves; streams process one file per trigger, so each wave is several batches.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import compare
from rfmlens.config import FISCAL_2023
from rfmlens.operators import metrics, profiling
from rfmlens.plans import reference_sql as ref
from rfmlens.plans import runs
from rfmlens.sources import export, ingest, tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def monthly_files(odd):
    table = pq.read_table(os.path.join(odd, "invoice_lines.parquet"))
    months = pc.strftime(table["loaded_at"], format="%Y-%m")
    parts = []
    for month in sorted(set(months.to_pylist())):
        parts.append((month, table.filter(pc.equal(months, month))))
    return parts


def _deliver(folder, parts):
    os.makedirs(folder, exist_ok=True)
    for month, part in parts:
        pq.write_table(part, os.path.join(folder, f"lines-{month}.parquet"))


@pytest.fixture(scope="module")
def con(odd):
    return compare.duck(odd)


def _assert_equal(df, con, sql):
    got, want = compare.spark_rows(df), compare.sql_rows(con, sql)
    assert got == want, compare.diff(got, want)


def test_daily_run_is_repeatable(spark, workdir, monthly_files, odd, con):
    landing = os.path.join(workdir, "landing")
    history = tables.segment_snapshots(spark, odd)
    _deliver(landing, monthly_files[:4])
    runs.daily_run(spark, landing, history, workdir)
    _deliver(landing, monthly_files[4:])
    first = compare.spark_rows(runs.daily_run(spark, landing, history, workdir))
    again = compare.spark_rows(runs.daily_run(spark, landing, history, workdir))
    assert first == again == compare.sql_rows(con, ref.CUSTOMER_SEGMENTS)
    lines = ingest.read_line_table(spark, f"{workdir}/lines")
    assert compare.spark_rows(lines) == compare.sql_rows(con, ref.ALL_LINES)
    _assert_equal(ingest.read_quarantine(spark, f"{workdir}/quarantine"), con, ref.QUARANTINE_INVALID_LINES)
    store = export.read_snapshot_store(spark, f"{workdir}/snapshots")
    stored_other = history.where("snapshot_date <> DATE'2024-01-01'")
    assert store.where("snapshot_date <> DATE'2024-01-01'").count() == stored_other.count()
    assert store.where("snapshot_date = DATE'2024-01-01'").count() == sum(first.values())
    counts = export.read_published(spark, f"{workdir}/published", "segment_counts", "2024-01-01", ["rfm_segment", "customer_cnt", "total_customers"])
    _assert_equal(counts, con, ref.SEGMENT_COUNTS)


def test_export_replaces_on_rerun(spark, workdir, odd, con):
    detailed, _ = runs.segment_tables(tables.invoice_lines(spark, odd))
    from rfmlens.operators.segments import segment_counts

    for _ in range(2):
        export.export_segments(detailed, segment_counts(detailed), workdir)
    _assert_equal(export.read_exported_segments(spark, workdir), con, ref.CUSTOMER_SEGMENTS)
    _assert_equal(export.read_exported_counts(spark, workdir), con, ref.SEGMENT_COUNTS)


def test_snapshot_upsert_replaces_only_its_date(spark, workdir, odd, con):
    store = f"{workdir}/snapshots"
    history = tables.segment_snapshots(spark, odd)
    detailed, _ = runs.segment_tables(tables.invoice_lines(spark, odd))
    export.seed_snapshot_store(history, store)
    export.upsert_snapshot(detailed, store, "2023-12-01")
    export.upsert_snapshot(detailed, store, "2023-12-01")
    merged = export.read_snapshot_store(spark, store).drop("written_at")
    kept = history.where("snapshot_date <> DATE'2023-12-01'").drop("written_at")
    assert compare.spark_rows(merged.where("snapshot_date <> DATE'2023-12-01'")) == compare.spark_rows(kept)
    assert merged.where("snapshot_date = DATE'2023-12-01'").count() == detailed.count()


def test_incremental_refresh_resumes(spark, workdir, odd, con):
    lines = tables.invoice_lines(spark, odd)
    early = lines.where("loaded_at < TIMESTAMP_NTZ'2023-07-15 00:00:00'")
    runs.refresh_customer_metrics(early, workdir, days_per_job=40)
    _assert_equal(
        spark.read.parquet(f"{workdir}/customer_metrics"),
        con,
        ref.RFM_BY_CUSTOMER.replace(
            "FROM invoice_lines WHERE invoice_ts",
            "FROM invoice_lines WHERE loaded_at < TIMESTAMP '2023-07-15 00:00:00' AND invoice_ts",
        ),
    )
    runs.refresh_customer_metrics(lines, workdir, days_per_job=40)
    result = runs.refresh_customer_metrics(lines, workdir, days_per_job=40)
    _assert_equal(result, con, ref.RFM_BY_CUSTOMER)


def test_incremental_refresh_keeps_lines_without_arrival_time(spark, workdir, odd):
    lines = tables.invoice_lines(spark, odd)
    # Lines that arrived in March lose their arrival time, as if the loader failed to stamp them.
    unstamped = lines.withColumn(
        "loaded_at",
        F.when(F.month("loaded_at") == 3, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("loaded_at")),
    )
    assert unstamped.where("loaded_at IS NULL").count() > 0
    runs.refresh_customer_metrics(unstamped, workdir, days_per_job=40)
    result = runs.refresh_customer_metrics(unstamped, workdir, days_per_job=40)
    assert compare.spark_rows(result) == compare.spark_rows(metrics.rfm_by_customer(lines, FISCAL_2023))


def test_incremental_refresh_takes_the_rest_of_a_day(spark, workdir):
    # Lines made up for the test: one in the morning, two more that afternoon, and the same without arrival time.
    schema = "invoice_no string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, unit_price decimal(18,4), customer_id long, country string, loaded_at timestamp_ntz"
    line = lambda no, customer, price, hour: (no, "s", "d", 1, dt.datetime(2023, 5, 1, 9), Decimal(price), customer, "UK", hour and dt.datetime(2023, 5, 2, hour))
    lines = [line("1", 1, "5", 10), line("2", 1, "7", 15), line("3", 2, "9", 16), line("4", 3, "1", None), line("5", 3, "2", None)]
    for known in ([lines[0], lines[3]], lines, lines):
        frame = spark.createDataFrame(known, schema)
        result = runs.refresh_customer_metrics(frame, workdir)
        assert compare.spark_rows(result) == compare.spark_rows(metrics.rfm_by_customer(frame, FISCAL_2023))


def test_runs_without_purchases_replace_what_was_stored(spark, workdir, odd):
    lines, none = tables.invoice_lines(spark, odd), tables.invoice_lines(spark, odd).where("false")
    for known in (lines, none):
        runs.publish_segments(known, workdir)
        stored = export.read_published_segments(spark, workdir, "2024-01-01")
        export.upsert_snapshot(stored, f"{workdir}/snapshots", "2024-01-01")
    assert stored.count() == 0 and export.read_snapshot_store(spark, f"{workdir}/snapshots").count() == 0


def test_quarantine_reasons_in_order(spark):
    # Rows made up for the test: each breaks one or more checks.
    rows = [
        ("   ", None, None, None, None, None, 1, "UK", None),
        ("1", None, None, None, None, None, 1, "UK", None),
        ("1", None, None, 5, None, None, 1, "UK", None),
    ]
    schema = "invoice_no string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, unit_price decimal(18,4), customer_id long, country string, loaded_at timestamp_ntz"
    got = [r.reason for r in profiling.quarantined(spark.createDataFrame(rows, schema)).collect()]
    assert got == ["missing_invoice_no", "missing_invoice_ts", "missing_invoice_ts"]


def test_monthly_snapshots_last_equals_year_metrics(spark, odd):
    lines = tables.invoice_lines(spark, odd)
    monthly = metrics.rfm_monthly_snapshots(lines, FISCAL_2023.start, ["2023-06-01 00:00:00", "2024-01-01 00:00:00"])
    last = monthly.where("as_of = TIMESTAMP_NTZ'2024-01-01 00:00:00'").drop("as_of")
    assert compare.spark_rows(last) == compare.spark_rows(metrics.rfm_by_customer(lines, FISCAL_2023))
