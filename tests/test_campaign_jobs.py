"""Campaign groups and lapse alerts, on customers and lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import defaultdict
from decimal import Decimal

import numpy as np

from rfmlens.config import AnalysisWindow
from rfmlens.operators import campaigns
from rfmlens.plans import analysis, runs
from rfmlens.sources.schemas import INVOICE_LINE_SCHEMA
from rfmlens.streaming import lapses

SEGMENT_ROWS = "customer_id long, country string, monetary decimal(38,2), rfm_segment string"
YEAR = AnalysisWindow("2023-01-01 00:00:00", "2024-01-01 00:00:00")


def groups_of(df):
    return {r.customer_id: (r.rfm_segment, r.campaign_group) for r in df.collect()}


def test_a_tenth_of_every_label_is_control(spark):
    sizes = {"A": 1, "B": 4, "C": 5, "D": 14, "E": 15, "F": 3000}
    labels = [label for label, n in sizes.items() for _ in range(n)]
    rows = spark.createDataFrame([(i, "UK", Decimal(i), label) for i, label in enumerate(labels)], SEGMENT_ROWS)
    found = groups_of(campaigns.campaign_groups(rows))
    control = [i for i, (_, group) in found.items() if group == "control"]
    assert {label: sum(found[i][0] == label for i in control) for label in sizes} == {"A": 0, "B": 0, "C": 1, "D": 1, "E": 2, "F": 300}
    assert len(found) == len(labels)
    assert groups_of(campaigns.campaign_groups(rows.orderBy("monetary").repartition(5))) == found
    assert groups_of(campaigns.campaign_groups(rows, "another campaign")) != found


def test_customers_with_several_rows_take_the_label_of_the_highest_spend(spark):
    rows = [
        (1, "UK", Decimal(5), "low"), (1, "FR", Decimal(9), "high"), (2, "UK", None, "unknown"), (2, "UK ", Decimal(-3), "negative"),
        (3, "UK", Decimal(5), "later"), (3, None, Decimal(5), "no country"), (4, "b", None, "b"), (4, "B", None, "B"),
    ]
    found = groups_of(campaigns.campaign_groups(spark.createDataFrame(rows, SEGMENT_ROWS)))
    assert {i: label for i, (label, _) in found.items()} == {1: "high", 2: "negative", 3: "no country", 4: "B"}
    assert groups_of(campaigns.campaign_groups(spark.createDataFrame([], SEGMENT_ROWS))) == {}


def test_control_groups_resemble_their_segments(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    recency = {r.customer_id: r.recency for r in analysis.rfm_by_customer(spark, tables_dir).collect()}
    everyone, control = defaultdict(list), defaultdict(list)
    for i, (label, group) in groups_of(runs.campaign_groups(spark, tables_dir)).items():
        everyone[label].append(recency[i])
        if group == "control":
            control[label].append(recency[i])
    assert sum(map(len, everyone.values())) == len(recency)
    for label, ages in everyone.items():
        assert len(control[label]) == (len(ages) + 5) // 10
        if len(ages) >= 100:
            assert abs(np.mean(control[label]) - np.mean(ages)) <= 5 * np.std(ages) / math.sqrt(len(control[label]))


def write_lines(spark, folder, rows):
    lines = [("1", "A", "MADE UP", 1, at, Decimal(1), customer, "UK", at) for customer, at in rows]
    spark.createDataFrame(lines, INVOICE_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def alerts(spark, root, limit=lapses.LIMIT):
    return {(r.customer_id, r.last_purchase_ts): r.returned_at for r in lapses.read_lapse_alerts(spark, root, limit).collect()}


def test_late_lines_move_and_withdraw_alerts(spark, workdir):
    day = lambda text: dt.datetime.fromisoformat(f"2023-{text}")
    source, root = f"{workdir}/lines", f"{workdir}/out"
    write_lines(spark, source, [(1, day("01-01")), (1, day("09-01")), (2, day("10-03")), (3, day("10-03 00:01")), (4, day("01-01")), (4, day("04-01"))])
    lapses.run_lapse_alerts(spark, source, root, YEAR)
    assert alerts(spark, root) == {
        (1, day("01-01")): day("09-01"), (1, day("09-01")): None, (2, day("10-03")): None, (4, day("04-01")): None,
    }
    write_lines(spark, source, [(1, day("03-01")), (1, day("09-01")), (4, day("06-30 00:00:00.000001"))])
    write_lines(spark, source, [(1, day("11-30")), (2, day("12-31")), (2, day("12-31"))])
    lapses.run_lapse_alerts(spark, source, root, YEAR, max_files_per_trigger=1)
    assert alerts(spark, root) == {
        (1, day("03-01")): day("09-01"), (4, day("04-01")): day("06-30 00:00:00.000001"), (4, day("06-30 00:00:00.000001")): None,
    }


def test_alerts_fall_due_without_new_lines(spark, workdir):
    source, root, limit = f"{workdir}/lines", f"{workdir}/out", dt.timedelta(seconds=20)
    bought = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    write_lines(spark, source, [(1, bought)])
    window = AnalysisWindow("2023-01-01 00:00:00", "2999-01-01 00:00:00")
    query = lapses.start_lapse_alerts(spark, source, root, window, limit, processingTime="1 second")
    try:
        stop = time.monotonic() + 60
        while query.lastProgress is None and time.monotonic() < stop:
            time.sleep(0.2)
        while not (os.path.isdir(f"{root}/lapse_changes") and alerts(spark, root, limit)) and time.monotonic() < stop:
            time.sleep(1)
        assert dt.datetime.now(dt.UTC).replace(tzinfo=None) >= bought + limit
        assert alerts(spark, root, limit) == {(1, bought): None}
    finally:
        query.stop()
