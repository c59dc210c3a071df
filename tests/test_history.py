"""Segment spells and transitions over a snapshot history, and purchase cohorts, on hand-made rows.

All rows are made up for the test.  Each result is checked against a brute-force walk
written in plain Python.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from rfmlens.config import AnalysisWindow
from rfmlens.operators import cohorts, snapshots
from rfmlens.sources.schemas import INVOICE_LINE_SCHEMA, SEGMENT_SNAPSHOT_SCHEMA

D = [dt.date(2023, m, 1) for m in (7, 8, 9, 10, 11)]
WRITTEN = dt.datetime(2023, 12, 31)

# (snapshot date, customer, country, segment)
HISTORY = [
    (D[0], 1, "UK", "Loyal"),
    (D[1], 1, "UK", "Loyal"),
    (D[2], 1, "UK", "At Risk"),
    (D[3], 1, "UK", "Loyal"),  # back in an earlier segment: a new spell
    (D[4], 1, "UK", "Loyal"),
    (D[0], 2, "FR", "New"),
    (D[2], 2, "FR", "New"),  # missing on D[1]: the spell breaks
    (D[0], 3, None, None),  # NULL country and segment are values
    (D[1], 3, None, None),
    (D[4], 4, "DE", "Best"),
    (None, 5, "UK", "Best"),  # no date: cannot be placed
]


def _snapshot_frame(spark):
    rows = [(d, c, k, 1, 1, Decimal("1.00"), "111", s, WRITTEN) for d, c, k, s in HISTORY]
    return spark.createDataFrame(rows, SEGMENT_SNAPSHOT_SCHEMA)


def _brute_spells():
    dates = sorted({d for d, *_ in HISTORY if d is not None})
    labels = defaultdict(dict)
    for d, c, k, s in HISTORY:
        if d is not None:
            labels[(c, k)][d] = s
    spells = []
    for (c, k), by_date in labels.items():
        run = None  # [segment, first date, last date, snapshots]
        for d in dates:
            if run and (d not in by_date or by_date[d] != run[0]):
                spells.append((c, k, *run, run[2] == dates[-1]))
                run = None
            if d in by_date:
                if run:
                    run[2], run[3] = d, run[3] + 1
                else:
                    run = [by_date[d], d, d, 1]
        if run:
            spells.append((c, k, *run, run[2] == dates[-1]))
    return sorted(spells, key=repr)


def test_spells_match_brute_force(spark):
    latest = snapshots.latest_snapshots(_snapshot_frame(spark))
    got = list(
        (r.customer_id, r.country, r.rfm_segment, r.first_snapshot, r.last_snapshot, r.snapshot_count, r.is_open)
        for r in snapshots.segment_spells(latest).collect()
    )
    assert sorted(got, key=repr) == _brute_spells()
    assert (1, "UK", "Loyal", D[3], D[4], 2, True) in got
    assert (2, "FR", "New", D[0], D[0], 1, False) in got


def test_dwell_summary_counts_only_closed_spells(spark):
    spells = snapshots.segment_spells(snapshots.latest_snapshots(_snapshot_frame(spark)))
    rows = {r.rfm_segment: r for r in snapshots.segment_dwell_summary(spells).collect()}
    assert rows["Loyal"].spells == 2 and rows["Loyal"].closed_spells == 1
    assert rows["Loyal"].avg_closed_snapshots == 2.0
    assert rows["Best"].closed_spells == 0 and rows["Best"].avg_closed_snapshots is None
    assert rows[None].longest_spell == 2


def _brute_transitions():
    dates = sorted({d for d, *_ in HISTORY if d is not None})
    labels = defaultdict(dict)
    for d, c, k, s in HISTORY:
        if d is not None:
            labels[(c, k)][d] = s
    counts = defaultdict(int)
    for by_date in labels.values():
        for before, after in zip(dates, dates[1:]):
            if before in by_date or after in by_date:
                move = (before, after, by_date.get(before), by_date.get(after), before not in by_date, after not in by_date)
                counts[move] += 1
    return sorted(((*k, n) for k, n in counts.items()), key=repr)


def test_transitions_match_brute_force(spark):
    latest = snapshots.latest_snapshots(_snapshot_frame(spark))
    got = [tuple(r) for r in snapshots.snapshot_transitions(latest).collect()]
    assert sorted(got, key=repr) == _brute_transitions()
    assert (D[1], D[2], "Loyal", "At Risk", False, False, 1) in got
    assert (D[0], D[1], "New", None, False, True, 1) in got
    assert (D[3], D[4], None, "Best", True, False, 1) in got


WINDOW = AnalysisWindow("2023-01-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 00:00:00")

# (invoice, time, customer, quantity, price)
LINES = [
    ("1", "2023-01-05 10:00", 1, 1, "1.00"),
    ("2", "2023-01-20 10:00", 1, 1, "1.00"),  # same month: counted once
    ("3", "2023-03-01 00:00", 1, 1, "1.00"),
    ("4", "2023-01-31 23:59", 2, 1, "1.00"),
    ("C5", "2023-02-02 10:00", 2, -1, "1.00"),  # cancellation: not a purchase
    ("6", "2023-02-10 10:00", 3, 1, "1.00"),
    ("7", "2023-04-10 10:00", 3, 1, None),  # NULL price still a purchase
    ("8", "2024-01-01 00:00", 3, 1, "1.00"),  # window end included: January 2024
    ("9", "2023-05-01 10:00", None, 1, "1.00"),  # guest
    ("10", "2022-12-31 23:59", 4, 1, "1.00"),  # before the window
]


def _brute_retention():
    months = defaultdict(set)
    for no, when, customer, _, _ in LINES:
        stamp = dt.datetime.fromisoformat(when)
        if customer is None or no.startswith("C") or not (dt.datetime(2023, 1, 1) <= stamp <= dt.datetime(2024, 1, 1)):
            continue
        months[customer].add((stamp.year, stamp.month))
    active = defaultdict(int)
    size = defaultdict(int)
    for seen in months.values():
        first = min(seen)
        size[first] += 1
        for y, m in seen:
            active[(first, (y - first[0]) * 12 + m - first[1])] += 1
    return sorted(
        (dt.date(f[0], f[1], 1), offset, size[f], n, n / size[f]) for (f, offset), n in active.items()
    )


def test_cohort_retention_matches_brute_force(spark):
    rows = [
        (no, "X", "ITEM", qty, dt.datetime.fromisoformat(when), Decimal(p) if p else None, c, "UK", WRITTEN)
        for no, when, c, qty, p in LINES
    ]
    frame = spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)
    got = sorted(tuple(r) for r in cohorts.cohort_retention(frame, WINDOW).collect())
    assert got == _brute_retention()
    assert (dt.date(2023, 1, 1), 0, 2, 2, 1.0) in got
    assert (dt.date(2023, 2, 1), 11, 1, 1, 1.0) in got
