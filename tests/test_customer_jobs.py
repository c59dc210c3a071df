"""Jobs that act on customers, on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest

from rfmlens.config import AnalysisWindow
from rfmlens.operators import clusters, offers, returns, sensitivity
from rfmlens.plans import analysis, runs
from rfmlens.sources import publication
from rfmlens.sources.schemas import INVOICE_LINE_SCHEMA

WINDOW = AnalysisWindow("2023-01-01 00:00:00", "2024-01-01 00:00:00")


def line(no, when, customer=1, stock="A", quantity=1, country="UK", price="1.00", loaded="2023-01-01"):
    at = lambda t: dt.datetime.fromisoformat(t)
    return (no, stock, "MADE UP", quantity, at(when), Decimal(price), customer, country, at(loaded))


def table(spark, rows):
    return spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)


def test_cancellations_find_the_latest_purchase_that_fits(spark):
    lines = [
        line("10", "2023-01-01", quantity=9), line("12", "2023-02-01", quantity=3), line("11", "2023-02-01", quantity=5),
        line("11", "2023-02-01", quantity=5), line("13", "2023-03-01", quantity=1), line("9", "2023-03-05", stock="B", quantity=50),
        line("C1", "2023-02-01", quantity=-3), line("C2", "2023-03-02 12:00", quantity=-4), line("C3", "2023-03-03", quantity=-6),
        line("C4", "2023-03-03", quantity=-10), line("C5", "2022-12-31", quantity=-1), line("C6", "2023-03-03", stock=None, quantity=-1),
        line("C7", "2023-03-03", customer=2, quantity=-1), line("c8", "2023-03-01 06:00", quantity=-1), line("C9", "2023-03-04", quantity=-1),
    ]
    found = returns.cancellation_matches(table(spark, lines), WINDOW).collect()
    assert {r.invoice_no: (r.purchase_invoice_no, r.days_kept) for r in found} == {
        "C1": ("11", 0), "C2": ("11", 29), "C3": ("10", 61), "C4": (None, None), "C6": (None, None), "C7": (None, None), "C9": ("13", 3),
    }


def test_offers_leave_out_what_the_customer_bought_anywhere(spark):
    rows = [(1, "UK", "Best"), (2, None, "Best"), (3, "UK", "Best"), (3, "FR", "Other"), (4, "UK", "Best")]
    bought = {(1, "UK"): "ABC", (2, None): "AB", (3, "UK"): "A", (3, "FR"): "D", (4, "UK"): "AX"}
    purchases = [line("1", "2023-01-01", c, p, country=land) for (c, land), codes in bought.items() for p in codes * 2]
    goods = spark.createDataFrame([(p, p == "X") for p in "ABCDX"], "stock_code string, is_service boolean")
    segments = spark.createDataFrame(rows, "customer_id long, country string, rfm_segment string")
    found = offers.next_product_offers(segments, table(spark, purchases), goods).collect()
    assert sorted((r.customer_id, r.offer_rank, r.stock_code, r.segment_buyers, r.segment_share) for r in found) == [
        (2, 1, "C", 1, 0.25), (3, 1, "B", 2, 0.5), (3, 2, "C", 1, 0.25), (4, 1, "B", 2, 0.5), (4, 2, "C", 1, 0.25),
    ]


def plain_k_means(points, k, seed):
    draw = np.random.default_rng(seed)
    centres = points[draw.choice(len(points), k, replace=False)]
    while True:
        own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
        if np.allclose(new, centres):
            return ((points - centres[own]) ** 2).sum()
        centres = new


def test_clusters_are_close_to_the_best_of_many_starts(spark, sf0001):
    rows = analysis.customer_clusters(spark, sf0001).collect()
    logs = np.log1p(np.maximum(0, np.array([(r.recency, r.frequency, float(r.monetary)) for r in rows])))
    points, own = (logs - logs.mean(axis=0)) / logs.std(axis=0), np.array([r.cluster for r in rows])
    assert set(own) == {1, 2, 3, 4, 5}
    centres = np.array([points[own == i].mean(axis=0) for i in range(1, 6)])
    far = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    assert (far[np.arange(len(own)), own - 1] <= far.min(axis=1) + 0.01).all()
    assert (far[np.arange(len(own)), own - 1] ** 2).sum() <= 1.2 * min(plain_k_means(points, 5, seed) for seed in range(20))
    assert (np.diff(centres[:, 2]) < 0).all()


@pytest.mark.parametrize("values, expected", [([], []), ([5, 5], [1, 1]), ([5, 90, 5, 20], [1, 2, 3, 3]), ([None], [])])
def test_clusters_of_few_customers(spark, values, expected):
    rows = [(i, 10, 1, None if v is None else Decimal(v)) for i, v in enumerate(values)]
    found = clusters.customer_clusters(spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary decimal(38,4)"))
    assert sorted(r.cluster for r in found.collect()) == expected


def test_repurchase_without_lines(spark, workdir):
    assert runs.repurchase_run(table(spark, []), workdir).collect() == []


def test_readers_see_whole_versions_only(spark, workdir):
    numbers = lambda n: {"a": lambda _: spark.range(n), "b": lambda folder: spark.read.parquet(f"{folder}/a")}
    assert publication.current_version(spark, workdir) is None
    first = publication.publish(spark, workdir, numbers(3))

    def broken(_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publication.publish(spark, workdir, {**numbers(9), "c": broken})
    assert publication.current_version(spark, workdir) == first
    publication.publish(spark, workdir, numbers(4))
    publication.publish(spark, workdir, numbers(4))
    assert [publication.read_published_table(spark, workdir, name).count() for name in "ab"] == [4, 4]
    assert spark.read.parquet(f"{first}/b").count() == 3


def test_finished_snapshots_are_not_rebuilt(spark, workdir, monkeypatch):
    kind = "snapshot_date date, customer_id long, country string, rfm_segment string"
    stored = spark.createDataFrame([(dt.date(2023, m, 1), 1, "UK", "Best Customers") for m in (7, 8)], kind)
    lines = table(spark, [line("1", "2023-06-01", loaded="2023-06-02"), line("2", "2023-06-01", customer=2, loaded="2023-07-02")])
    made, real = [], runs.segment_tables

    def stops_at_the_second(known, window):
        made.append(window.end[:10])
        if len(made) == 2:
            raise RuntimeError("stopped")
        return real(known, window)

    monkeypatch.setattr(runs, "segment_tables", stops_at_the_second)
    with pytest.raises(RuntimeError):
        runs.rebuild_snapshots(lines, stored, workdir)
    rebuilt = runs.rebuild_snapshots(lines, stored, workdir)
    assert made == ["2023-07-01", "2023-08-01", "2023-08-01"]
    assert sorted((r.snapshot_date.month, r.customer_id) for r in rebuilt.collect()) == [(7, 1), (8, 1), (8, 2)]


def test_snapshots_are_rebuilt_from_one_reading_of_the_lines(spark, workdir, monkeypatch):
    days = [dt.date(2023, m, 1) for m in (7, 8, 9)]
    kind = "snapshot_date date, customer_id long, country string, rfm_segment string"
    stored = spark.createDataFrame([(day, 1, "UK", "Best Customers") for day in days], kind)
    rows = [
        line("1", "2023-06-01", loaded="2023-07-01"), line("2", "2023-06-20", loaded="2023-07-01 00:00:01"), line("2", "2023-06-20", quantity=-4),
        line("3", "2023-08-01", customer=2), line("4", "2023-08-01 00:00:01", customer=2, country=None), line("4", "2023-06-05", customer=2, country=None),
        line("5", "2023-05-01", customer=3, price="7.77", loaded="2023-08-15"), line("C6", "2023-05-01", customer=3), line("7", "2022-12-31", customer=4),
    ]
    rows += [rows[0], (None, *rows[0][1:]), (*rows[0][:6], None, *rows[0][7:]), (*rows[0][:8], None), ("8", "A", None, None, *rows[0][4:5], None, 5, "UK", rows[0][8])]
    table(spark, rows).write.parquet(f"{workdir}/lines")
    lines, known, real = spark.read.parquet(f"{workdir}/lines"), [], runs.segment_tables

    def noted(given, window):
        known.append(given)
        return real(given, window)

    monkeypatch.setattr(runs, "segment_tables", noted)
    rebuilt = runs.rebuild_snapshots(lines, stored, f"{workdir}/audit")
    assert len(known) == 3 and not any(given.inputFiles() for given in known)
    for day in days:
        instant = f"{day} 00:00:00"
        expected = real(lines.where(lines.loaded_at <= instant), AnalysisWindow("2023-01-01 00:00:00", instant, instant))[0]
        folder = f"{workdir}/audit/rebuilt/snapshot_date={day}"
        assert sorted(spark.read.parquet(folder).collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert {r.customer_id for r in rebuilt.collect()} == {1, 2, 3, 5}


def test_repeated_lines_meet_within_their_invoice(spark):
    twice = [line("1", "2023-02-01", quantity=3)] * 2
    unknown = [("1", None, None, 1, dt.datetime(2023, 2, 1), Decimal(2), 1, None, day) for day in (None, dt.datetime(2023, 3, 1))]
    rows = [
        *twice, line("1", "2023-02-01 00:01", quantity=3), (*twice[0][:2], "MADE UP TOO", *twice[0][3:]), (*twice[0][:2], None, *twice[0][3:]),
        *unknown, *[line("1", "2023-02-01", quantity=-2, customer=2)] * 3, *[(*twice[0][:3], None, *twice[0][4:6], 3, *twice[0][7:])] * 2,
    ]
    invoices = sensitivity._invoices(table(spark, rows), WINDOW)
    found = {(r.customer_id, r.country): (r.last_ts.minute, r.value, r.value_once, r.value_plain) for r in invoices.collect()}
    assert found == {(1, "UK"): (1, 15, 12, 15), (1, None): (0, 4, 2, 4), (2, "UK"): (0, -6, -2, None), (3, "UK"): (0, None, None, None)}
    shuffles = [x for x in invoices._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x]
    assert shuffles and not any("stock_code" in x.partition("hashpartitioning")[2] for x in shuffles)
