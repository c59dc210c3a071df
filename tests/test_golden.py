"""Hand-derived results on fourteen edge-case lines.

The lines are made up for the test.  Window 2010-12-01 00:00 to 2011-12-01 00:00 (both
inclusive), recency measured to 2011-12-01 00:00.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rfmlens.config import AnalysisWindow
from rfmlens.operators import cleaning, metrics, profiling, scoring, segments, windows
from rfmlens.plans import analysis
from rfmlens.sources.schemas import INVOICE_LINE_SCHEMA, REPORT_WINDOW_SCHEMA

WINDOW = AnalysisWindow("2010-12-01 00:00:00", "2011-12-01 00:00:00", "2011-12-01 00:00:00")
LOADED = dt.datetime(2012, 1, 1)


def _line(no, when, customer, country, qty, price):
    stamp = dt.datetime.fromisoformat(when) if when else None
    money = Decimal(price) if price is not None else None
    return (no, "84029E", "LANTERN ", qty, stamp, money, customer, country, LOADED)


LINES = [
    _line("1001", "2010-12-01 00:00", 1, "UK", 2, "5.00"),  # start is inclusive
    _line("1002", "2011-11-30 17:00", 1, "UK", 1, "10.00"),  # recency 0, not 1
    _line("1002", "2011-11-30 17:00", 1, "UK", 1, "10.00"),  # a repeat adds to M, not F
    _line("C1003", "2011-11-30 18:00", 1, "UK", -1, "10.00"),  # cancellation dropped
    _line("1004", "2011-12-01 00:00", 2, "FR", 1, "1.005"),  # end inclusive; rounding
    _line("1005", "2011-12-01 08:00", 2, "FR", 1, "99.00"),  # end date but outside
    _line("1006", "2011-06-01 12:00", None, "UK", 3, "2.00"),  # guest
    _line("1006", "2011-06-01 12:01", None, "UK", 1, "0.00"),  # same invoice, second stamp
    _line("1007", "2011-11-01 00:00", 3, "UK", 1, "-4.00"),  # negative price kept
    _line("1008", "2011-11-21 00:01", 3, "DE", 4, "2.50"),  # second country
    _line(None, "2011-10-01 00:00", 4, "UK", 1, "7.00"),  # NULL invoice dropped
    _line("c1009", "2011-10-02 00:00", 4, "UK", -2, "3.00"),  # lower-case prefix kept
    _line("1010", "2011-01-01 00:00", 5, "UK", None, "3.00"),  # NULL monetary
    _line("1011", None, 5, "UK", 1, None),  # no time: outside every window
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, INVOICE_LINE_SCHEMA)


def test_line_filters(lines):
    assert cleaning.in_window(lines, WINDOW).count() == 12
    assert cleaning.identified_lines(lines, WINDOW).count() == 10
    assert cleaning.purchase_lines(lines, WINDOW).count() == 8
    assert [r.invoice_no for r in cleaning.lines_at_instant(lines, "2011-12-01 00:00:00").collect()] == ["1004"]
    assert sorted(r.invoice_no for r in cleaning.lines_on_date(lines, "2011-12-01").collect()) == ["1004", "1005"]


def test_profiles(lines):
    row = profiling.null_profile(lines, WINDOW).first()
    assert (row.number_rows, row.null_quantity, row.null_invoicedate, row.null_unitprice, row.null_customerid) == (
        12,
        1,
        0,
        0,
        2,
    )
    assert profiling.anonymous_invoices(lines).count() == 2
    negatives = [r.invoice_no for r in profiling.negative_quantity_lines(lines, WINDOW).collect()]
    assert negatives == ["C1003", "c1009"]


def test_null_profile_of_empty_input(lines):
    row = profiling.null_profile(lines.limit(0), WINDOW).first()
    assert row.number_rows == 0
    assert row.null_quantity is None and row.min_invoicedate is None


def test_customer_metrics(lines):
    got = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in metrics.rfm_by_customer(lines, WINDOW).collect()}
    assert got == {
        1: (0, 2, Decimal("30.0000")),
        2: (0, 1, Decimal("1.0050")),
        3: (9, 2, Decimal("6.0000")),
        4: (60, 1, Decimal("-6.0000")),
        5: (334, 1, None),
    }


def test_audit_agrees_with_metrics(lines):
    audit = metrics.customer_audit(lines, WINDOW, [1, 3]).collect()
    assert len(audit) == 5
    assert {(r.customer_id, r.frequency, r.monetary) for r in audit} == {
        (1, 2, Decimal("30.0000")),
        (3, 2, Decimal("6.0000")),
    }


EXPECTED = {
    (1, "UK"): (0, 2, Decimal("30.00"), "444", 4, "Best Customers", "Best Customers"),
    (2, "FR"): (0, 1, Decimal("1.01"), "412", 2, "New Customers", "Potential Loyalist"),
    (3, "DE"): (9, 1, Decimal("10.00"), "313", 2, "Other Customers", "Potential Loyalist"),
    (3, "UK"): (30, 1, Decimal("-4.00"), "211", 1, "Other Customers", "About To Sleep"),
    (4, "UK"): (60, 1, Decimal("-6.00"), "211", 1, "Other Customers", "About To Sleep"),
    (5, "UK"): (334, 1, None, None, None, "Slipping / Lost Customers", "Other Customers"),
}


@pytest.mark.parametrize("method", ["exact", "approx"])
def test_segment_table(lines, method):
    scored = scoring.add_fm_score(scoring.rfm_scores(metrics.rfm_by_customer_country(lines, WINDOW), method))
    detailed = {(r.customer_id, r.country): r for r in segments.detailed_segments(scored).collect()}
    simple = {(r.customer_id, r.country): r for r in segments.simplified_segments(scored).collect()}
    assert set(detailed) == set(EXPECTED)
    for key, (rec, freq, money, code, fm, label, simple_label) in EXPECTED.items():
        row = detailed[key]
        assert (row.recency, row.frequency, row.monetary, row.rfm_score, row.rfm_segment) == (rec, freq, money, code, label)
        assert (simple[key].fm_score, simple[key].rfm_segment) == (fm, simple_label)


def test_cut_points(lines):
    table = metrics.rfm_by_customer_country(lines, WINDOW)
    cuts = scoring.global_cutpoints(table)
    assert cuts["recency"] == [0, 9, 60, 334]
    assert cuts["frequency"] == [1, 1, 1, 2]
    assert cuts["monetary"] == [Decimal("-4.00"), Decimal("1.01"), Decimal("10.00"), Decimal("30.00")]


def test_segment_counts_sum_to_total(lines):
    table = segments.detailed_segments(scoring.rfm_scores(metrics.rfm_by_customer_country(lines, WINDOW)))
    counts = segments.segment_counts(table).collect()
    assert sum(r.customer_cnt for r in counts) == 6
    assert {r.total_customers for r in counts} == {6}
    assert [r.customer_cnt for r in counts] == sorted((r.customer_cnt for r in counts), reverse=True)


def test_ranges_of_all_lines(lines):
    assert tuple(profiling.range_profile(lines).first()) == (
        dt.datetime(2010, 12, 1), dt.datetime(2011, 12, 1, 8), -2, 4, Decimal("-4.0000"), Decimal("99.0000"),
    )


def test_lines_per_customer_are_ordered(lines):
    got = [tuple(r) for r in profiling.lines_per_customer(lines, WINDOW).collect()]
    assert got == [(1, 4, 12), (None, 2, 12), (3, 2, 12), (4, 2, 12), (2, 1, 12), (5, 1, 12)]


def test_metrics_report_is_ordered_by_customer(spark, sf0001):
    ids = [r.customer_id for r in analysis.rfm_by_customer(spark, sf0001).collect()]
    assert ids and ids == sorted(ids)


def test_recency_of_each_purchase(lines):
    got = sorted((r.customer_id, r.recency) for r in metrics.purchase_recency(lines, WINDOW).collect())
    assert got == [(1, 0), (1, 365), (2, 0), (3, 9), (3, 30), (4, 60), (5, 334)]


def test_cancellations_against_signs(lines):
    got = {tuple(r)[:3]: r.line_count for r in profiling.cancellation_check(lines, WINDOW).collect()}
    assert got == {
        (False, False, False): 5,
        (True, True, False): 1,
        (False, False, True): 1,
        (None, False, False): 1,
        (False, True, False): 1,
        (False, None, False): 1,
    }


def test_segment_summary(lines):
    table = segments.detailed_segments(scoring.rfm_scores(metrics.rfm_by_customer_country(lines, WINDOW)))
    got = {r.rfm_segment: tuple(r)[1:] for r in segments.segment_summary(table).collect()}
    assert got["Other Customers"] == (3, 0.5, 33.0, 1.0, 0.0, Decimal("0.00"), 0.0)
    assert got["Slipping / Lost Customers"] == (1, pytest.approx(1 / 6), 334.0, 1.0, None, None, None)
    assert got["Best Customers"][5:] == (Decimal("30.00"), pytest.approx(30 / 31.01))


@pytest.fixture(scope="module")
def report_windows(spark):
    until, evening = dt.datetime(2011, 11, 30, 17), dt.datetime(2011, 12, 1, 7, 59, 59)
    as_of = dt.datetime(2011, 12, 1)
    rows = [(1, "until", dt.datetime(2010, 12, 1), until, as_of), (2, "from", until, evening, as_of), (3, "backwards", evening, until, as_of)]
    return spark.createDataFrame(rows, REPORT_WINDOW_SCHEMA)


def test_windows_that_share_an_instant(lines, report_windows):
    purchases = cleaning.not_cancelled(cleaning.identified(lines))
    got = {(r.window_id, r.customer_id, r.country): (r.recency, r.frequency, r.monetary) for r in windows.metrics_by_window(purchases, report_windows).collect()}
    assert got == {
        (1, 1, "UK"): (0, 2, Decimal("30.0000")),
        (1, 3, "UK"): (30, 1, Decimal("-4.0000")),
        (1, 3, "DE"): (9, 1, Decimal("10.0000")),
        (1, 4, "UK"): (60, 1, Decimal("-6.0000")),
        (1, 5, "UK"): (334, 1, None),
        (2, 1, "UK"): (0, 1, Decimal("20.0000")),
        (2, 2, "FR"): (0, 1, Decimal("1.0050")),
    }


def test_score_history_shows_gaps(lines, report_windows):
    rows = windows.score_history(lines, report_windows).collect()
    assert len(rows) == 18
    assert sum(r.frequency is None for r in rows) == 11
    assert {r.rfm_score for r in rows if r.window_id == 3} == {None}


def test_no_valid_window_gives_no_rows(lines, report_windows):
    backwards = report_windows.where("window_id = 3")
    assert windows.segments_by_window(lines, backwards).count() == 0
    assert windows.score_history(lines, backwards.limit(0)).count() == 0
