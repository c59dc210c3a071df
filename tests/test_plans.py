"""Physical plans stay JVM-side, push filters into the scan and never pair every row."""

from __future__ import annotations

import contextlib
import io

import pytest

from rfmlens.plans import analysis


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_REPORTS = [
    "purchase_lines",
    "rfm_by_customer",
    "lines_per_customer",
    "customer_audit",
    "quartile_arrays",
    "percentile_arrays",
    "rfm_scores",
    "customer_segment_table",
    "segment_counts",
    "segment_summary",
    "top_customers_by_segment",
    "segments_by_rule_set",
    "rfm_scores_by_country",
    "segment_report_by_window",
    "rfm_monthly_snapshots",
    "latest_segment_snapshots",
    "segment_transitions",
    "customer_cohort_retention",
    "segment_dwell_time",
    "snapshot_transitions",
    "rfm_scores_by_window",
    "segment_backtest",
    "segment_revenue_forecast",
    "customer_category_segments",
]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_and_no_pairing(spark, sf0001, name):
    text = plan_text(getattr(analysis, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_purchase_filters_reach_the_scan(spark, sf0001):
    text = plan_text(analysis.rfm_by_customer(spark, sf0001))
    scan = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert scan, text
    pushed = scan[0]
    for part in ("IsNotNull(invoice_ts)", "GreaterThanOrEqual(invoice_ts", "LessThanOrEqual(invoice_ts", "IsNotNull(customer_id)", "IsNotNull(invoice_no)"):
        assert part in pushed, part
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "description" not in read and "stock_code" not in read and "loaded_at" not in read


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(analysis.top_customers_by_segment(spark, sf0001))
    assert text.count("WindowGroupLimit") >= 2


def test_grand_total_is_a_subquery(spark, sf0001):
    text = plan_text(analysis.lines_per_customer(spark, sf0001))
    assert "Subquery" in text and "Window" not in text


def test_cohort_months_shuffle_lines_once(spark, sf0001):
    text = plan_text(analysis.customer_cohort_retention(spark, sf0001))
    nodes = [line.strip() for line in text.splitlines() if line.startswith("(")]
    scan = nodes.index(next(n for n in nodes if "Scan parquet" in n))
    after_scan = nodes[scan:]
    # Below the explode of month sets there is exactly one exchange: the customer aggregate.
    until_explode = after_scan[: after_scan.index(next(n for n in after_scan if "Generate" in n))]
    assert sum("Exchange" in n for n in until_explode) == 1, text
    assert "Not(StringStartsWith(invoice_no,C))" in text


@pytest.mark.parametrize("name", ["rfm_monthly_snapshots", "monthly_revenue_by_country", "invoice_conflicts"])
def test_lines_are_scanned_once_and_summed_before_the_shuffle(spark, sf0001, name):
    text = plan_text(getattr(analysis, name)(spark, sf0001))
    nodes = [line.strip() for line in text.splitlines() if line.startswith("(")]
    assert sum("Scan parquet" in n for n in nodes) == 1
    before = nodes[: nodes.index(next(n for n in nodes if "Exchange" in n))]
    assert any("HashAggregate" in n for n in before) and not any("Expand" in n for n in before), text
