"""Every score cell of both rule schemes, and user-defined rule sets."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from rfmlens.functions.rules import DETAILED_DEFAULT, DETAILED_RULES, SIMPLIFIED_RULES
from rfmlens.operators import segments
from rfmlens.sources.schemas import SEGMENT_RULE_SCHEMA

DETAILED_LABELS = [r.label for r in DETAILED_RULES] + [DETAILED_DEFAULT]
SIMPLIFIED_LABELS = [r.label for r in SIMPLIFIED_RULES] + ["Other Customers"]

# Winning detailed rule (1-based position, 13 = catch-all) per R row; each F group lists M = 1..4.
DETAILED_GRID = {
    4: ["4 4 4 12", "3 3 4 12", "13 5 5 12", "13 2 2 1"],
    3: ["13 13 13 12", "13 13 6 6", "13 5 5 6", "13 2 2 2"],
    2: ["13 13 13 12", "11 11 6 6", "13 13 6 6", "13 13 13 12"],
    1: ["9 9 10 10", "9 9 6 6", "13 7 6 6", "13 7 7 7"],
}
# Winning simplified rule per R row for FM = 1..4.
SIMPLIFIED_GRID = {4: [4, 5, 2, 1], 3: [3, 5, 2, 2], 2: [10, 10, 6, 8], 1: [9, 7, 7, 8]}


def _scores(spark, with_nulls=False):
    domain = [1, 2, 3, 4, None] if with_nulls else [1, 2, 3, 4]
    rows = [(i, "X", r, f, m) for i, (r, f, m) in enumerate(itertools.product(domain, repeat=3))]
    df = spark.createDataFrame(rows, "customer_id long, country string, r_score int, f_score int, m_score int")
    return df.withColumns(
        {
            "recency": F.lit(1).cast("long"),
            "frequency": F.lit(1).cast("long"),
            "monetary": F.lit(1).cast("decimal(38,2)"),
            "rfm_score": F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
        }
    )


def test_detailed_cells(spark):
    got = {(r.r_score, r.f_score, r.m_score): r.rfm_segment for r in segments.detailed_segments(_scores(spark)).collect()}
    for r, groups in DETAILED_GRID.items():
        for f, cell in enumerate(groups, start=1):
            for m, rule in enumerate(cell.split(), start=1):
                assert got[(r, f, m)] == DETAILED_LABELS[int(rule) - 1], (r, f, m)
    assert "Cant Lose" not in got.values()


def test_detailed_null_scores(spark):
    got = {(r.r_score, r.f_score, r.m_score): r.rfm_segment for r in segments.detailed_segments(_scores(spark, True)).collect()}
    assert got[(1, 1, None)] == "Slipping / Lost Customers"
    assert got[(2, 2, None)] == "About To Sleep"
    assert got[(None, None, 4)] == "Big Spenders"
    assert got[(4, 4, None)] == "Other Customers"
    assert None not in got.values()


def test_simplified_cells(spark):
    scored = _scores(spark, True).withColumn("fm_score", F.floor((F.col("f_score") + F.col("m_score") + 1) / 2).cast("int"))
    got = {(r.r_score, r.fm_score): r.rfm_segment for r in segments.simplified_segments(scored).collect()}
    for r, cells in SIMPLIFIED_GRID.items():
        for fm, rule in enumerate(cells, start=1):
            assert got[(r, fm)] == SIMPLIFIED_LABELS[rule - 1], (r, fm)
    assert got[(None, 4)] == "Other Customers"
    assert got[(4, None)] == "Other Customers"


def _brute_force(rows, rules):
    out = {}
    for rule_set in {r[0] for r in rules}:
        for cid, r, f, m, fm in rows:
            best = None
            for rs, prio, label, rl, fl, ml, fml in rules:
                if rs != rule_set:
                    continue
                ok = all(lst is None or (v is not None and v in lst) for lst, v in ((rl, r), (fl, f), (ml, m), (fml, fm)))
                if ok and (best is None or (prio, label) < best):
                    best = (prio, label)
            out[(rule_set, cid)] = best
    return out


def test_user_rule_sets_against_brute_force(spark):
    # Rule sets made up for the test: a priority tie, an empty list, a label with a
    # leading blank, and a set without a catch-all.
    rules = [
        ("a", 10, "Top", [4], [3, 4], None, None),
        ("a", 10, " TOP", [4], None, None, None),
        ("a", 20, "Never", [], None, None, None),
        ("a", 30, "Mid", None, None, None, [2, 3]),
        ("b", 5, "Any", None, None, None, None),
        ("b", 1, "Low r", [1], None, [1, 2], None),
    ]
    rules_df = spark.createDataFrame(rules, SEGMENT_RULE_SCHEMA)
    domain = [1, 2, 3, 4, None]
    rows = []
    for i, (r, f, m) in enumerate(itertools.product(domain, repeat=3)):
        fm = None if f is None or m is None else (f + m + 1) // 2
        rows.append((i, r, f, m, fm))
    scored = spark.createDataFrame(
        [(cid, "X", r, f, m, fm) for cid, r, f, m, fm in rows],
        "customer_id long, country string, r_score int, f_score int, m_score int, fm_score int",
    )
    got = {(r.rule_set, r.customer_id): (r.priority, r.label) for r in segments.segments_by_rule_set(scored, rules_df).collect()}
    want = _brute_force(rows, rules)
    assert len(got) == len(want) == 2 * 125
    for key, best in want.items():
        assert got[key] == (best if best is not None else (None, None)), key


@pytest.mark.parametrize("slices", [1, 3])
def test_rule_sets_in_slices(spark, monkeypatch, slices):
    rules = [(f"set{i}", 1, f"L{i}", [i % 4 + 1], None, None, None) for i in range(7)]
    rules_df = spark.createDataFrame(rules, SEGMENT_RULE_SCHEMA)
    scored = spark.createDataFrame(
        [(1, "X", 1, 1, 1, 1), (2, None, None, 2, 2, 2)],
        "customer_id long, country string, r_score int, f_score int, m_score int, fm_score int",
    )
    monkeypatch.setattr(segments, "MAX_BROADCAST_CELLS", 125 * 7 // slices + 1)
    got = segments.segments_by_rule_set(scored, rules_df).collect()
    assert len(got) == 14
    assert {(r.rule_set, r.customer_id) for r in got if r.label is not None} == {("set0", 1), ("set4", 1)}
