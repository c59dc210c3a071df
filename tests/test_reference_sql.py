"""Every standard report equals its reference SQL over the sf0.01 tables and the odd tables.

The odd tables carry NULLs in every column, repeated rows and repeated keys.  The
session runs in a non-UTC time zone to prove that zone-less times never shift.
"""

from __future__ import annotations

import os

import pytest

import compare
from rfmlens.plans import analysis, runs
from rfmlens.plans import reference_sql as ref

JOBS = {
    **{name: getattr(analysis, name) for name in ref.REFERENCE_SQL if hasattr(analysis, name)},
    "customer_segments": runs.customer_segments,
    "customer_segments_simplified": runs.customer_segments_simplified,
    "next_product_offers": runs.next_product_offers,
    "snapshot_history_audit": runs.snapshot_history_audit,
    "segment_publication": runs.segment_publication,
    "quarantine_invalid_lines": runs.quarantine_invalid_lines,
}


def test_every_reference_has_a_job():
    assert set(ref.REFERENCE_SQL) <= set(JOBS)


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: compare.duck(os.path.join(data_root, name)) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ref.REFERENCE_SQL))
def test_report_matches_sql(spark, data_root, connections, scale, name):
    tables_dir = os.path.join(data_root, scale)
    got = compare.spark_rows(JOBS[name](spark, tables_dir))
    want = compare.sql_rows(connections[scale], ref.REFERENCE_SQL[name])
    assert got == want, compare.diff(got, want)
