"""Quartile scores, the three-digit RFM code and the combined FM score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def quartile_score(value: Column, cuts: Sequence, reverse: bool = False) -> Column:
    """Score 1..4 by the closed-on-the-right intervals of four cut points.

    ``cuts`` are p25, p50, p75 and p100 (columns or literals).  ``value <= p25`` scores 1,
    up to ``value <= p100`` scoring 4; ``reverse`` turns that into 4..1 (recency, where a
    small value is good).  A NULL value, a NULL cut point or a value above p100 gives
    NULL, since there is no ``otherwise``.  Equal values always score alike, and equal
    cut points skip scores.
    """
    order = [4, 3, 2, 1] if reverse else [1, 2, 3, 4]
    expr = None
    for cut, score in zip(cuts, order):
        cond = value <= _as_col(cut)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.cast("int")


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """The digits R, F, M as text such as ``'413'``; NULL when any score is NULL."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def fm_score(f: Column, m: Column) -> Column:
    """Mean of the F and M scores, halves rounded up: sums 2 / 3-4 / 5-6 / 7-8 give 1..4."""
    return F.floor((f + m + F.lit(1)) / F.lit(2)).cast("int")
