"""Joins on grouping keys where NULL is a value of its own (``<=>``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping one copy of each key column.

    For inner, left and semi/anti joins the left keys are kept; for a full join the
    two sides are coalesced.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter"):
        out = joined
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
        return out.drop(*[f"__r_{k}" for k in keys])
    return joined.drop(*[f"__r_{k}" for k in keys])
