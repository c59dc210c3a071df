"""Quartile cut points, 1-4 scores, the RFM code and the combined FM score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions.money import CENTS
from rfmlens.functions.scores import fm_score, quartile_score, rfm_code
from rfmlens.operators.joins import join_null_safe
from rfmlens.operators.quantiles import DEFAULT_ACCURACY, collect_boundaries, quantiles, typed_literal
from rfmlens.session import materialize

METRICS = ("recency", "frequency", "monetary")
CUT_PERCENTS = (25, 50, 75, 100)
PREFIX = {"recency": "r", "frequency": "f", "monetary": "m"}


def global_cutpoints(
    metrics: DataFrame, method: str = "exact", accuracy: int = DEFAULT_ACCURACY
) -> dict[str, list | None]:
    """p25, p50, p75 and p100 of recency, frequency and monetary over all rows.

    Only these twelve values travel to the Spark driver; they become literals, so the
    scoring that follows is a projection with no join.
    """
    answer = quantiles(metrics, METRICS, CUT_PERCENTS, 100, method=method, accuracy=accuracy)
    return collect_boundaries(answer, metrics, METRICS, len(CUT_PERCENTS))


def cut_literals(metrics: DataFrame, cuts: dict[str, list | None]) -> dict[str, list[Column]]:
    out = {}
    for m in METRICS:
        dtype = metrics.schema[m].dataType
        vals = cuts[m] if cuts[m] is not None else [None] * len(CUT_PERCENTS)
        out[m] = [typed_literal(v, dtype) for v in vals]
    return out


def apply_scores(df: DataFrame, cuts: dict[str, Sequence[Column]]) -> DataFrame:
    """Add r_score, f_score, m_score and rfm_score from four cut points per metric."""
    r = quartile_score(F.col("recency"), cuts["recency"], reverse=True)
    f = quartile_score(F.col("frequency"), cuts["frequency"])
    m = quartile_score(F.col("monetary"), cuts["monetary"])
    scored = df.withColumns({"r_score": r, "f_score": f, "m_score": m})
    return scored.withColumn("rfm_score", rfm_code(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def attach_cutpoints(metrics: DataFrame, method: str = "exact", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Every metric row with the twelve global cut points r25..r100, f25..f100, m25..m100."""
    table = materialize(metrics)
    lits = cut_literals(table, global_cutpoints(table, method, accuracy))
    cols = [lits[m][i].alias(f"{PREFIX[m]}{p}") for m in METRICS for i, p in enumerate(CUT_PERCENTS)]
    return table.select(*metrics.columns, *cols)


def rfm_scores(metrics: DataFrame, method: str = "exact", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Score each metric row against the quartiles of all rows (global cut points)."""
    table = materialize(metrics)
    return apply_scores(table, cut_literals(table, global_cutpoints(table, method, accuracy)))


def group_cutpoints(
    metrics: DataFrame, keys: Sequence[str], method: str = "exact", accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One row per group of ``keys``: ``<metric>_p25 .. <metric>_p100`` for every metric."""
    answer = quantiles(metrics, METRICS, CUT_PERCENTS, 100, keys=keys, method=method, accuracy=accuracy)
    cols = []
    for m in METRICS:
        dtype = metrics.schema[m].dataType
        for i, p in enumerate(CUT_PERCENTS):
            pick = F.when((F.col("metric") == m) & (F.col("idx") == i), F.col("value"))
            cols.append(F.max(pick).cast(dtype).alias(f"{m}_p{p}"))
    return answer.groupBy(*keys).agg(*cols)


def rfm_scores_by_group(
    metrics: DataFrame, keys: Sequence[str], method: str = "exact", accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Score each row against the quartiles of its own group (such as its country)."""
    table = materialize(metrics)
    cuts = group_cutpoints(table, keys, method, accuracy)
    joined = join_null_safe(table, cuts, keys, "left")
    cut_cols = {m: [F.col(f"{m}_p{p}") for p in CUT_PERCENTS] for m in METRICS}
    return apply_scores(joined, cut_cols).select(*metrics.columns, "r_score", "f_score", "m_score", "rfm_score")


def add_fm_score(scored: DataFrame) -> DataFrame:
    """Add the combined frequency-monetary score of the simplified scheme."""
    return scored.withColumn("fm_score", fm_score(F.col("f_score"), F.col("m_score")))


def score_grid(scored: DataFrame) -> DataFrame:
    """Rows per (r, f, m) score cell, NULL scores a value of their own, and their share."""
    cells = scored.groupBy("r_score", "f_score", "m_score").agg(F.count(F.lit(1)).alias("customers"))
    # At most 125 cells, so the total over all cells is a window over a tiny table.
    total = F.sum("customers").over(Window.partitionBy())
    return cells.withColumn("share", F.col("customers").cast("double") / total.cast("double"))


def rf_grid(scored: DataFrame) -> DataFrame:
    """Recency by frequency score matrix with customer counts and spend."""
    return scored.groupBy("r_score", "f_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(CENTS).alias("total_monetary"),
        (F.sum("monetary").cast("double") / F.count("monetary").cast("double")).alias("avg_monetary"),
    )
