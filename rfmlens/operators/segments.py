"""Segment labels, counts, summaries, action lists and user-defined rule sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions.money import CENTS
from rfmlens.functions.rules import (
    DETAILED_DEFAULT,
    DETAILED_RULES,
    SIMPLIFIED_DEFAULT,
    SIMPLIFIED_RULES,
    Rule,
    first_match,
)
from rfmlens.functions.scores import fm_score
from rfmlens.operators.joins import join_null_safe
from rfmlens.sources.schemas import SEGMENT_COLUMNS


def label_detailed(
    scored: DataFrame,
    rules: Sequence[Rule] = DETAILED_RULES,
    default: str = DETAILED_DEFAULT,
    column: str = "rfm_segment",
) -> DataFrame:
    """Add ``column`` with the label of the first matching detailed rule, keeping every column."""
    return scored.withColumn(column, first_match(rules, default))


def detailed_segments(
    scored: DataFrame, rules: Sequence[Rule] = DETAILED_RULES, default: str = DETAILED_DEFAULT
) -> DataFrame:
    """Label scored rows with the first matching detailed rule; a projection."""
    return label_detailed(scored, rules, default).select(*SEGMENT_COLUMNS)


def simplified_segments(
    fm_scored: DataFrame, rules: Sequence[Rule] = SIMPLIFIED_RULES, default: str = SIMPLIFIED_DEFAULT
) -> DataFrame:
    """Label rows by recency score and combined FM score (ten ordered rules)."""
    cols = [*SEGMENT_COLUMNS[:-1], "fm_score", "rfm_segment"]
    return fm_scored.withColumn("rfm_segment", first_match(rules, default)).select(*cols)


def segment_counts(segments: DataFrame, label: str = "rfm_segment") -> DataFrame:
    """Rows per label beside the total of all rows, largest first.

    The grouped table has one row per label, so the grand total is a window over a
    handful of rows, not over customers.
    """
    counts = segments.groupBy(label).agg(F.count(F.lit(1)).alias("customer_cnt"))
    total = F.sum("customer_cnt").over(Window.partitionBy()).cast("long")
    return counts.withColumn("total_customers", total).orderBy(F.desc("customer_cnt"), F.asc(label))


def segment_counts_by(segments: DataFrame, by: Sequence[str], total_name: str) -> DataFrame:
    """Rows per (``by``, label) with the total of each ``by`` group."""
    counts = segments.groupBy(*by, "rfm_segment").agg(F.count(F.lit(1)).alias("customer_cnt"))
    return counts.withColumn(total_name, F.sum("customer_cnt").over(Window.partitionBy(*by)).cast("long"))


def segment_summary(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Size, share, average metrics and spend share per segment (optionally per ``by``).

    Shares divide by the totals of the ``by`` group; all ratios are doubles computed
    from exact sums.
    """
    grouped = segments.groupBy(*by, "rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_cnt"),
        F.sum("recency").alias("_sum_r"),
        F.count("recency").alias("_n_r"),
        F.sum("frequency").alias("_sum_f"),
        F.count("frequency").alias("_n_f"),
        F.sum("monetary").cast(CENTS).alias("total_monetary"),
        F.count("monetary").alias("_n_m"),
    )
    scope = Window.partitionBy(*by)
    all_rows = F.sum("customer_cnt").over(scope).cast("double")
    all_money = F.sum("total_monetary").over(scope).cast("double")
    money = F.col("total_monetary").cast("double")
    return grouped.select(
        *by,
        "rfm_segment",
        "customer_cnt",
        (F.col("customer_cnt").cast("double") / all_rows).alias("customer_share"),
        (F.col("_sum_r").cast("double") / F.col("_n_r").cast("double")).alias("avg_recency"),
        (F.col("_sum_f").cast("double") / F.col("_n_f").cast("double")).alias("avg_frequency"),
        F.when(F.col("_n_m") > 0, money / F.col("_n_m").cast("double")).alias("avg_monetary"),
        "total_monetary",
        F.when(all_money != 0, money / all_money).alias("monetary_share"),
    )


def top_by_segment(segments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending rows of each segment with their rank 1..k.

    Order: monetary descending with NULL last, then customer ascending, then country
    ascending with NULL first.  The ``rank <= k`` filter over ``row_number`` lets Spark
    keep only the top ``k`` per segment in every map task before the shuffle, so a
    segment holding a third of all customers never reaches one task whole.
    """
    order = Window.partitionBy("rfm_segment").orderBy(
        F.col("monetary").desc_nulls_last(), F.col("customer_id").asc(), F.col("country").asc_nulls_first()
    )
    return (
        segments.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("rfm_segment", F.col("rank").cast("int"), "customer_id", "country", "recency", "frequency", "monetary")
    )


# ---------------------------------------------------------------------------
# User-defined rule sets
# ---------------------------------------------------------------------------

#: Largest number of decision cells broadcast in one join.
MAX_BROADCAST_CELLS = 2_000_000
_SCORE_DOMAIN = [1, 2, 3, 4, None]


def _domain():
    return F.array(*[F.lit(v).cast("int") for v in _SCORE_DOMAIN])


def _allowed(column: str):
    # A NULL list allows every score, NULL included; a listed NULL matches nothing.
    listed = F.filter(F.col(column), lambda x: x.isNotNull())
    return F.coalesce(listed, _domain())


def rule_decisions(rules: DataFrame) -> DataFrame:
    """The winning rule of each rule set for every (r, f, m) score cell.

    Scores take five values (1-4 or NULL), so a rule set has 125 cells; fm follows from
    f and m.  Each rule is expanded to the cells it allows (an empty list allows none)
    and the lowest priority wins, ties broken by the smaller label.  Cells no rule
    matches keep a NULL label and priority.
    """
    cells = (
        rules.select("rule_set", "priority", "label", "fm_scores", F.explode(_allowed("r_scores")).alias("r_score"), "f_scores", "m_scores")
        .select("*", F.explode(_allowed("f_scores")).alias("f_score"))
        .select("*", F.explode(_allowed("m_scores")).alias("m_score"))
        .withColumn("fm_score", fm_score(F.col("f_score"), F.col("m_score")))
        .where(F.col("fm_scores").isNull() | F.coalesce(F.array_contains("fm_scores", F.col("fm_score")), F.lit(False)))
    )
    winners = cells.groupBy("rule_set", "r_score", "f_score", "m_score").agg(
        F.min(F.struct("priority", "label")).alias("w")
    )
    grid = (
        rules.select("rule_set")
        .distinct()
        .select("rule_set", F.explode(_domain()).alias("r_score"))
        .select("*", F.explode(_domain()).alias("f_score"))
        .select("*", F.explode(_domain()).alias("m_score"))
    )
    return join_null_safe(grid, winners, ["rule_set", "r_score", "f_score", "m_score"], "left").select(
        "rule_set", "r_score", "f_score", "m_score", F.col("w.label").alias("label"), F.col("w.priority").alias("priority")
    )


def segments_by_rule_set(fm_scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Label every scored row under every stored rule set.

    Each row meets exactly one decision cell per rule set, through a broadcast join on
    its three scores.  The decision table has 125 rows per rule set; its size is
    checked, and rule sets beyond the broadcast bound are processed in slices.
    """
    decisions = rule_decisions(rules)
    n_sets = rules.select("rule_set").distinct().count()
    slices = max(1, -(-n_sets * 125 // MAX_BROADCAST_CELLS))
    rows = fm_scored.select("customer_id", "country", "r_score", "f_score", "m_score")
    parts = []
    for part in range(slices):
        chosen = decisions if slices == 1 else decisions.where(F.pmod(F.hash("rule_set"), F.lit(slices)) == part)
        joined = join_null_safe(rows, F.broadcast(chosen), ["r_score", "f_score", "m_score"])
        parts.append(joined.select("rule_set", "customer_id", "country", "label", "priority"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_set_counts(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows per (rule set, label), unmatched rows under a NULL label, with set totals.

    Rows are counted per score cell first; only these cells, 125 at most, meet the rules.
    """
    scores = ["r_score", "f_score", "m_score"]
    cells = scored.groupBy(*scores).agg(F.count(F.lit(1)).alias("customers"))
    labelled = join_null_safe(cells, rule_decisions(rules), scores)
    counts = labelled.groupBy("rule_set", "label").agg(F.sum("customers").alias("customer_cnt"))
    return counts.withColumn("set_total", F.sum("customer_cnt").over(Window.partitionBy("rule_set")).cast("long"))
