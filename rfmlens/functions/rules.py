"""Ordered segment rules and their compilation into one ``CASE WHEN`` expression.

A rule lists the allowed scores per dimension; ``None`` means any score, NULL included.
The first matching rule wins.  A NULL score is in no list, so it can only meet rules
that leave its dimension open.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    label: str
    allowed: Mapping[str, Sequence[int] | None]


def _rule(label: str, **allowed) -> Rule:
    return Rule(label, allowed)


# The twelve ordered detailed rules over (r_score, f_score, m_score) and the catch-all
# label.  "Cant Lose" is spelt without an apostrophe, and it can never win: the rule
# before it already takes all of its cells.
DETAILED_RULES = (
    _rule("Best Customers", r_score=[4], f_score=[4], m_score=[4]),
    _rule("Loyal Customers", r_score=[3, 4], f_score=[4], m_score=[2, 3, 4]),
    _rule("Promising Customers", r_score=[4], f_score=[2], m_score=[1, 2]),
    _rule("New Customers", r_score=[4], f_score=[1, 2], m_score=[1, 2, 3]),
    _rule("Potential Loyalist", r_score=[3, 4], f_score=[3, 4], m_score=[2, 3]),
    _rule("Needs Attention", r_score=[1, 2, 3], f_score=[2, 3], m_score=[3, 4]),
    _rule("At Risk", r_score=[1], f_score=[3, 4], m_score=[2, 3, 4]),
    _rule("Cant Lose", r_score=[1], f_score=[2, 3], m_score=[3, 4]),
    _rule("Hibernating", r_score=[1], f_score=[1, 2], m_score=[1, 2]),
    _rule("Slipping / Lost Customers", r_score=[1], f_score=[1], m_score=None),
    _rule("About To Sleep", r_score=[2], f_score=[2], m_score=None),
    _rule("Big Spenders", r_score=None, f_score=None, m_score=[4]),
)
DETAILED_DEFAULT = "Other Customers"

# The ten ordered simplified rules over (r_score, fm_score) and the catch-all label,
# which only rows with a NULL score reach.
SIMPLIFIED_RULES = (
    _rule("Best Customers", r_score=[4], fm_score=[4]),
    _rule("Loyal Customers", r_score=[3, 4], fm_score=[3, 4]),
    _rule("Promising Customers", r_score=[3], fm_score=[1]),
    _rule("New Customers", r_score=[4], fm_score=[1]),
    _rule("Potential Loyalist", r_score=[3, 4], fm_score=[2]),
    _rule("Needs Attention", r_score=[2], fm_score=[3]),
    _rule("At Risk", r_score=[1], fm_score=[2, 3]),
    _rule("Cant Lose", r_score=[1, 2], fm_score=[4]),
    _rule("Lost Customers", r_score=[1], fm_score=[1]),
    _rule("About To Sleep", r_score=[2], fm_score=[1, 2]),
)
SIMPLIFIED_DEFAULT = "Other Customers"


def _matches(rule: Rule) -> Column:
    cond = F.lit(True)
    for column, allowed in rule.allowed.items():
        if allowed is None:
            continue
        cond = cond & F.col(column).isin(list(allowed))
    return cond


def first_match(rules: Sequence[Rule], default: str | None) -> Column:
    """Label of the first matching rule, folded into a single ``CASE WHEN``.

    A NULL membership test counts as no match, so rows fall through to later rules.
    """
    expr = None
    for rule in rules:
        cond = F.coalesce(_matches(rule), F.lit(False))
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))
