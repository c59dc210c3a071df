"""Basket values and products bought together against plain versions."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from rfmlens.plans import analysis, runs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_quartiles_are_within_the_error(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    values, own = defaultdict(list), defaultdict(list)
    for r in analysis.purchase_lines(spark, tables_dir).collect():
        own[(r.invoice_ts.date().replace(day=1), r.country, r.invoice_no, r.customer_id)].append((r.quantity, r.unit_price))
    for (month, country, _, _), lines in own.items():
        known = [q * p for q, p in lines if q is not None and p is not None]
        if known:
            values[month, country].append(float(sum(known)))
    found, periods = runs.basket_value_quantiles(spark, tables_dir).collect(), set()
    for r in found:
        held = sorted(v for (month, country), vs in values.items() if country == r.country and r.first_month <= month <= r.last_month for v in vs)
        target, allowed = max(1, math.ceil(r.pct * len(held) / 100)), max(1, 0.01 * len(held))
        first, last = bisect_left(held, r.value) + 1, bisect_right(held, r.value)
        assert r.baskets == len(held) and first - allowed <= target <= last + allowed and first <= last
        periods.add((r.first_month, r.last_month))
    assert len(found) % 5 == 0 and len(periods) == 91
