"""Exact quantiles against brute force; the sketch method by rank error."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rfmlens.operators import quantiles as Q


def brute(values, numerators, denominator):
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    if n == 0:
        return None
    return [vals[max(1, -(-k * n // denominator)) - 1] for k in numerators]


def exact(spark, values, numerators, denominator, accuracy=Q.DEFAULT_ACCURACY, dtype="long"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    answer = Q.exact_quantiles(df, ["x"], numerators, denominator, accuracy=accuracy)
    return Q.collect_boundaries(answer, df, ["x"], len(numerators))["x"]


QUARTILES = list(range(5))


def test_approximate_quartiles_are_stored_values_beyond_the_precision_of_doubles(spark):
    values = [Decimal(10**17 * i) + Decimal("0.1") * i for i in range(1, 200)]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(38,1)")
    answer = Q.approx_quantiles(df, ["x"], QUARTILES, 4)
    assert Q.collect_boundaries(answer, df, ["x"], 5)["x"] == brute(values, QUARTILES, 4)


def test_quartiles_are_exact_if_each_sketch_comes_out_differently(spark, monkeypatch):
    sketch = Q.F.percentile_approx
    moved = Q.F.udf(lambda values: [v + random.randint(-40, 40) for v in values], "array<bigint>").asNondeterministic()
    monkeypatch.setattr(Q.F, "percentile_approx", lambda *a: moved(sketch(*a)))
    values = list(range(0, 3000, 3))
    spark.conf.set("spark.sql.exchange.reuse", "false")  # Spark may compute a step again for each use
    try:
        for _ in range(3):
            assert exact(spark, values, QUARTILES, 4) == brute(values, QUARTILES, 4)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], None),
        ([None, None], None),
        ([7], [7, 7, 7, 7, 7]),
        ([1, 2, 3, 4], [1, 1, 2, 3, 4]),
        (list(range(1, 11)), [1, 3, 5, 8, 10]),
        ([1, 1, 1, 1, 1, 2], [1, 1, 1, 1, 2]),
    ],
)
def test_quartile_cases(spark, values, expected):
    assert exact(spark, values, QUARTILES, 4) == expected


def test_percentiles_use_integer_ranks(spark):
    got = exact(spark, list(range(1, 101)), range(101), 100)
    assert got == [max(1, i) for i in range(101)]


def test_large_shuffled_input_with_a_coarse_sketch(spark):
    values = list(range(1, 200_001))
    random.Random(7).shuffle(values)
    # A coarse sketch only widens the ranked bands; the answer stays exact.
    assert exact(spark, values, QUARTILES, 4, accuracy=50) == [1, 50_000, 100_000, 150_000, 200_000]


def test_decimal_values(spark):
    values = [Decimal("1.005"), Decimal("-4.00"), None, Decimal("10.00"), Decimal("1.004"), Decimal("1.005")]
    assert exact(spark, values, [25, 50, 75, 100], 100, dtype="decimal(38,4)") == brute(values, [25, 50, 75, 100], 100)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-5, 40)), max_size=300),
    accuracy=st.sampled_from([1, 3, 20, 10_000]),
)
def test_exact_matches_brute_force(spark, values, accuracy):
    assert exact(spark, values, range(101), 100, accuracy) == brute(values, range(101), 100)


def test_grouped_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 500)) for _ in range(5000)]
    rows += [(g, rng.randint(0, 50)) for g in ("a", "b", None) for _ in range(rng.randint(1, 40))]
    rows += [("single", 9), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x long")
    answer = Q.exact_quantiles(df, ["x"], [25, 50, 75, 100], 100, keys=["g"], accuracy=100).collect()
    got = {}
    for r in answer:
        got.setdefault(r.g, [None] * 4)[r.idx] = int(r.value)
    want = {}
    for g in {r[0] for r in rows}:
        b = brute([x for gg, x in rows if gg == g], [25, 50, 75, 100], 100)
        if b is not None:
            want[g] = b
    assert got == want


def test_sketch_within_rank_tolerance(spark):
    values = list(range(1, 20_001)) + [5_000] * 3_000
    df = spark.createDataFrame([(v,) for v in values], "x long")
    answer = Q.approx_quantiles(df, ["x"], range(101), 100).collect()
    ordered = sorted(values)
    n = len(ordered)
    for r in answer:
        v = int(r.value)
        lo = ordered.index(v) + 1
        hi = n - ordered[::-1].index(v)
        target = max(1, math.ceil(r.idx * n / 100))
        tol = max(1, 0.001 * n)
        assert lo - tol <= target <= hi + tol, (r.idx, v)
