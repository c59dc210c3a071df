"""Exact and approximate quantiles of customer metrics, distributed.

Quantile definition used throughout: among the N non-NULL values of a metric sorted
ascending (ties on consecutive ranks), boundary ``k / d`` is the value at 1-based rank
``max(1, ceil(k * N / d))``, computed in integers and never interpolated.

Exact method, designed so that no task ever holds all values of a metric:

1. A bounded-memory sketch (``percentile_approx``) proposes a few boundary values
   just below and above every target rank.
2. Each value is classed against its group's sorted boundaries: ``2j`` for the open
   interval after the j-th boundary, ``2j - 1`` for a value equal to it.  Exact counts per
   class (a map-side combined aggregate) and their running sums locate the class that
   holds every target rank, whatever the sketch's error.
3. Only the values of those classes are ranked, by a window per class.  A class is the
   gap between two boundaries the sketch placed within about ``2/accuracy`` of each other
   in rank, so a window partition holds roughly ``4 * N / accuracy`` distinct values,
   and ties collapse to one row before ranking.

The result is exact by construction; the sketch only decides how much work step 3 does.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmlens.functions.time import ceil_div
from rfmlens.operators.joins import join_null_safe
from rfmlens.session import materialize

DEFAULT_ACCURACY = 10_000
_ALL = "__all"


def _common_type(df: DataFrame, columns: Sequence[str]) -> str:
    """A type that holds every listed column exactly: long, or a wide decimal."""
    types = [df.schema[c].dataType for c in columns]
    if all(isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) for t in types):
        return "bigint"
    scale = max((t.scale for t in types if isinstance(t, T.DecimalType)), default=0)
    if all(isinstance(t, (T.DecimalType, T.LongType, T.IntegerType, T.ShortType, T.ByteType)) for t in types):
        return f"decimal(38,{scale})"
    return "double"


def _long_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str], value_type: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast(value_type).alias("value")) for c in columns])
    return (
        df.select(*keys, F.explode(pairs).alias("kv"))
        .select(*keys, F.col("kv.metric").alias("metric"), F.col("kv.value").alias("value"))
        .where(F.col("value").isNotNull())
    )


def _sketch_probabilities(numerators: Sequence[int], denominator: int, accuracy: int) -> list[float]:
    delta = 2.0 / accuracy
    probs = set()
    for k in numerators:
        p = k / denominator
        for q in (p - delta, p, p + delta):
            probs.add(min(1.0, max(0.0, q)))
    return sorted(probs)


def target_rank(numerator: Column | int, n: Column, denominator: int) -> Column:
    """1-based rank ``max(1, ceil(numerator * n / denominator))`` in integer arithmetic."""
    num = numerator if isinstance(numerator, Column) else F.lit(numerator)
    return F.greatest(F.lit(1).cast("long"), ceil_div(num.cast("long") * n, denominator))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    numerators: Sequence[int],
    denominator: int,
    keys: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact quantile boundaries ``k / denominator`` of each column, per group of ``keys``.

    Returns ``keys..., metric, idx, value``: one row per group, column and position of
    ``numerators`` that has at least one non-NULL value.  NULL keys form their own group.
    ``df`` is read several times, so pass a materialized table.
    """
    single = not keys
    gkeys = [_ALL] if single else list(keys)
    base = df.withColumn(_ALL, F.lit(0)) if single else df
    value_type = _common_type(df, columns)
    values = _long_values(base, gkeys, columns, value_type)
    group = [*gkeys, "metric"]

    # Sketch: a handful of boundaries near every target, one row per group and metric.  It
    # depends on the order in which tasks end, so all steps must see the same one.
    probs = _sketch_probabilities(numerators, denominator, accuracy)
    sketch = materialize(values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.array_distinct(F.percentile_approx("value", probs, accuracy))).alias("bounds"),
    ))

    def small(frame: DataFrame) -> DataFrame:
        # Without keys these tables hold a few rows per metric: broadcast them.  With
        # keys their size grows with the groups, so adaptive execution picks the join.
        return F.broadcast(frame) if single else frame

    classified = join_null_safe(values, small(sketch.select(*group, "bounds")), group).select(
        *group,
        "value",
        (
            F.lit(2) * F.size(F.filter("bounds", lambda b: b < F.col("value")))
            + F.when(F.array_contains("bounds", F.col("value")), 1).otherwise(0)
        ).alias("cls"),
    )

    # Exact counts per class and their running totals locate every target rank.
    upto = Window.partitionBy(*group).orderBy("cls").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    classes = (
        classified.groupBy(*group, "cls")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("upto", F.sum("c").over(upto))
        .withColumn("before", F.col("upto") - F.col("c"))
    )
    positions = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(k).alias("k")) for i, k in enumerate(numerators)])
    targets = (
        sketch.select(*group, "n", F.explode(positions).alias("t"))
        .select(*group, F.col("t.idx").alias("idx"), target_rank(F.col("t.k"), F.col("n"), denominator).alias("rank"))
    )
    located = (
        join_null_safe(targets, classes, group)
        .where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
        .select(*group, "idx", "cls", (F.col("rank") - F.col("before")).alias("need"))
    )

    # Rank only the values of the located classes; ties collapse before the window.
    wanted = located.select(*group, "cls").distinct()
    in_band = join_null_safe(classified, small(wanted), [*group, "cls"], "left_semi")
    band_upto = Window.partitionBy(*group, "cls").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        in_band.groupBy(*group, "cls", "value")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("upto", F.sum("c").over(band_upto))
        .withColumn("before", F.col("upto") - F.col("c"))
    )
    answer = (
        join_null_safe(small(located), ranked, [*group, "cls"])
        .where((F.col("before") < F.col("need")) & (F.col("need") <= F.col("upto")))
        .select(*group, "idx", "value")
    )
    return answer.drop(_ALL) if single else answer


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    numerators: Sequence[int],
    denominator: int,
    keys: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One-pass, bounded-memory boundaries from ``percentile_approx``.

    Same output shape as :func:`exact_quantiles`.  Each value is one present in the
    column, within about ``N / accuracy`` ranks of the exact target.  Only numbers too large
    for a double need a second pass.
    """
    probs = [k / denominator for k in numerators]
    single = not keys
    gkeys = [_ALL] if single else list(keys)
    base = df.withColumn(_ALL, F.lit(0)) if single else df
    value_type = _common_type(df, columns)
    values = _long_values(base, gkeys, columns, value_type)
    answer = (
        values.groupBy(*gkeys, "metric")
        .agg(F.percentile_approx("value", probs, accuracy).alias("qs"))
        .select(*gkeys, "metric", F.posexplode("qs").alias("idx", "value"))
    )
    if value_type != "double" and values.where(F.abs("value") >= _double_limit(value_type)).limit(1).count():
        answer = _as_stored(answer, values, [*gkeys, "metric"])
    return answer.drop(_ALL) if single else answer


def _double_limit(value_type: str) -> Decimal:
    """The least number of a type from which on a double may not hold it."""
    scale = int(value_type.rstrip(")").split(",")[1]) if "," in value_type else 0
    return Decimal(2**53).scaleb(-scale)


def _as_stored(answer: DataFrame, values: DataFrame, group: Sequence[str]) -> DataFrame:
    """Boundaries as the stored values that they stand for, since the sketch keeps doubles.

    Of several stored values with one double the smallest is taken.
    """
    near = values.withColumn("near", F.col("value").cast("double"))
    wanted = answer.select(*group, "idx", F.col("value").cast("double").alias("near"))
    exact = join_null_safe(near, wanted.drop("idx").distinct(), [*group, "near"], "left_semi")
    exact = exact.groupBy(*group, "near").agg(F.min("value").alias("value"))
    return join_null_safe(wanted, exact, [*group, "near"]).select(*group, "idx", "value")


def quantiles(df, columns, numerators, denominator, keys=(), method="exact", accuracy=DEFAULT_ACCURACY):
    """Dispatch to the exact or the approximate method."""
    if method == "exact":
        return exact_quantiles(df, columns, numerators, denominator, keys, accuracy)
    if method == "approx":
        return approx_quantiles(df, columns, numerators, denominator, keys, accuracy)
    raise ValueError(f"unknown quantile method {method!r}")


def collect_boundaries(answer: DataFrame, df: DataFrame, columns: Sequence[str], count: int) -> dict[str, list | None]:
    """Collect ungrouped boundaries (a few values per column) as Python values.

    ``None`` for a column without values.  Values come back in the column's own type
    (``int`` for integral columns, ``Decimal`` for decimals).
    """
    found: dict[str, list] = {c: [None] * count for c in columns}
    for row in answer.collect():
        found[row["metric"]][row["idx"]] = row["value"]
    out: dict[str, list | None] = {}
    for c in columns:
        vals = found[c]
        if all(v is None for v in vals):
            out[c] = None
            continue
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            out[c] = [int(v) for v in vals]
        elif isinstance(dtype, T.DecimalType):
            out[c] = [Decimal(v) if not isinstance(v, Decimal) else v for v in vals]
        else:
            out[c] = list(vals)
    return out


def typed_literal(value, dtype: T.DataType) -> Column:
    """A literal of ``value`` cast to ``dtype`` (NULL stays NULL)."""
    return F.lit(value).cast(dtype)


def boundary_arrays(
    df: DataFrame,
    columns: Sequence[str],
    numerators: Sequence[int],
    denominator: int,
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row holding an array of boundaries per column (``<column>_quantiles``).

    Elements follow ``numerators``; a column without non-NULL values gives a NULL array.
    The final step gathers at most ``len(columns) * len(numerators)`` rows.
    """
    answer = quantiles(df, columns, numerators, denominator, method=method, accuracy=accuracy)
    exprs = []
    for c in columns:
        dtype = df.schema[c].dataType
        picked = F.array_sort(
            F.collect_list(F.when(F.col("metric") == c, F.struct(F.col("idx").alias("idx"), F.col("value").alias("value"))))
        )
        arr = F.transform(picked, lambda s: s["value"].cast(dtype))
        exprs.append(F.when(F.size(picked) > 0, arr).otherwise(F.lit(None).cast(T.ArrayType(dtype))).alias(f"{c}_quantiles"))
    return answer.groupBy().agg(*exprs)
