"""What changed revenue from one quarter to the next: customers won, lost, growing and shrinking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY, line_value
from rfmlens.functions.time import ts


def customer_revenue_bridge(purchases: DataFrame, quarter_ends: Sequence[str]) -> DataFrame:
    """Customers and their spend per quarter and movement, against the quarter before.

    A line belongs to the first quarter that ends at or after its time.  Each customer is one
    row with a sum per quarter before quarters are compared, so no customer's lines meet in one task.
    """
    starts = [None, *quarter_ends[:-1]]
    at = F.col("invoice_ts")
    inside = [(at <= ts(end)) & (F.lit(True) if start is None else at > ts(start)) for start, end in zip(starts, quarter_ends)]
    sums = [F.sum(F.when(own, line_value())).cast(MONEY).alias(f"s{q}") for q, own in enumerate(inside)]
    customers = purchases.groupBy("customer_id").agg(*sums, *[F.max(own).alias(f"a{q}") for q, own in enumerate(inside)])
    none = F.lit(0).cast(MONEY)
    rows = []
    for q, end in enumerate(quarter_ends):
        now, spend = F.col(f"a{q}"), F.coalesce(f"s{q}", none)
        before, earlier = (F.col(f"a{q - 1}"), F.coalesce(f"s{q - 1}", none)) if q else (F.lit(False), none)
        known = F.greatest(F.lit(False), F.lit(False), *[F.col(f"a{k}") for k in range(q)])
        movement = (
            F.when(~now & before, "lost").when(~now, None).when(~known, "new").when(~before, "won back")
            .when(spend > earlier, "grown").when(spend < earlier, "shrunk").otherwise("same")
        )
        rows.append(F.struct(ts(end).alias("quarter_end"), movement.alias("movement"), earlier.alias("before"), spend.alias("spend")))
    moved = customers.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where("movement is not null")
    return moved.groupBy("quarter_end", "movement").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("before").cast(MONEY).alias("spend_before"), F.sum("spend").cast(MONEY).alias("spend")
    )
