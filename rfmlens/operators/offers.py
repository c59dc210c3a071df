"""Products to offer to each customer: what the segment buys and the customer has not bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.operators.joins import join_null_safe

#: Largest number of ranked products, over all segments, that is sent to every task.
SENT_PRODUCTS = 500_000


def next_product_offers(segments: DataFrame, purchases: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products most bought in a row's segment that its customer has not bought yet.

    ``segments`` has one row per customer and country.  Only products that are goods count.  A
    row buys what is on its customer's and country's lines, but is offered nothing that the
    customer bought under any country.  Equally popular products rank by code.

    Each segment has one ranked list.  A row reads only its top, as many products as its
    customer bought and ``n`` more, so customers are never paired with all products.
    """
    rows = segments.select("customer_id", "country", "rfm_segment")
    goods = products.where(~F.col("is_service")).select("stock_code")
    bought = purchases.select("customer_id", "country", "stock_code").distinct().join(goods, "stock_code", "left_semi")
    buyers = (
        join_null_safe(bought, rows, ["customer_id", "country"])
        .groupBy("rfm_segment", "stock_code")
        .agg(F.count(F.lit(1)).alias("segment_buyers"))
    )
    ranked = buyers.groupBy("rfm_segment").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("segment_buyers")).alias("order"), "stock_code"))).alias("ranked"),
    )
    sizes = rows.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("segment_rows"))
    ranked = ranked.join(sizes, "rfm_segment")
    if buyers.count() <= SENT_PRODUCTS:
        ranked = F.broadcast(ranked)
    own = bought.groupBy("customer_id").agg(F.collect_set("stock_code").alias("own"))
    top = F.slice("ranked", F.lit(1), F.coalesce(F.size("own"), F.lit(0)) + n)
    fresh = F.filter(top, lambda p: ~F.coalesce(F.array_contains("own", p["stock_code"]), F.lit(False)))
    offers = rows.join(own, "customer_id", "left").join(ranked, "rfm_segment")
    return offers.select("customer_id", "country", "rfm_segment", "segment_rows", F.posexplode(F.slice(fresh, 1, n)).alias("at", "p")).select(
        "customer_id", "country", "rfm_segment", (F.col("at") + 1).alias("offer_rank"), "p.stock_code",
        (-F.col("p.order")).alias("segment_buyers"), (-F.col("p.order") / F.col("segment_rows")).cast("double").alias("segment_share"),
    )
