"""Customers by the kind of goods they spend most on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY, sum_value

#: The category of goods that the product table does not place.
UNCATEGORISED = "uncategorised"


def main_categories(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's category with the highest spend, and its share of all positive ones.

    Services such as postage are left out.  Category names are compared without case and
    outer blanks; on a tie the first by name wins.  Lines are summed up per customer and
    product before they meet the product table.
    """
    named = F.lower(F.trim("category"))
    spend = purchases.groupBy("customer_id", "stock_code").agg(sum_value().alias("value"))
    goods = spend.join(products.select("stock_code", "category", "is_service"), "stock_code", "left").where(~F.coalesce("is_service", F.lit(False)))
    category = F.when(named != "", named).otherwise(F.lit(UNCATEGORISED)).alias("category")
    spend = goods.groupBy("customer_id", category).agg(F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("spend"))
    best = spend.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("spend")).alias("less"), "category", "spend")).alias("main"),
        F.sum(F.when(F.col("spend") > 0, F.col("spend"))).cast("double").alias("positive"),
        F.count(F.lit(1)).alias("category_cnt"),
    )
    share = F.when(F.col("main.spend") > 0, F.col("main.spend").cast("double") / F.col("positive"))
    return best.select("customer_id", F.col("main.category").alias("main_category"), F.col("main.spend").alias("main_spend"), share.alias("spend_share"), "category_cnt")
