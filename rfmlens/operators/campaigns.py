"""Random campaign and control groups within segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.session import materialize

#: Bits of a customer's draw by which draws are counted before any are sorted.
_CELL_BITS = 16


def campaign_groups(segments: DataFrame, campaign: str = "segment actions") -> DataFrame:
    """One row per customer with a label and a group: a tenth of each label is control.

    A customer with several rows takes the label of the row with the highest spend (then the
    smallest country, NULL first).  Of n customers, n/10 rounded half up are control.  Who they
    are depends on a hash of the customer and the name of the ``campaign`` alone: the same
    campaign gives the same groups again, another one draws anew.

    The lowest draws of a label are its control group.  Counting draws in cells shows in which
    cell the group ends, and only the customers of that cell are sorted.
    """
    first = F.struct(F.col("monetary").isNull().alias("unknown"), (-F.col("monetary")).alias("spend"), "country", "rfm_segment")
    draw = F.xxhash64(F.lit(campaign), F.col("customer_id"))
    people = materialize(
        segments.groupBy("customer_id")
        .agg(F.min(first)["rfm_segment"].alias("rfm_segment"))
        .withColumns({"draw": draw, "cell": F.shiftright(draw, 64 - _CELL_BITS)})
    )
    label = Window.partitionBy("rfm_segment")
    cells = people.groupBy("rfm_segment", "cell").agg(F.count(F.lit(1)).alias("n")).select(
        "rfm_segment",
        F.col("cell").alias("last_cell"),
        F.floor((F.sum("n").over(label) + 5) / 10).alias("wanted"),
        F.sum("n").over(label.orderBy("cell")).alias("reached"),
        "n",
    )
    # One row per label at most.
    ends = cells.where((F.col("reached") >= F.col("wanted")) & (F.col("reached") - F.col("n") < F.col("wanted"))).select(
        "rfm_segment", "last_cell", (F.col("wanted") - F.col("reached") + F.col("n")).alias("rest")
    )
    placed = people.join(F.broadcast(ends), "rfm_segment", "left")
    at_end = F.coalesce(F.col("cell") == F.col("last_cell"), F.lit(False))
    rank = F.row_number().over(label.orderBy("draw", "customer_id"))

    def grouped(rows: DataFrame, control) -> DataFrame:
        group = F.when(control, F.lit("control")).otherwise(F.lit("campaign"))
        return rows.select("customer_id", "rfm_segment", group.alias("campaign_group"))

    sorted_rows = placed.where(at_end).withColumn("rank", rank)
    return grouped(placed.where(~at_end), F.col("cell") < F.col("last_cell")).unionByName(
        grouped(sorted_rows, F.col("rank") <= F.col("rest"))
    )
