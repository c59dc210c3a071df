"""Connected components of a large graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.session import materialize


def _pointed(links: DataFrame, toward: DataFrame) -> DataFrame:
    """Links (a, b) to a smaller b, without loops and repeats."""
    links = links.join(toward, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return links.where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for every node in ``links``.

    ``links`` has two columns of one orderable type.  In turns, all larger neighbours of a
    node and then all smaller ones are linked to its least neighbour, until every component
    is a star.  The turns needed grow with the logarithm of the longest path.  A node with
    very many links is spread over tasks: it is only aggregated and joined, never grouped.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    pairs = materialize(pairs)
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = _pointed(both.where("b > a"), least).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _pointed(large, least).unionByName(least.withColumnRenamed("least", "b")).distinct()
        pairs = materialize(small)
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = pairs.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
