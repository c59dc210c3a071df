"""Natural groups of customers by recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.session import materialize

_FEATURES = {"recency": "_recency", "frequency": "_frequency", "monetary": "_monetary"}


def standardised(rfm: DataFrame) -> DataFrame:
    """Add the logarithm of 1 + each metric, at mean 0 and deviation 1; a constant one is 0.

    Negative spend counts as 0.
    """
    logs = rfm.withColumns({f: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m, f in _FEATURES.items()})
    stats = logs.agg(*[g(f).alias(f"{n}{f}") for f in _FEATURES.values() for n, g in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    scaled = {
        f: (F.col(f) - stats[f"mean{f}"]) / stats[f"sd{f}"] if (stats[f"sd{f}"] or 0) > 1e-9 else F.lit(0.0) for f in _FEATURES.values()
    }
    return logs.withColumns(scaled)


def customer_clusters(rfm: DataFrame, k: int = 5, starts: int = 5) -> DataFrame:
    """Rows of ``rfm`` with a known spend, and the cluster (1 to ``k``) that k-means puts them in.

    The best of several starts counts.  Clusters are numbered from the highest spend down.  With
    fewer than ``k`` different customers there are only so many clusters.
    """
    rows = standardised(rfm.where("monetary is not null"))
    points = materialize(VectorAssembler(inputCols=list(_FEATURES.values()), outputCol="_point").transform(rows))
    k = min(k, points.select(*_FEATURES.values()).distinct().limit(k).count())
    if k < 2:
        return points.select(*rfm.columns, F.lit(1).alias("cluster"))
    fits = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-5, featuresCol="_point", predictionCol="_found").fit(points) for seed in range(starts)]
    placed = materialize(min(fits, key=lambda m: m.summary.trainingCost).transform(points))
    # At most k rows.
    order = placed.groupBy("_found").agg(F.avg("_monetary").alias("spend"))
    order = order.select("_found", F.row_number().over(Window.orderBy(F.desc("spend"), "_found")).alias("cluster"))
    return placed.join(F.broadcast(order), "_found").select(*rfm.columns, "cluster")
