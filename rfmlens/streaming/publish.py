"""Versioned publication of whole tables from ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_version(table: DataFrame, path: str, batch_id: int) -> None:
    """Write ``table`` as version ``batch_id`` of the published table at ``path``.

    A re-run of the same micro-batch after a failure replaces its own version, also if it
    has no rows, so the output is exactly-once.  Readers take the newest version.
    """
    table.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, columns) -> DataFrame:
    """The newest published version of a table."""
    versions = spark.read.parquet(path)
    # A version without rows has no row to name it, so the names of its files count as well.
    newest = max(int(f.rpartition("/batch_id=")[2].partition("/")[0]) for f in versions.inputFiles())
    return versions.where(F.col("batch_id") == newest).select(*columns)
