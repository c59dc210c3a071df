"""Segment tables handed to reporting tools and the stored snapshot history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmlens.operators.snapshots import snapshot_rows
from rfmlens.sources.schemas import SEGMENT_SNAPSHOT_SCHEMA, SNAPSHOT_COLUMNS
from rfmlens.session import is_complete
from rfmlens.sources.publication import publish, read_published_table

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(38, 2)),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("rfm_segment", T.StringType()),
    ]
)


def export_segments(segments: DataFrame, counts: DataFrame, folder: str) -> None:
    """Write a segment table as Parquet, one subfolder per segment, counts beside it.

    Spark escapes characters such as ``/`` in folder names and restores them when
    reading, so every label survives the round trip.  Writing again replaces the
    folder's content.
    """
    segments.write.mode("overwrite").partitionBy("rfm_segment").parquet(f"{folder}/segments")
    # One row per label: a single small file is what reporting tools expect.
    counts.coalesce(1).write.mode("overwrite").parquet(f"{folder}/segment_counts")


def read_exported_segments(spark: SparkSession, folder: str, schema: T.StructType = SEGMENT_SCHEMA) -> DataFrame:
    """Read an export back, recovering rfm_segment from the folder layout."""
    return spark.read.schema(schema).parquet(f"{folder}/segments").select(*schema.fieldNames())


def read_exported_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/segment_counts")


def publish_run(segments: DataFrame, counts: DataFrame, root: str, run_date: str) -> None:
    """Publish one run's segment table and counts together under ``run_date=<date>``.

    Readers see both tables of the earlier run for that date until both new ones are whole.
    """
    publish(segments.sparkSession, f"{root}/run_date={run_date}", {"segments": lambda _: segments, "segment_counts": lambda _: counts})


def read_published(spark: SparkSession, root: str, name: str, run_date: str, columns) -> DataFrame:
    return read_published_table(spark, f"{root}/run_date={run_date}", name).select(*columns)


def read_published_segments(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType) for f in SEGMENT_SCHEMA.fields]
    return read_published(spark, root, "segments", run_date, cols)


def read_snapshot_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SNAPSHOT_SCHEMA).parquet(store).select(*SNAPSHOT_COLUMNS)


def seed_snapshot_store(history: DataFrame, store: str) -> None:
    """Create the store from an existing history table, unless an earlier run did so to the end."""
    if not is_complete(history.sparkSession, store):
        history.select(*SNAPSHOT_COLUMNS).write.mode("overwrite").partitionBy("snapshot_date").parquet(store)


def upsert_snapshot(segments: DataFrame, store: str, snapshot_date: str, written_at: Column | None = None) -> None:
    """Replace one snapshot date in the store with this run's segment rows.

    Keyed by (snapshot_date, customer_id, country): the whole date partition is
    swapped, so a re-run replaces its own rows and never duplicates them, and other
    dates are not touched.
    """
    stamp = written_at if written_at is not None else F.localtimestamp()
    rows = snapshot_rows(segments, snapshot_date, stamp).select(*SNAPSHOT_COLUMNS).drop("snapshot_date")
    rows.write.mode("overwrite").parquet(f"{store}/snapshot_date={snapshot_date}")

