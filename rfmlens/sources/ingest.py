"""Incremental ingestion of invoice-line files into the typed line table.

The line table is a Parquet folder partitioned by invoice month (lines without a time
land in Spark's default NULL partition).  Files are consumed by a Structured Streaming
query with an ``availableNow`` trigger: every run loads only the files not yet recorded
in the query's checkpoint, and the file sink commits each micro-batch through its own
metadata log, so a stopped run that is started again neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.config import AnalysisWindow
from rfmlens.operators.profiling import quarantined, valid_lines
from rfmlens.session import setting
from rfmlens.sources.files import read_file_stream, run_until_drained
from rfmlens.sources.schemas import INVOICE_LINE_SCHEMA, LINE_COLUMNS

QUARANTINE_COLUMNS = [*LINE_COLUMNS, "reason"]

#: Months that a task writes side by side.  With more of them it sorts the rest of its lines first,
#: which takes far more memory than the open files.
OPEN_MONTHS = 150


def with_invoice_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("invoice_month", F.date_format(F.to_date("invoice_ts"), "yyyy-MM"))


def _land(stream: DataFrame, table_path: str, checkpoint: str, name: str) -> None:
    writer = (
        with_invoice_month(stream)
        .writeStream.format("parquet")
        .partitionBy("invoice_month")
        .option("checkpointLocation", f"{checkpoint}/{name}")
        .trigger(availableNow=True)
    )
    with setting(stream.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_MONTHS)):
        run_until_drained(writer.start(table_path))


def ingest_lines(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    keep_invalid: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load the not-yet-loaded files at ``source_path`` into the line table.

    With ``quarantine_path``, lines failing a quarantine check are also written there
    with their reason.  ``keep_invalid`` decides whether those lines stay in the line
    table as well (the segmentation keeps them: a line without a price still counts
    towards recency and frequency) or go to quarantine only.
    """
    lines = read_file_stream(spark, source_path, INVOICE_LINE_SCHEMA, max_files_per_trigger)
    _land(lines if keep_invalid else valid_lines(lines), table_path, checkpoint, "lines")
    if quarantine_path is not None:
        bad = read_file_stream(spark, source_path, INVOICE_LINE_SCHEMA, max_files_per_trigger)
        _land(quarantined(bad), quarantine_path, checkpoint, "quarantine")


def read_line_table(spark: SparkSession, table_path: str, window: AnalysisWindow | None = None) -> DataFrame:
    """The ingested line table with its declared nine columns.

    With a window, only the partitions of its months are read; they may hold lines outside it.
    """
    table = spark.read.parquet(table_path)
    if window is not None:
        table = table.where(F.col("invoice_month").between(window.start[:7], window.end[:7]))
    return table.select(*[F.col(f.name).cast(f.dataType) for f in INVOICE_LINE_SCHEMA.fields])


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    df = spark.read.parquet(quarantine_path)
    cols = [F.col(f.name).cast(f.dataType) for f in INVOICE_LINE_SCHEMA.fields]
    return df.select(*cols, F.col("reason").cast("string"))


def write_quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Batch variant: write the failing lines with their reason, return the valid ones.

    The quarantine folder is replaced, so re-running on the same input gives the same
    table.
    """
    quarantined(lines).write.mode("overwrite").parquet(quarantine_path)
    return valid_lines(lines)
