"""Readers for the shop's Parquet tables.

A *tables folder* holds one Parquet table per name (``invoice_lines.parquet``,
``segment_snapshots.parquet``, ...).  Readers project to the declared schema, so the
scan only reads the columns a job uses and Catalyst can push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmlens.sources.schemas import (
    INVOICE_LINE_SCHEMA,
    PRODUCT_SCHEMA,
    REPORT_WINDOW_SCHEMA,
    SEGMENT_RULE_SCHEMA,
    SEGMENT_SNAPSHOT_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and cast it to ``schema`` by column name."""
    raw = spark.read.parquet(path)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice-line table: one row per line, no key, repeats count."""
    return read_typed(spark, table_path(tables_dir, "invoice_lines"), INVOICE_LINE_SCHEMA)


def segment_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment assignments stored by earlier runs."""
    return read_typed(spark, table_path(tables_dir, "segment_snapshots"), SEGMENT_SNAPSHOT_SCHEMA)


def segment_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-defined, ordered segment rule sets."""
    return read_typed(spark, table_path(tables_dir, "segment_rules"), SEGMENT_RULE_SCHEMA)


def report_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named analysis windows for repeated runs."""
    return read_typed(spark, table_path(tables_dir, "report_windows"), REPORT_WINDOW_SCHEMA)


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product master: one row per stock code."""
    return read_typed(spark, table_path(tables_dir, "products"), PRODUCT_SCHEMA)
