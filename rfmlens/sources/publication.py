"""Publish several tables together, so that readers see the old ones or the new ones, never a mix.

Each publication writes its tables below a version folder of its own.  It becomes visible by one
small file, its entry in the list of versions, which appears in a single step after all tables
are complete.  A publication that stops earlier leaves nothing that readers see, and earlier
versions stay as they are for those who still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.session import table_exists

_ENTRY = "number long, version string"


def _entries(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/versions"
    return spark.read.schema(_ENTRY).parquet(path) if table_exists(spark, path) else None


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the version published last, or None."""
    entries = _entries(spark, root)
    last = entries.orderBy(F.desc("number"), F.desc("version")).first() if entries is not None else None
    return f"{root}/tables/{last['version']}" if last else None


def publish(spark: SparkSession, root: str, tables: Mapping[str, Callable[[str], DataFrame]]) -> str:
    """Write all ``tables`` in order and make them visible together; returns their folder.

    Each value makes a table from the folder of the new version, in which it may read the
    tables written before it.
    """
    version = uuid.uuid4().hex
    folder = f"{root}/tables/{version}"
    for name, make in tables.items():
        make(folder).write.parquet(f"{folder}/{name}")
    entries = _entries(spark, root)
    number = 1 + ((entries.agg(F.max("number")).first()[0] or 0) if entries is not None else 0)
    spark.createDataFrame([(number, version)], _ENTRY).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return folder


def read_published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the version published last.  To read several of one version, use ``current_version``."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing is published in {root}")
    return spark.read.parquet(f"{folder}/{name}")
