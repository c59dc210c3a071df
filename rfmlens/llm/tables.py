"""Reading corpus tables and attaching results to their rows."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.session import materialize, setting

#: Rows that a Python worker gets at once; both processes hold them.
ROWS_AT_ONCE = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_fields(df: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """Add the named fields of the struct ``result``; they replace columns of the same name."""
    taken = {f.lower() for f in fields}
    held = "_result"
    while held in df.columns:
        held += "_"
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, result.alias(held)).select(
        *kept, *[F.col(f"`{held}`.`{f}`").alias(f) for f in fields]
    )


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, the form in which Python workers read it fastest; null is empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def sliced(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """A batch in slices, so that few of its texts are Python objects at once."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def stored_in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` computed and stored, with few of its texts at once on their way to Python workers."""
    with setting(df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE)):
        return materialize(df)


def release_memory() -> None:
    """Give unused memory back to the system; Python workers live on between tasks and would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once.

    The optimizer may put a column's whole expression wherever the column stands, also into a
    function that runs for every word; a variable of a function stays what it is.
    """
    return F.transform(F.array(value), use)[0]
