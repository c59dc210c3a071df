"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The folder configured on the session is always used.  Only a local-mode session
    without one (a developer laptop or a unit test) gets a fresh private folder; a
    cluster session without the setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    found = _checkpoint_dir(spark)
    if found:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(found)
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="rfmlens-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared checkpoint folder for job outputs."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/rfmlens-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a setting of the session for the plans and streams that begin inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


#: Whether Spark deletes the shuffle files of a finished query at once instead of some time later.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the several passes that follow.

    Uses a reliable checkpoint in ``spark.checkpoint.dir`` so that losing an executor
    afterwards does not recompute the upstream scan and shuffle.  The shuffle files behind
    it are no longer needed then and are deleted, so they don't add up over the steps of a job.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    with setting(spark, _CLEAN_SHUFFLES, "true"):
        # The setting counts for plans made while it holds.
        return df.select("*").checkpoint(eager=True)


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """``materialize`` for a table that is joined again by the key it was last joined or grouped by.

    A plan that adapts while it runs does not tell how its rows are dealt out, so they would be
    shuffled again each time.  This one is fixed before it runs.
    """
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(df)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table already exists at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` ran to its end, which Spark marks with a file."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.text(f"{path}/_SUCCESS").schema
        return True
    except AnalysisException:
        return False


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can test a local path."""
    return path[len("file:"):] if path.startswith("file:") else path
