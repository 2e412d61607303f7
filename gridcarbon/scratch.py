"""Scratch space on shared storage accessible to all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.sources.folder import Folder
from gridcarbon.sources.parquet import COMPACT_WRITE_OPTIONS

SCRATCH_ROOT_SETTING = "spark.checkpoint.dir"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a unique folder under the scratch root that lasts until the application exits."""
    return Folder(spark, _get_scratch_root(spark)).make_temporary(
        f"{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write `df` to scratch space, optionally with `compact` write options, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics when it decides whether to broadcast the data.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark, "rows") / "data").uri
    df.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query.

    Otherwise the files remain until the next garbage collection. No-op if already configured.
    """
    if spark.conf.get(_CLEANUP_SETTING, None):
        yield
        return
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP_SETTING)


def _get_scratch_root(spark: SparkSession) -> str:
    root_dir = (
        spark.conf.get(SCRATCH_ROOT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root_dir:
        return root_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_ROOT_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="gridcarbon-")
