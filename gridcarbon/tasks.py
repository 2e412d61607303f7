"""Tune Spark's partition settings to keep task size constant as the input grows.

Spark sizes tasks by compressed bytes. A reading takes about 6 bytes in Parquet but 200 in a sort,
so a default-sized task holds gigabytes and spills. These settings never affect query results.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Target input file bytes per scan task and per shuffle partition, respectively.
SCAN_BYTES = 8 << 20
PARTITION_BYTES = 2 << 20
# Approximate rows per byte in compact files, relative to regular files.
COMPACT_DENSITY = 2
# AQE coalesces small shuffle partitions up to this many bytes.
MERGED_BYTES = 16 << 20
# Maximum number of tasks per stage. Beyond this, task size grows instead.
MAX_TASKS = 50_000

_SPLIT = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
_SETTINGS = (_SPLIT, _OPEN_COST, _MERGED, _PARTITIONS, _ALL_JOIN_KEYS)
# Spark reports a size near Long.MaxValue for sources of unknown size.
_UNKNOWN_BYTES = 1 << 56


@dataclass
class _SizingState:
    """A session's original settings, and the input size and density of each of its active scopes."""

    sizes: list[tuple[int, int]]
    original: dict[str, str | None]


_sizing_by_session: dict[SparkSession, _SizingState] = {}
_lock = Lock()


@contextmanager
def bounded_tasks(*inputs: DataFrame, compact: bool = False) -> Iterator[None]:
    """Scale the task count to the size of `inputs` for jobs run within this context.

    Join inputs that are co-partitioned on a subset of the join keys are not reshuffled. Smaller
    task sizes configured on the session are respected, and the original settings are restored when
    the session's last scope exits, in any thread. With `compact`, each task reads fewer bytes so
    that its row count does not grow.
    """
    total_bytes = sum(map(input_bytes, inputs))
    with ExitStack() as stack:
        for spark in {df.sparkSession for df in inputs}:
            stack.enter_context(
                _task_sizing_scope(
                    spark, total_bytes, COMPACT_DENSITY if compact else 1
                )
            )
        yield


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, sizing the partition count to the input, for a plan executed later."""
    spark = rows.sparkSession
    num_partitions = _estimate_partitions(input_bytes(rows)) or _get_shuffle_partitions(
        spark
    )
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def input_bytes(rows: DataFrame) -> int:
    """Estimate the source size of `rows` from plan statistics, skipping sources of unknown size."""
    if rows.isStreaming:
        return 0
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


@contextmanager
def _task_sizing_scope(spark: SparkSession, size: int, density: int) -> Iterator[None]:
    with _lock:
        if spark not in _sizing_by_session:
            _sizing_by_session[spark] = _SizingState(
                [], {name: spark.conf.get(name, None) for name in _SETTINGS}
            )
        _sizing_by_session[spark].sizes.append((size, density))
        _apply_settings(spark)
    try:
        yield
    finally:
        with _lock:
            _sizing_by_session[spark].sizes.remove((size, density))
            _apply_settings(spark)


def _apply_settings(spark: SparkSession) -> None:
    state = _sizing_by_session[spark]
    settings = (
        _compute_settings(spark, state)
        if state.sizes
        else _sizing_by_session.pop(spark).original
    )
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _compute_settings(
    spark: SparkSession, blocks: _SizingState
) -> dict[str, int | bool]:
    size = max(scope_bytes * density for scope_bytes, density in blocks.sizes)
    max_density = max(density for _, density in blocks.sizes)
    original = blocks.original
    limits = {
        _SPLIT: max(SCAN_BYTES, size // MAX_TASKS) // max_density,
        _OPEN_COST: SCAN_BYTES // 16 // max_density,
        _MERGED: MERGED_BYTES,
    }
    for name in filter(original.get, limits):
        java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
        limits[name] = min(limits[name], java_utils.byteStringAsBytes(original[name]))
    min_partitions = int(original[_PARTITIONS] or _get_shuffle_partitions(spark))
    return {
        **limits,
        _PARTITIONS: max(min_partitions, _estimate_partitions(size)),
        _ALL_JOIN_KEYS: False,
    }


def _estimate_partitions(size: int) -> int:
    return min(ceil(size / PARTITION_BYTES), MAX_TASKS)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
