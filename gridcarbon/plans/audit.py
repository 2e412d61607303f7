"""Idempotency and fault-injection checks that verify a load is safe to schedule."""

from collections.abc import Callable
from copy import copy
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from gridcarbon.operators.snapshots import find_changed_keys
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.schemas import INT, LONG, build_schema
from gridcarbon.session import run_concurrently, create_local_df
from gridcarbon.sources.readings_table import ReadingsTable
from gridcarbon.tasks import bounded_tasks

LoadFn = Callable[[Warehouse], object]

_LOAD_STATS_SCHEMA = build_schema(
    load_no=INT, rows_before=LONG, rows_after=LONG, rows_changed=LONG
)
_INJECTED_FAILURE_MESSAGE = "Write stopped on purpose by the recovery drill"


class NotIdempotentError(AssertionError):
    """Raised when reloading the same data changes the readings table."""


class _LoadStats(NamedTuple):
    rows_before: int
    rows_after: int
    rows_changed: int


def audit_idempotency(warehouse: Warehouse, load: LoadFn) -> DataFrame:
    """Run `load` twice and return stats for each run. Raises if the second run changes any rows.

    Both runs rewrite every incoming key, including those a normal load would skip. Load errors
    propagate, so a failed write fails the audit.
    """
    audit_warehouse = copy(warehouse)
    audit_warehouse.readings = _ForcedRewriteTable(
        warehouse.readings.folder, warehouse.readings.buckets
    )
    first, second = (_measure_load(audit_warehouse, load) for _ in range(2))
    if second.rows_changed:
        raise NotIdempotentError(
            f"Loading again changed {second.rows_changed} keys: the table went from "
            f"{second.rows_before} to {second.rows_after} rows"
        )
    load_stats = create_local_df(
        warehouse.spark, [(1, *first), (2, *second)], _LOAD_STATS_SCHEMA
    )
    return load_stats.withColumn("unchanged", col("rows_changed") == 0)


def stop_while_writing(warehouse: Warehouse, load: LoadFn) -> bool:
    """Run `load`, injecting a failure when its write to the readings table reaches the last date.

    To recover, rerun the load. Returns False if the load had nothing to write.
    """
    faulty_warehouse = copy(warehouse)
    faulty_warehouse.readings = _FaultInjectingTable(
        warehouse.readings.folder, warehouse.readings.buckets
    )
    try:
        load(faulty_warehouse)
    except (PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        return True
    return False


class _ForcedRewriteTable(ReadingsTable):
    def _must_be_written(self) -> Column:
        return lit(True)


class _FaultInjectingTable(ReadingsTable):
    def write_parts(self, df: DataFrame) -> list[str]:
        (last_date,) = df.agg(F.max(self.date_column)).first()
        # The nondeterministic partition id prevents pushdown, so the failure occurs mid-write.
        is_last_date = (col(self.date_column) == last_date) & (
            spark_partition_id() >= 0
        )
        return super().write_parts(
            df.filter(assert_true(~is_last_date, _INJECTED_FAILURE_MESSAGE).isNull())
        )


def _measure_load(warehouse: Warehouse, load: LoadFn) -> _LoadStats:
    before = warehouse.readings.snapshot()
    load(warehouse)
    after = warehouse.readings.snapshot()
    old, new = before.read(), after.read()
    # Only dates whose files were rewritten can differ.
    is_rewritten = (
        col("period_date").cast("string").isin(after.dates_changed_from(before.parts))
    )
    changed_keys = find_changed_keys(old.filter(is_rewritten), new.filter(is_rewritten))
    with bounded_tasks(old, new):
        return _LoadStats(
            *run_concurrently(warehouse.spark, old.count, new.count, changed_keys.count)
        )
