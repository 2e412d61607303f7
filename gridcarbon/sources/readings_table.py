"""The readings table, with one row per hour, grid operator and fuel type."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from gridcarbon.operators.numbering import assign_missing_ids, with_task_row_numbers
from gridcarbon.operators.slices import (
    SLICE,
    repartition_by_slice,
    count_rows_per_day,
    cluster_by_series,
)
from gridcarbon.operators.upsert import compare, get_latest_per_key
from gridcarbon.schemas import (
    FIELDS,
    KEY_COLUMNS,
    LONG,
    READING,
    SERIES_KEY,
    UTC_TIME,
    build_schema,
)
from gridcarbon.scratch import materialize
from gridcarbon.session import run_concurrently
from gridcarbon.sources.dated_table import DatePartitionedTable, Snapshot
from gridcarbon.sources.folder import Folder
from gridcarbon.sources.versions import VersionLog
from gridcarbon.tasks import bounded_tasks

_PULL_METADATA_SCHEMA = build_schema(
    first_pulled_at=UTC_TIME, last_pulled_at=UTC_TIME, last_record_id=LONG
)
STORED_READING = StructType([*READING, *_PULL_METADATA_SCHEMA])


class UpsertResult(NamedTuple):
    """The table snapshot after an upsert, and the `compare` output for the incoming keys."""

    snapshot: Snapshot
    compared: DataFrame


class ReadingsTable(DatePartitionedTable):
    """Partitioned readings table with an atomic upsert that rewrites only changed partitions (cells).

    `buckets` applies only to a new table. An existing table keeps its original bucket count.
    """

    def __init__(self, folder: Folder, buckets: int = 1):
        metadata = VersionLog(folder).latest()
        buckets = metadata.get("buckets", 1) if metadata["version"] else buckets
        super().__init__(
            folder, STORED_READING, "period", (*SERIES_KEY, "period"), buckets=buckets
        )

    def import_rows(
        self, readings: DataFrame, reserved: DataFrame | None = None
    ) -> Snapshot:
        """Bulk load an empty table. The keys and non-null ids of `readings` must be unique.

        Rows with a null id are assigned one that is not used in `readings` or `reserved`.
        """
        base = self.snapshot()
        if base.parts:
            raise ValueError(f"The table at {self.folder.uri} already holds rows")
        used_ids = readings.select("id")
        if reserved is not None:
            used_ids = used_ids.union(reserved.select("id").dropna())
        last_id, null_id_count = used_ids.agg(
            F.max("id"), count_if(isnull("id"))
        ).first()
        last_id = max(last_id or 0, 0)
        with bounded_tasks(readings):
            if null_id_count:
                readings, last_id = assign_missing_ids(
                    with_task_row_numbers(readings), last_id, lambda: used_ids
                )
            readings = cluster_by_series(readings.select(*READING.names))
            output_df = readings.withColumns(
                dict.fromkeys(_PULL_METADATA_SCHEMA.names, lit(None))
            )
            return base.replace(output_df, last_id=last_id)

    def upsert(self, records: DataFrame, tie_break: Sequence[str] = ()) -> Snapshot:
        """Upsert validated, typed records, creating the table if it does not exist."""
        return self.merge(records, tie_break).snapshot

    def merge(self, records: DataFrame, tie_break: Sequence[str] = ()) -> UpsertResult:
        """Upsert records and return the new snapshot along with the action taken for each key.

        The incoming records and the existing rows of the affected partitions are shuffled once,
        co-partitioned by slice, and compared. A partition is rewritten only if one of its keys is
        new or has a newer or an earlier pull. Its data version (edition) changes only if a data
        column changed.
        """
        with bounded_tasks(records):
            records = records.select("pulled_at", "record_id", *tie_break, *FIELDS)
            records = materialize(records, compact=True)
        base = self.create_if_absent()
        existing_df = base.read(self.cells_of(records)).drop(self.date_column)
        with bounded_tasks(records, existing_df, compact=True):
            daily_counts = count_rows_per_day(
                records.select("period").union(existing_df.select("period")), "period"
            )
            records = repartition_by_slice(
                cluster_by_series(records), "period", daily_counts
            )
            existing_df = repartition_by_slice(existing_df, "period", daily_counts)
            join_keys = (*KEY_COLUMNS, SLICE)
            is_incoming = isnotnull("action")
            latest_df = get_latest_per_key(records, tie_break, join_keys)
            compared_df = with_task_row_numbers(
                compare(existing_df, latest_df, join_keys), only=is_incoming
            )
            snapshot = self._store(
                base, compared_df, is_incoming & self._must_be_written()
            )
        return UpsertResult(snapshot, compared_df.filter(is_incoming))

    def _store(
        self, base: Snapshot, compared_df: DataFrame, needs_write: Column
    ) -> Snapshot:
        """Rewrite changed partitions from the materialized comparison, which holds all their rows."""
        changes_by_partition = compared_df.filter(needs_write).groupBy(
            self.cell().alias("cell")
        )
        output_df = compared_df.filter(needs_write | isnotnull("id"))
        changed_partitions, (with_ids_df, last_id) = run_concurrently(
            self.folder.spark,
            changes_by_partition.agg(
                bool_and(col("action") == "same").alias("restamped")
            ).collect,
            lambda: assign_missing_ids(
                output_df, base.properties.get("last_id", 0), base.read
            ),
        )
        if not changed_partitions:
            return base

        rewritten_partitions = {row.cell for row in changed_partitions}
        metadata_only_partitions = [
            row.cell for row in changed_partitions if row.restamped
        ]
        parts = self.write_parts(
            self.arrange_in_place(
                with_ids_df.filter(self.cell().isin(rewritten_partitions))
            )
        )
        return base.commit(
            parts, rewritten_partitions, metadata_only_partitions, last_id=last_id
        )

    def _must_be_written(self) -> Column:
        return col("is_news")
