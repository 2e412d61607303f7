"""Alerts for readings that have been revised significantly since they were first pulled."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct
from pyspark.sql.streaming import DataStreamWriter

from gridcarbon.operators.records import valid_records
from gridcarbon.schemas import (
    BOOLEAN,
    KEY_COLUMNS,
    LONG,
    MEGAWATTS,
    TEXT,
    UTC_TIME,
    build_schema,
)
from gridcarbon.scratch import materialize
from gridcarbon.sources.dated_table import DatePartitionedTable
from gridcarbon.sources.folder import Folder
from gridcarbon.streaming.runner import saving_progress
from gridcarbon.tasks import bounded_tasks

_RECORD_SCHEMA = build_schema(pulled_at=UTC_TIME, record_id=LONG, value=MEGAWATTS)
_STATE_SCHEMA = build_schema(
    period=UTC_TIME,
    respondent=TEXT,
    fueltype=TEXT,
    first=_RECORD_SCHEMA,
    latest=_RECORD_SCHEMA,
    is_alert=BOOLEAN,
)


class RevisionAlerts:
    """Tracks the first and latest record of each reading to detect large revisions.

    This state grows with history, so it is stored in a date-partitioned table and each micro-batch
    reads only the partitions it affects. Min and max are insensitive to ordering and duplicates.
    An alert is cleared when the value returns to within the tolerance.
    """

    def __init__(self, folder: Folder, tolerance: Decimal = Decimal("0.1")):
        self.table = DatePartitionedTable(
            folder, _STATE_SCHEMA, "period", sort_by=["is_alert"]
        )
        self._tolerance = tolerance

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        records = valid_records(stream).select(
            *KEY_COLUMNS, struct(*_RECORD_SCHEMA.names).alias("record")
        )
        return [saving_progress(records, self.table.folder).foreachBatch(self._update)]

    def result(self) -> DataFrame:
        """Return readings whose relative change from first to latest value exceeds the tolerance."""
        alerts = self.table.read().filter("is_alert")
        return alerts.select(
            *KEY_COLUMNS,
            col("first.value").alias("first_value"),
            col("latest.value").alias("latest_value"),
            col("latest.pulled_at").alias("latest_pulled_at"),
        )

    def _update(self, batch_df: DataFrame, _batch_id: int) -> None:
        aggregates = F.min("record").alias("batch_first"), F.max("record").alias(
            "batch_latest"
        )
        first = least("first", "batch_first")
        latest = greatest("latest", "batch_latest")
        is_alert = (
            F.abs(latest["value"] - first["value"])
            > F.abs(first["value"]) * self._tolerance
        )
        with bounded_tasks(batch_df):
            updates_df = materialize(batch_df.groupBy(*KEY_COLUMNS).agg(*aggregates))
        base = self.table.snapshot()
        partitions = self.table.cells_of(updates_df)
        joined_df = base.read(partitions).join(
            updates_df, list(KEY_COLUMNS), "full_outer"
        )
        merged_df = joined_df.withColumns(
            {"first": first, "latest": latest, "is_alert": is_alert}
        )
        with bounded_tasks(merged_df):
            base.replace(merged_df, partitions)
