"""Incrementally load the readings table and its downstream marts from a stream of feed records."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridcarbon.operators.emissions import has_fallback
from gridcarbon.operators.pulls import WINDOW_DAYS, in_pull_window
from gridcarbon.operators.records import invalid_records, valid_records
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.streaming.runner import saving_progress


@dataclass(frozen=True)
class StreamingLoad:
    """Upserts each micro-batch and, if `factors` is set, refreshes the marts where readings changed.

    No watermark is used: a revision may arrive weeks late and must overwrite the original value
    rather than be dropped as a duplicate. The table itself holds the state. It keeps the latest
    record per key, so out-of-order or replayed batches do not change the result.
    """

    warehouse: Warehouse
    factors: DataFrame | None = None
    window_days: int = WINDOW_DAYS
    respondents: Collection[str] | None = None

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        checkpoint_root = self.warehouse.folder / "streams"
        valid_df = valid_records(stream).filter(in_pull_window(self.window_days))
        quarantine_writer = saving_progress(
            invalid_records(stream), checkpoint_root / "quarantine"
        )
        return [
            saving_progress(valid_df, checkpoint_root / "load").foreachBatch(
                self._load
            ),
            quarantine_writer.format("parquet").option("path", self._quarantine_path),
        ]

    def quarantine(self) -> DataFrame:
        """Return the raw invalid records with their validation errors in `problems`."""
        return self.warehouse.spark.read.parquet(self._quarantine_path)

    @property
    def _quarantine_path(self) -> str:
        return f"{self.warehouse.folder.uri}/quarantine/streamed_records"

    def _load(self, batch_df: DataFrame, _batch_id: int) -> None:
        snapshot = self.warehouse.readings.upsert(batch_df)
        if self.factors is not None and has_fallback(self.factors):
            self.warehouse.marts.refresh(snapshot, self.factors, self.respondents)
            self.warehouse.publish_marts()
