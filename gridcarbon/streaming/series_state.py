"""Streaming views that keep one row per grid operator and fuel type in Spark's state store.

State grows with the number of series rather than with time, so no watermark is needed for eviction
and late records are never dropped. Both jobs aggregate with max, which is insensitive to ordering
and duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from gridcarbon.functions.measures import co2_grams, totals_and_intensity
from gridcarbon.functions.time import hours, whole_hours_between
from gridcarbon.operators.emissions import has_fallback, with_factor
from gridcarbon.operators.records import valid_records
from gridcarbon.schemas import (
    DOUBLE,
    FACTOR_COLUMN,
    LONG,
    SERIES_KEY,
    TEXT,
    TOTAL_MEGAWATTS,
    UTC_TIME,
    build_schema,
)
from gridcarbon.session import cached
from gridcarbon.sources.dated_table import DatePartitionedTable
from gridcarbon.sources.folder import Folder
from gridcarbon.streaming.runner import saving_progress

_CURRENT_INTENSITY_SCHEMA = build_schema(
    respondent=TEXT,
    period_utc=UTC_TIME,
    fuels=LONG,
    total_generation_mw=TOTAL_MEGAWATTS,
    carbon_intensity_g_per_kwh=DOUBLE,
    updated_at=UTC_TIME,
)
_STALE_SERIES_SCHEMA = build_schema(
    respondent=TEXT,
    fueltype=TEXT,
    last_period=UTC_TIME,
    silent_hours=LONG,
    clock=UTC_TIME,
)


class CurrentIntensity:
    """Tracks each operator's carbon intensity for its latest hour, using the fuels reported so far."""

    def __init__(self, folder: Folder, factors: DataFrame):
        self.table = DatePartitionedTable(
            folder,
            _CURRENT_INTENSITY_SCHEMA,
            "updated_at",
            ["respondent"],
            "updated_on",
        )
        self._factors = factors

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        if not has_fallback(self._factors):
            return []
        latest_record = F.max(
            struct("period", "pulled_at", "record_id", "type_name", "value")
        )
        writer = _build_series_writer(
            stream, self.table.folder, latest_record.alias("newest")
        )
        return [writer.foreachBatch(self._publish)]

    def result(self) -> DataFrame:
        return self.table.read().select(*_CURRENT_INTENSITY_SCHEMA.names)

    def _publish(self, state_df: DataFrame, _batch_id: int) -> None:
        readings = state_df.selectExpr(
            "respondent", "newest.*", "newest.type_name AS fuel_type_name"
        )
        enriched_df = with_factor(readings, self._factors)
        hourly_df = enriched_df.groupBy(
            "respondent", col("period").alias("period_utc")
        ).agg(
            count("*").alias("fuels"),
            *totals_and_intensity(co2_grams("value", FACTOR_COLUMN), "value"),
            F.max("pulled_at").alias("updated_at"),
        )
        latest_hour = max_by(
            struct(*_CURRENT_INTENSITY_SCHEMA.names), "period_utc"
        ).alias("hour")
        self.table.snapshot().replace(
            hourly_df.groupBy("respondent").agg(latest_hour).select("hour.*")
        )


class StaleSeriesMonitor:
    """Flags series whose latest hour lags the feed's latest pull by more than `max_silence_hours`.

    Lag is measured against the latest pull rather than wall-clock time, so a feed-wide outage
    does not flag every series.
    """

    def __init__(self, folder: Folder, max_silence_hours: int = 24):
        self.table = DatePartitionedTable(
            folder, _STALE_SERIES_SCHEMA, "clock", SERIES_KEY, "clock_date"
        )
        self._max_silence_hours = max_silence_hours

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        aggregates = F.max("period").alias("last_period"), F.max("pulled_at").alias(
            "last_pulled_at"
        )
        return [
            _build_series_writer(stream, self.table.folder, *aggregates).foreachBatch(
                self._publish
            )
        ]

    def result(self) -> DataFrame:
        return self.table.read().select(*SERIES_KEY, "last_period", "silent_hours")

    def _publish(self, state_df: DataFrame, _batch_id: int) -> None:
        last_period = col("last_period")
        latest_pull_time = col("clock")
        with cached(state_df):
            stale_df = (
                state_df.withColumn(
                    "clock", state_df.agg(F.max("last_pulled_at")).scalar()
                )
                .filter(last_period + hours(self._max_silence_hours) < latest_pull_time)
                .withColumn(
                    "silent_hours", whole_hours_between(last_period, latest_pull_time)
                )
            )
            self.table.snapshot().replace(stale_df)


def _build_series_writer(
    feed: DataFrame, folder: Folder, *aggregates: Column
) -> DataStreamWriter:
    """Build a writer of per-series aggregates, skipping invalid records and any dated after their pull."""
    valid_df = valid_records(feed).filter(col("period") <= col("pulled_at"))
    state_df = valid_df.groupBy(*SERIES_KEY).agg(*aggregates)
    return saving_progress(state_df, folder).outputMode("complete")
