"""Materialized marts, refreshed incrementally and published atomically.

New rows are first written as a draft that is invisible to readers. A single version file then
commits all marts together, so readers never see a mix of old and new marts.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import hour
from pyspark.sql.types import StructType

from gridcarbon.functions.measures import co2_grams
from gridcarbon.functions.time import day_of
from gridcarbon.operators.checks import DAILY_MART_CHECKS, run_checks
from gridcarbon.operators.marts import daily_intensity, fuel_mix, hourly_intensity
from gridcarbon.operators.slices import SLICE, repartition_by_slice, count_rows_per_day
from gridcarbon.plans.recipe import (
    BuildConfig,
    build_lineage,
    find_stale_partitions,
    read_partitions,
)
from gridcarbon.schemas import (
    DAILY_INTENSITY,
    EMISSION_FACTOR,
    FACTOR_COLUMN,
    FUEL_MIX,
    HOURLY_INTENSITY,
)
from gridcarbon.scratch import materialize
from gridcarbon.session import run_concurrently
from gridcarbon.sources.catalog import Source
from gridcarbon.sources.dated_table import DatePartitionedTable, Snapshot
from gridcarbon.sources.folder import Folder
from gridcarbon.sources.parquet import ParquetTable
from gridcarbon.sources.versions import VersionLog
from gridcarbon.tasks import bounded_tasks


class FailedCheckError(RuntimeError):
    """Raised when a mart draft cannot be released because a data quality check failed."""


@dataclass(frozen=True)
class MartDraft:
    """Uncommitted mart snapshots, with their check results and lineage metadata."""

    hourly: Snapshot
    fuel_mix: Snapshot
    daily: Snapshot
    check_results: list[Row]
    base_version: int
    facts: Mapping[str, Any]


class _MartTable(DatePartitionedTable):
    """A table whose current version is tracked in the parent folder's release log."""

    @property
    def name(self) -> str:
        return self.folder.uri.rpartition("/")[2]

    def snapshot(self) -> Snapshot:
        return self.snapshot_in(VersionLog(self.folder / "..").latest())

    def snapshot_in(self, release: Mapping[str, Any]) -> Snapshot:
        return Snapshot.restore(self, release.get(self.name, {"version": 0}))


class MartStore:
    """Storage for the hourly intensity, daily intensity and fuel-mix marts."""

    def __init__(self, folder: Folder, buckets: int = 1):
        def make_table(name: str, schema: StructType, time_col: str) -> _MartTable:
            return _MartTable(
                folder / name,
                schema,
                time_col,
                ("respondent", time_col),
                buckets=buckets,
            )

        self.folder = folder
        self.hourly = make_table("hourly_intensity", HOURLY_INTENSITY, "period_utc")
        self.fuel_mix = make_table("fuel_mix", FUEL_MIX, "period_utc")
        self.daily = make_table("daily_intensity", DAILY_INTENSITY, "day")
        self._releases = VersionLog(folder)

    def by_name(self) -> dict[str, DatePartitionedTable]:
        """Map each published mart name to its underlying table.

        `daily_rollup` also has hourly grain, because the dashboards that read it aggregate by day
        themselves. `daily_intensity` is the rollup with daily grain.
        """
        return {
            "hourly_intensity": self.hourly,
            "daily_rollup": self.hourly,
            "fuel_mix": self.fuel_mix,
            "daily_intensity": self.daily,
        }

    def snapshots(self) -> dict[str, Snapshot]:
        """Return a snapshot of each published mart, all from the same release."""
        release = self._releases.latest()
        return {
            name: table.snapshot_in(release) for name, table in self.by_name().items()
        }

    def recipe(self) -> BuildConfig | None:
        """Return the current release's build config, or None if the marts were never built."""
        release = self._releases.latest()
        if not release["version"]:
            return None
        return BuildConfig(
            self._factor_list(release).read(),
            release["origin"]["method"]["respondents"],
        )

    def published_at(self) -> datetime | None:
        """Return the most recent `run_at` timestamp recorded by a release, if any."""
        timestamp = self._releases.latest().get("published_at")
        return datetime.fromisoformat(timestamp) if timestamp else None

    def refresh(
        self,
        source: Source,
        factors: DataFrame,
        respondents: Collection[str] | None = None,
    ) -> None:
        """Refresh all marts to match a full rebuild from `source`."""
        self.release(self.draft(source, BuildConfig(factors, respondents)))

    def draft(self, source: Source, config: BuildConfig) -> MartDraft:
        """Write, without committing, the changes needed for the marts to match a full rebuild.

        Each release records the versions of its source partitions, so only changed partitions are
        recomputed, even after an interrupted or unpublished run. A different config, or a source
        that is not a date-partitioned table with the same bucket count, forces a full rebuild.
        """
        release = self._releases.latest()
        is_aligned = (
            isinstance(source, Snapshot) and source.table.buckets == self.hourly.buckets
        )
        signature = {**config.signature, "aligned": is_aligned}
        stale_partitions = (
            find_stale_partitions(source, signature, release.get("origin"))
            if is_aligned
            else None
        )
        factors_path = self._keep_factors(config, release)
        metadata = {"origin": build_lineage(source, signature), "factors": factors_path}
        if stale_partitions is not None and not stale_partitions:
            snapshots = (
                mart.snapshot_in(release)
                for mart in (self.hourly, self.fuel_mix, self.daily)
            )
            return MartDraft(*snapshots, [], release["version"], metadata)

        def write_snapshot(table: _MartTable, df: DataFrame) -> Snapshot:
            return table.snapshot_in(release).successor(
                table.write_parts(df), stale_partitions
            )

        def write_fuel_mix() -> Snapshot:
            return write_snapshot(
                self.fuel_mix, self.fuel_mix.arrange_in_place(fuel_mix(sliced, [SLICE]))
            )

        def write_intensities() -> list:
            hourly_df = hourly_intensity(sliced, [SLICE])
            hourly = write_snapshot(
                self.hourly, self.hourly.arrange_in_place(hourly_df)
            )
            by_day = hourly.read(stale_partitions).repartition(
                day_of("period_utc"), "respondent"
            )
            daily_df = materialize(daily_intensity(by_day), compact=True)
            daily, check_results = run_concurrently(
                spark,
                lambda: write_snapshot(self.daily, self.daily.arrange(daily_df)),
                lambda: run_checks(
                    {"daily_intensity": daily_df}, DAILY_MART_CHECKS
                ).collect(),
            )
            return [hourly, daily, check_results]

        spark = self.folder.spark
        emissions = config.emissions(read_partitions(source, stale_partitions))
        with bounded_tasks(emissions, compact=isinstance(source, Snapshot)):
            sliced = _repartition_emissions(emissions)
            mix, (hourly, daily, check_results) = run_concurrently(
                spark, write_fuel_mix, write_intensities
            )
        return MartDraft(
            hourly, mix, daily, check_results, release["version"], metadata
        )

    def release(self, draft: MartDraft, run_at: datetime | None = None) -> None:
        """Atomically commit a draft as the current version of all marts."""
        if failed_checks := [
            result for result in draft.check_results if result.status == "fail"
        ]:
            raise FailedCheckError(f"The marts were not released: {failed_checks}")
        current_release = self._releases.latest()
        new_release = {**current_release, **draft.facts}
        for mart in (draft.hourly, draft.fuel_mix, draft.daily):
            new_release[mart.table.name] = {**mart.saved(), "version": mart.version}
        if run_at:
            new_release["published_at"] = run_at.isoformat()
        if new_release != current_release:
            self._releases.add(draft.base_version + 1, new_release)

    def _keep_factors(self, config: BuildConfig, release: Mapping[str, Any]) -> str:
        """Return the relative path of the saved factors, writing a new copy if they changed."""
        digest = config.signature["factors"]
        if release["version"] and release["origin"]["method"]["factors"] == digest:
            return release["factors"]
        relative_path = f"factors/{uuid4().hex}"
        typed_cols = [
            config.factors[field.name].cast(field.dataType) for field in EMISSION_FACTOR
        ]
        config.factors.select(*typed_cols).write.parquet(
            f"{self.folder.uri}/{relative_path}"
        )
        return relative_path

    def _factor_list(self, release: Mapping[str, Any]) -> ParquetTable:
        path = f"{self.folder.uri}/{release['factors']}"
        return ParquetTable(self.folder.spark, path, EMISSION_FACTOR)


def _repartition_emissions(emissions: DataFrame) -> DataFrame:
    """Repartition emissions by slice, computing derived columns after the shuffle."""
    sliced = repartition_by_slice(
        emissions, "period_utc", count_rows_per_day(emissions, "period_utc")
    )
    return sliced.withColumns(
        {
            "period_hour": hour("period_utc"),
            "co2_grams": co2_grams("generation_mw", FACTOR_COLUMN),
        }
    )
