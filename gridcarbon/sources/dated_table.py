"""A versioned, date-partitioned Parquet table that can replace several partitions atomically.

A partition ("cell") holds one date or, in a bucketed table, one date for one bucket of respondents.
An in-place overwrite would leave a failed job partially applied. Instead, each write goes to a new
directory, and a numbered manifest then lists the partition directories ("parts") in the table:

    <root>/data/load=<id>/bucket=3/period_date=2024-03-15/part-....parquet
    <root>/versions/0000000007.json

A write is invisible until its manifest is committed, readers stay on the snapshot they started
with, and no files are ever deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod
from pyspark.sql.types import FractionalType, StructType

from gridcarbon.functions.time import day_of, utc_now
from gridcarbon.operators.slices import reorder_columns_for_shuffle
from gridcarbon.schemas import DATE, INT, TEXT, build_schema
from gridcarbon.session import direct_listing
from gridcarbon.sources.folder import Folder
from gridcarbon.sources.parquet import COMPACT_WRITE_OPTIONS
from gridcarbon.sources.versions import VersionLog


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table's location, its schema, and the timestamp column that sets each row's partition date.

    If `buckets` is greater than 1, rows are also hash-partitioned on the `respondent` column.
    """

    folder: Folder
    schema: StructType
    time_column: str
    sort_by: Sequence[str] = ()
    date_column: str = "period_date"
    buckets: int = 1

    @property
    def data_uri(self) -> str:
        return f"{self.folder.uri}/data"

    @property
    def levels(self) -> StructType:
        """The schema of the partition columns."""
        bucket_field = {"bucket": INT} if self.buckets > 1 else {}
        return build_schema(**bucket_field, **{self.date_column: DATE})

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. A table with no commits is empty and at version 0."""
        return Snapshot.restore(self, VersionLog(self.folder).latest())

    def create_if_absent(self) -> Snapshot:
        """Create an empty table if none exists, and return the current snapshot."""
        current = self.snapshot()
        return current if current.version else current.commit(())

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def cell(self, time_column: str | None = None) -> Column:
        """Return each row's partition name, optionally derived from a different timestamp column."""
        return _partition_name(self._level_values(time_column or self.time_column))

    def cells_of(self, df: DataFrame) -> set[str]:
        """Collect the partition names in `df`. Their count depends on date range, not row count."""
        values_df = df.select(
            *(
                expr.alias(name)
                for name, expr in self._level_values(self.time_column).items()
            )
        )
        names_df = values_df.distinct().select(
            _partition_name({name: col(name) for name in values_df.columns})
        )
        return {partition for (partition,) in names_df.collect()}

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort for writing: small partitions get few files, large ones many tasks."""
        keyed_df = self._placed(df)
        rebalanced_df = (
            reorder_columns_for_shuffle(keyed_df)
            .hint("rebalance", *self.levels.names)
            .select(*keyed_df.columns)
        )
        return rebalanced_df.sortWithinPartitions(*self.levels.names, *self.sort_by)

    def arrange_in_place(self, df: DataFrame) -> DataFrame:
        """Like `arrange`, but without a shuffle, for input that is already clustered by date."""
        return self._placed(df).sortWithinPartitions(*self.levels.names, *self.sort_by)

    def write_parts(self, sorted_df: DataFrame) -> list[str]:
        """Write the output of `arrange` without committing, and return the new partition directories."""
        load_dir = f"{format_load_prefix(utc_now())}-{uuid4().hex[:8]}"
        # Fractional columns have high cardinality, so dictionary encoding would only add overhead.
        fractional_columns = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, FractionalType)
        ]
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in fractional_columns
        }
        writer = sorted_df.write.options(
            **COMPACT_WRITE_OPTIONS, **encoding_options
        ).partitionBy(*self.levels.names)
        writer.parquet(f"{self.data_uri}/{load_dir}")
        return self._parts_in(load_dir)

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """Read the given partition directories, whether or not they are committed."""
        spark = self.folder.spark
        schema = StructType([*self.schema, *build_schema(load=TEXT), *self.levels])
        reader = spark.read.schema(schema).format("parquet")
        if parts:
            reader = reader.option("basePath", self.data_uri)
        with direct_listing(spark):
            df = reader.load([f"{self.data_uri}/{part}" for part in sorted(parts)])
        return df.drop("load", "bucket")

    def unused_folders(self) -> list[str]:
        """List directories outside the current snapshot, which retention may expire once idle."""
        unreferenced_parts = set(self._parts_in("load=*")) - self.snapshot().parts
        return [f"{self.data_uri}/{part}" for part in sorted(unreferenced_parts)]

    def _placed(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        return typed_df.withColumns(self._level_values(self.time_column))

    def _parts_in(self, load_pattern: str) -> list[str]:
        pattern = "/".join([load_pattern, *(f"{name}=*" for name in self.levels.names)])
        return (self.folder / "data").names(pattern)

    def _level_values(self, time_column: str) -> dict[str, Column]:
        bucket = pmod(F.hash("respondent"), lit(self.buckets))
        partition_exprs = {"bucket": bucket, self.date_column: day_of(time_column)}
        return {name: partition_exprs[name] for name in self.levels.names}


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a table, isolated from later writes.

    `editions` maps each partition to its version: the load that last changed its logical content.
    Data derived from a partition stays valid until that version changes.
    """

    table: DatePartitionedTable
    version: int
    parts: frozenset[str]
    editions: Mapping[str, str]
    properties: Mapping[str, Any]

    @classmethod
    def restore(
        cls, table: DatePartitionedTable, manifest: Mapping[str, Any]
    ) -> Snapshot:
        parts = frozenset(manifest.get("parts", ()))
        partition_versions = {
            **_get_partition_versions(parts),
            **manifest.get("older_editions", {}),
        }
        return cls(
            table,
            manifest["version"],
            parts,
            partition_versions,
            manifest.get("properties", {}),
        )

    def saved(self) -> dict[str, Any]:
        return {
            "buckets": self.table.buckets,
            "parts": sorted(self.parts),
            "older_editions": dict(
                self.editions.items() - _get_partition_versions(self.parts).items()
            ),
            "properties": dict(self.properties),
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all), including the date partition column."""
        parts = self._parts_of(partitions)
        return self._all_rows if parts == self.parts else self.table.read_parts(parts)

    def cells_changed_from(self, partition_versions: Mapping[str, str]) -> set[str]:
        """Return the partitions added, removed or modified relative to `partition_versions`."""
        return {
            partition
            for partition, _ in self.editions.items() ^ partition_versions.items()
        }

    def dates_changed_from(self, parts: Collection[str]) -> set[str]:
        """Return the dates whose files differ from those of the snapshot made up of `parts`."""
        return {
            get_partition_date(part) for part in self.parts.symmetric_difference(parts)
        }

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        **properties: Any,
    ) -> Snapshot:
        """Atomically overwrite the given partitions (default: all) with `df`."""
        return self.commit(
            self.table.write_parts(self.table.arrange(df)), partitions, **properties
        )

    def commit(
        self,
        new_parts: Collection[str],
        partitions: Collection[str] | None = None,
        unchanged_partitions: Collection[str] = (),
        **properties: Any,
    ) -> Snapshot:
        """Commit the snapshot built by `successor` as the current version."""
        next_snapshot = self.successor(
            new_parts, partitions, unchanged_partitions, **properties
        )
        VersionLog(self.table.folder).add(next_snapshot.version, next_snapshot.saved())
        return next_snapshot

    def successor(
        self,
        new_parts: Collection[str],
        partitions: Collection[str] | None = None,
        unchanged_partitions: Collection[str] = (),
        **properties: Any,
    ) -> Snapshot:
        """Build the next, uncommitted snapshot, with `new_parts` replacing `partitions` (default: all).

        `unchanged_partitions` were rewritten with the same logical content and keep their versions.
        """
        parts = (self.parts - self._parts_of(partitions)).union(new_parts)
        partition_versions = {**self.editions, **_get_partition_versions(new_parts)}
        partition_versions |= {
            partition: self.editions[partition] for partition in unchanged_partitions
        }
        partition_versions = {
            partition: partition_versions[partition]
            for partition in map(cell_of, parts)
        }
        return Snapshot(
            self.table,
            self.version + 1,
            parts,
            partition_versions,
            self.properties | properties,
        )

    @cached_property
    def _all_rows(self) -> DataFrame:
        return self.table.read_parts(self.parts)

    def _parts_of(self, partitions: Collection[str] | None) -> frozenset[str]:
        return frozenset(
            part
            for part in self.parts
            if partitions is None or cell_of(part) in partitions
        )


def format_load_prefix(timestamp: datetime) -> str:
    """Return the path prefix for a load written at `timestamp`. Prefixes sort chronologically."""
    return f"load={timestamp:%Y%m%dT%H%M%S%f}"


def cell_of(part: str) -> str:
    return part.partition("/")[2]


def get_partition_date(partition_path: str) -> str:
    return partition_path.rpartition("=")[2]


def _partition_name(partition_exprs: Mapping[str, Column]) -> Column:
    segments = (
        concat(lit(f"{name}="), expr.cast("string"))
        for name, expr in partition_exprs.items()
    )
    return concat_ws("/", *segments)


def _get_partition_versions(parts: Collection[str]) -> dict[str, str]:
    return {cell_of(part): part.partition("/")[0] for part in sorted(parts)}
