"""The warehouse root folder, where jobs store their tables, archives, reports and checkpoints."""

from __future__ import annotations

import atexit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.functions.time import utc_now
from gridcarbon.plans.stored_marts import MartStore
from gridcarbon.scratch import create_scratch_folder
from gridcarbon.sources.archive import PageArchive, PullArchive
from gridcarbon.sources.catalog import LAYERS, Catalog
from gridcarbon.sources.folder import Folder
from gridcarbon.sources.parquet import ParquetTable
from gridcarbon.sources.readings_table import ReadingsTable

DEFAULT_BUCKETS = 8


class Warehouse:
    """Stored readings, marts and archives, and the catalog views that expose them to SQL users.

    A new warehouse splits each date into `buckets` by respondent, so loading some respondents
    rewrites little data for the others. An existing warehouse keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str = "",
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.catalog = Catalog(self.folder / "schemas", schema_prefix)
        self.readings = ReadingsTable(self.folder / "raw/generation", buckets)
        self.marts = MartStore(self.folder / "marts", self.readings.buckets)
        self.pull_archive = PullArchive(self.folder / "archive/pulls")
        self.page_archive = PageArchive(self.folder / "archive/pages")

    @classmethod
    def temporary(cls, spark: SparkSession, buckets: int = 1) -> Warehouse:
        """Create an empty temporary warehouse with isolated folders and schemas.

        Both are removed when the application exits.
        """
        prefix = f"trial_{uuid4().hex[:12]}_"
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_temp_schemas, spark, prefix)
        return cls(
            spark, create_scratch_folder(spark, "warehouse").uri, prefix, buckets
        )

    def keep(self, subfolder: str, df: DataFrame) -> ParquetTable:
        """Write a run's report or quarantined rows to a new folder under `subfolder`."""
        run_id = f"{utc_now():%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
        path = f"{self.folder.uri}/{subfolder}/run={run_id}"
        df.write.parquet(path)
        return ParquetTable(self.spark, path, df.schema)

    def publish_marts(self) -> None:
        """Point the mart views at the current release."""
        snapshots = self.marts.snapshots()
        snapshots_by_uri = {
            snapshot.table.data_uri: snapshot for snapshot in snapshots.values()
        }
        queries = {
            uri: self.catalog.query_for(snapshot)
            for uri, snapshot in snapshots_by_uri.items()
        }
        for name, snapshot in snapshots.items():
            self.catalog.publish("marts", name, queries[snapshot.table.data_uri])
        for snapshot in snapshots_by_uri.values():
            self.catalog.forget_old_versions(snapshot)


def _drop_temp_schemas(spark: SparkSession, prefix: str) -> None:
    if spark.sparkContext._jsc is not None:
        for layer in LAYERS:
            spark.sql(f"DROP SCHEMA IF EXISTS {prefix}{layer} CASCADE")
