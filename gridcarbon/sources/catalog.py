"""Publish models as views in the Spark catalog, with one schema per layer."""

from dataclasses import dataclass
from datetime import timedelta
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import DataFrame

from gridcarbon.functions.time import utc_now
from gridcarbon.sources.dated_table import (
    DatePartitionedTable,
    Snapshot,
    cell_of,
    format_load_prefix,
)
from gridcarbon.sources.folder import Folder
from gridcarbon.sources.parquet import ParquetTable

Source = Snapshot | ParquetTable

LAYERS = ("files", "staging", "intermediate", "marts")
# How long a query resolved against a view stays runnable after that view is replaced.
READER_GRACE_PERIOD = timedelta(days=7)


@dataclass(frozen=True)
class Catalog:
    """Manages the views of one warehouse. `schema_prefix` gives each warehouse its own namespace."""

    folder: Folder
    schema_prefix: str = ""

    def publish(self, layer: str, model: str, query: str) -> str:
        """Create or replace the model's view from `query` and return the qualified view name."""
        view_name = f"{self._schema(layer)}.{model}"
        self._run(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return view_name

    def view(self, layer: str, model: str) -> DataFrame:
        """Read the currently published view of a model."""
        return self.folder.spark.table(f"{self.schema_prefix}{layer}.{model}")

    def query_for(self, source: Source) -> str:
        """Build a SQL query that reads `source`. A snapshot's query is pinned to its version."""
        if isinstance(source, ParquetTable):
            location = Folder(source.spark, source.path).uri
            return f"SELECT {', '.join(source.schema.names)} FROM parquet.`{location}`"
        table = source.table
        path_sql = ", ".join(f"'/{column}=', {column}" for column in table.levels.names)
        parts_sql = ", ".join(f"'{part}'" for part in sorted(source.parts)) or "NULL"
        return f"""
            SELECT {", ".join(table.schema.names)}, {table.date_column}
            FROM {self._register_files(source)} WHERE concat('load=', load, {path_sql}) IN ({parts_sql})
        """

    def forget_old_versions(self, snapshot: Snapshot) -> None:
        """Drop catalog partitions superseded more than `READER_GRACE_PERIOD` ago, keeping their files.

        All views of the table must already point at `snapshot`.
        """
        table_name = self._files_table(snapshot.table)
        cutoff = format_load_prefix(utc_now() - READER_GRACE_PERIOD)
        registered_parts = [
            part for (part,) in self._run(f"SHOW PARTITIONS {table_name}").collect()
        ]
        superseded_parts = {
            part
            for part, next_part in pairwise(
                sorted(sorted(registered_parts), key=cell_of)
            )
            if cell_of(part) == cell_of(next_part) and next_part < cutoff
        }
        if expired_parts := superseded_parts - snapshot.parts:
            partition_clauses = ", ".join(
                map(_build_partition_clause, sorted(expired_parts))
            )
            self._run(f"ALTER TABLE {table_name} DROP IF EXISTS {partition_clauses}")

    def _register_files(self, snapshot: Snapshot) -> str:
        """Register a snapshot's directories as external table partitions to enable pruning."""
        table = snapshot.table
        table_name = self._files_table(snapshot.table)
        self._run(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({table.schema.toDDL()}) USING parquet
            PARTITIONED BY (load string, {table.levels.toDDL()}) LOCATION '{table.data_uri}'
        """)
        if snapshot.parts:
            partition_clauses = " ".join(
                map(_build_partition_clause, sorted(snapshot.parts))
            )
            self._run(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}")
        return table_name

    def _files_table(self, table: DatePartitionedTable) -> str:
        base_name = table.folder.uri.rpartition("/")[2]
        layout = f"{table.data_uri} {table.schema.names} {table.levels.names}"
        return f"{self._schema('files')}.{base_name}_{sha256(layout.encode()).hexdigest()[:12]}"

    def _schema(self, layer: str) -> str:
        schema_name = self.schema_prefix + layer
        self._run(
            f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION '{self.folder.uri}/{layer}'"
        )
        return schema_name

    def _run(self, statement: str) -> DataFrame:
        return self.folder.spark.sql(statement)


def _build_partition_clause(part: str) -> str:
    pairs = (segment.split("=") for segment in part.split("/"))
    partition_spec = ", ".join(f"{column} = '{value}'" for column, value in pairs)
    return f"PARTITION ({partition_spec})"
