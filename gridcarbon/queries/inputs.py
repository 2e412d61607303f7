"""Readers for the Parquet input tables used by the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridcarbon import schemas
from gridcarbon.operators import marts
from gridcarbon.operators.emissions import with_emissions
from gridcarbon.operators.staging import stage
from gridcarbon.plans.warehouse import DEFAULT_BUCKETS, Warehouse
from gridcarbon.sources.folder import Folder
from gridcarbon.sources.parquet import ParquetTable

# Scale a working copy's bucket count with the size of the readings, so small inputs write few files.
BYTES_PER_BUCKET = 4 * 2**30
TABLE_SCHEMAS = {
    "generation_raw": schemas.READING,
    "generation_export": schemas.READING,
    "generation_feed": schemas.FEED_RECORD,
    "api_pages": schemas.API_PAGE,
    "charge_sessions": schemas.CHARGE_SESSION,
    "emission_factors": schemas.EMISSION_FACTOR,
    "factor_history": schemas.FACTOR_UPDATE,
    "factor_files": schemas.FACTOR_FILE,
}


@dataclass(frozen=True)
class InputTables:
    """Reader for the tables in `TABLE_SCHEMAS`.

    `data_dir` must contain a `<name>.parquet` file or directory for each table that is read.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.data_dir}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def readings(self) -> DataFrame:
        return self.read("generation_raw")

    def export(self) -> DataFrame:
        return self.read("generation_export")

    def feed(self) -> DataFrame:
        return self.read("generation_feed")

    def pages(self) -> DataFrame:
        return self.read("api_pages")

    def sessions(self) -> DataFrame:
        return self.read("charge_sessions")

    def factors(self) -> DataFrame:
        return self.read("emission_factors")

    def emissions(self) -> DataFrame:
        return with_emissions(stage(self.readings()), self.factors())

    def grid_hours(self) -> DataFrame:
        return marts.grid_hours(self.emissions())

    def generating_hours(self) -> DataFrame:
        return marts.generating_hours(self.emissions())

    def working_copy(self) -> Warehouse:
        """Create a temporary warehouse seeded with a copy of the input readings."""
        size_bytes = Folder(self.spark, self.table("generation_raw").path).size()
        warehouse = Warehouse.temporary(
            self.spark, min(1 + size_bytes // BYTES_PER_BUCKET, DEFAULT_BUCKETS)
        )
        warehouse.readings.import_rows(self.readings())
        return warehouse
