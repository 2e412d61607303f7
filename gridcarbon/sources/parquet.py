"""Plain Parquet sources, always read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# These options roughly halve the size of a readings file. Parquet v2 delta-encodes the ids.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or a directory of Parquet files."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)
