"""Sorted exports of the readings table: reading the files in name order yields rows in key order."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gridcarbon.operators.joins import broadcast_if_small
from gridcarbon.schemas import FIELDS, KEY_COLUMNS, LONG, READING, TEXT, build_schema
from gridcarbon.session import create_local_df

_EXPORT_SCHEMA = StructType([READING[name] for name in FIELDS])


def write_ordered(readings: DataFrame, path: str) -> None:
    """Export the seven data columns to a new directory, with one sorted file per key range."""
    readings.select(*FIELDS).orderBy(*KEY_COLUMNS).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and add 1-based row numbers in key order, without re-sorting.

    Each row number is the row's position in its file plus the row count of all preceding files,
    so only one count per file is collected to the driver.
    """
    export_df = spark.read.schema(_EXPORT_SCHEMA).parquet(path)
    indexed_df = export_df.select("*", "_metadata.file_name", "_metadata.row_index")
    row_counts = dict(indexed_df.groupBy("file_name").count().collect())
    file_names = sorted(row_counts, key=_parse_task_number)
    offsets = accumulate((row_counts[name] for name in file_names), initial=1)
    offsets_df = create_local_df(
        spark,
        zip(file_names, offsets, strict=False),
        build_schema(file_name=TEXT, first_row=LONG),
    )
    row_no = (col("first_row") + col("row_index")).alias("row_no")
    return indexed_df.join(broadcast_if_small(offsets_df), "file_name").select(
        row_no, *FIELDS
    )


def _parse_task_number(file_name: str) -> int:
    return int(file_name.split("-")[1])
