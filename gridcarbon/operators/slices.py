"""Repartition by date once, so that aggregations, joins and writes share a single shuffle.

A slice holds one date for a subset of respondents; skewed dates are salted into multiple slices.
Rows partitioned by slice are not reshuffled by any operation whose keys include `SLICE`,
and a date-partitioned write produces one file per slice.
"""

from collections import Counter
from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftleft,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from gridcarbon.functions.time import day_of
from gridcarbon.schemas import INT, build_schema
from gridcarbon.session import create_local_df

SLICE = "slice"
SLICE_ROWS = 300_000

_CROWDED = build_schema(_day=INT, _ways=INT)
_IDS = ("id", "last_record_id", "record_id")
_FIELDS = (
    "period",
    "value",
    "respondent",
    "respondent_name",
    "value_units",
    "fueltype",
    "type_name",
)


def count_rows_per_day(rows: DataFrame, time: str) -> Counter[int]:
    """Count rows per epoch day. The result size is bounded by the date range, not the row count."""
    return Counter(dict(rows.groupBy(unix_date(day_of(time))).count().collect()))


def cluster_by_series(rows: DataFrame) -> DataFrame:
    """Sort rows by series within each partition to improve shuffle compression."""
    series_hash = shiftleft(F.hash("respondent"), 8).bitwiseOR(
        F.hash("fueltype").bitwiseAND(255)
    )
    # The nondeterministic partition id filter stops the optimizer from eliminating the sort.
    return rows.sortWithinPartitions(series_hash).filter(spark_partition_id() >= 0)


def reorder_columns_for_shuffle(rows: DataFrame) -> DataFrame:
    """Reorder columns for a shuffle: ids, metadata, period and value, then series labels.

    Shuffle data is compressed row-wise, so values repeated across rows compress best when adjacent.
    """
    id_cols, field_cols = (
        [name for name in names if name in rows.columns] for names in (_IDS, _FIELDS)
    )
    return rows.select(*id_cols, *rows.drop(*id_cols, *field_cols).columns, *field_cols)


def repartition_by_slice(
    rows: DataFrame, time: str, daily_counts: Mapping[int, int]
) -> DataFrame:
    """Add `SLICE` and repartition by it.

    The same `daily_counts`, from `count_rows_per_day`, always produce the same slices.
    """
    day, salt = unix_date(day_of(time)), lit(0)
    skewed_days = [
        (epoch_day, ceil(count / SLICE_ROWS))
        for epoch_day, count in daily_counts.items()
        if count > SLICE_ROWS
    ]
    if skewed_days:
        slice_counts = broadcast(
            create_local_df(rows.sparkSession, skewed_days, _CROWDED)
        )
        rows = rows.join(slice_counts, day == col("_day"), "left")
        salt = pmod(xxhash64("respondent"), coalesce("_ways", lit(1)))
    sliced = rows.withColumn(SLICE, F.hash(day, salt)).drop(*_CROWDED.names)
    return reorder_columns_for_shuffle(sliced).repartition(SLICE)
