"""Compare two snapshots of the readings table on the seven fields of a reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from gridcarbon.functions.time import day_of
from gridcarbon.schemas import FIELDS, KEY_COLUMNS

_COPIES_PER_CHUNK = 10_000


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric multiset difference: one row per extra copy, tagged with its `side`."""
    net_count = col("surplus")
    side = when(net_count > 0, "after").otherwise("before").alias("side")
    return _replicate_rows(
        _compute_net_changes(_union_with_sign(before, after)), F.abs(net_count)
    ).select(side, *FIELDS)


def find_changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys that were inserted, deleted or updated in any field.

    Both aggregations share one shuffle. Partitioning by day and respondent compresses well.
    """
    signed = _union_with_sign(before, after).withColumn("day", day_of("period"))
    changes = _compute_net_changes(signed.repartition("day", "respondent"))
    return changes.select(*KEY_COLUMNS, "day").distinct().drop("day")


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.select(*FIELDS, lit(-1).alias("sign")).union(
        after.select(*FIELDS, lit(1))
    )


def _compute_net_changes(signed: DataFrame) -> DataFrame:
    """Compute both directions of a multiset difference in a single shuffle."""
    grouped = signed.groupBy(*signed.drop("sign").columns)
    return grouped.agg(F.sum("sign").alias("surplus")).filter("surplus != 0")


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate rows in chunks, so that a row with many copies is distributed across tasks."""
    chunk_starts = sequence(lit(0), num_copies - 1, lit(_COPIES_PER_CHUNK))
    chunks = df.withColumn("chunk_start", explode(chunk_starts))
    # Chunks are small until exploded, so fix the partition count to prevent AQE coalescing.
    repartitioned = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunk_size = least(num_copies - col("chunk_start"), lit(_COPIES_PER_CHUNK))
    return repartitioned.withColumn("copy", explode(sequence(lit(1), chunk_size)))
