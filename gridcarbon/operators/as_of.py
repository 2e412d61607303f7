"""As-of join: match each row to the version valid at its timestamp, with no lookback limit.

An equi-join on the key with an inequality on time would compare each row with every version of
its key. Instead, each version is exploded into the time buckets that it overlaps, so a row is
compared only with the few versions in its own bucket, and a hot key is spread across buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, sequence, struct, when

from gridcarbon.operators.joins import join_lookup
from gridcarbon.operators.timeline import block_of, with_nearest
from gridcarbon.scratch import materialize

_TIME_BUCKET_HOURS = 6


def build_validity_intervals(
    df: DataFrame, key: str, valid_from: Column, version: Column
) -> DataFrame:
    """Build the right side of `join_as_of`: each version is valid until the key's next one starts."""
    starts = materialize(
        df.select(key, valid_from, version).toDF("version_key", "since", "version")
    )
    return materialize(
        with_nearest(starts, ["version_key"], "since", "since", after="until")
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the key's latest version starting at or before `time_col`, or null."""
    buckets = sequence(
        block_of("since", _TIME_BUCKET_HOURS), block_of("until", _TIME_BUCKET_HOURS)
    )
    closed_versions = versions.filter(col("until").isNotNull()).withColumn(
        "slot", explode(buckets)
    )
    event_time = col(time_col)
    version_key = col("version_key")
    latest_struct = struct("since", "version").alias("last")
    open_versions = versions.filter(col("until").isNull()).select(
        version_key.alias(key), latest_struct
    )

    in_bucket = (version_key == col(key)) & (
        col("slot") == block_of(event_time, _TIME_BUCKET_HOURS)
    )
    in_interval = (
        in_bucket
        & (col("ended.since") <= event_time)
        & (event_time < col("ended.until"))
    )
    latest_version = when(col("last.since") <= event_time, col("last.version"))
    return (
        join_lookup(df, open_versions, [key], "left")
        .join(closed_versions.alias("ended"), in_interval, "left")
        .select(
            *df.columns, coalesce("ended.version", latest_version).alias(output_col)
        )
    )
