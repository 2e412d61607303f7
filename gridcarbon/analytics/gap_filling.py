"""Interpolation of short gaps in hourly intensity, for consumers that need a continuous series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, explode, when

from gridcarbon.functions.time import hourly_steps, micros_between
from gridcarbon.operators.timeline import with_previous
from gridcarbon.schemas import INTENSITY_COLUMN


def fill_short_gaps(
    generating_hours: DataFrame, max_distance_hours: int = 7
) -> DataFrame:
    """Linearly interpolate between hours within `max_distance_hours`, flagging `is_filled` rows."""
    observed_df = generating_hours.select("respondent", "period_utc", INTENSITY_COLUMN)
    with_previous_df = with_previous(
        observed_df, ["respondent"], "period_utc", max_distance_hours
    )
    start = col("previous.period_utc")
    end = col("period_utc")
    time = col("time")
    timestamps = concat(coalesce(hourly_steps(start, end), array()), array(end))

    start_value = col("previous")[INTENSITY_COLUMN]
    end_value = col(INTENSITY_COLUMN)
    interpolated = start_value + (end_value - start_value) * micros_between(
        start, time
    ) / micros_between(start, end)
    return with_previous_df.withColumn("time", explode(timestamps)).select(
        "respondent",
        time.alias("period_utc"),
        when(time < end, interpolated).otherwise(end_value).alias(INTENSITY_COLUMN),
        (time < end).alias("is_filled"),
    )
