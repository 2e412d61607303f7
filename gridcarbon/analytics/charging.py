"""Emissions analytics for EV charging sessions, based on hourly grid intensity.

Sessions are joined to hourly data on an exact operator match. Duplicate session rows count once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from gridcarbon.functions.time import MICROS_PER_HOUR, epoch_micros, hours
from gridcarbon.operators.as_of import join_as_of, build_validity_intervals
from gridcarbon.operators.joins import join_lookup
from gridcarbon.schemas import INTENSITY_COLUMN
from gridcarbon.scratch import materialize

_SLOT_MICROS = 6 * MICROS_PER_HOUR


def intensity_at_plug_in(
    sessions: DataFrame, generating_hours: DataFrame, stale_after_hours: int = 24
) -> DataFrame:
    """Return the latest completed hour as of each session's start, with a staleness flag."""
    hour_struct = struct("period_utc", INTENSITY_COLUMN)
    hour_end = col("period_utc") + hours(1)
    intervals_df = build_validity_intervals(
        generating_hours, "respondent", hour_end, hour_struct
    )
    plug_ins_df = sessions.select("session_id", "respondent", "plugged_at").distinct()
    is_stale = col("hour.period_utc") + hours(stale_after_hours) < col("plugged_at")
    joined_df = join_as_of(
        plug_ins_df, intervals_df, "respondent", "plugged_at", "hour"
    )
    return joined_df.select("session_id", "hour.*", is_stale.alias("is_stale"))


def compute_session_footprint(
    sessions: DataFrame, generating_hours: DataFrame
) -> DataFrame:
    """Compute the CO2 of each completed session, prorating its energy evenly over its duration.

    Periods without grid data contribute nothing. `covered_kwh` is the energy that has grid data.
    """
    completed_df = sessions.filter("unplugged_at > plugged_at AND energy_kwh >= 0")
    kwh_per_microsecond = col("energy_kwh") / (col("stay_end") - col("stay_start"))
    overlap_kwh = kwh_per_microsecond * col("overlap_micros")
    return (
        _join_overlapping_hours(completed_df, generating_hours, "left")
        .groupBy("session_id")
        .agg(
            count("overlap_micros").alias("hours"),
            coalesce(F.sum(overlap_kwh), lit(0.0)).alias("covered_kwh"),
            F.sum(overlap_kwh * col(INTENSITY_COLUMN)).alias("co2_grams"),
        )
    )


def clean_charging_savings(
    sessions: DataFrame, generating_hours: DataFrame
) -> DataFrame:
    """Compare the CO2 of full-power charging at plug-in and in the session's cleanest hours."""
    valid_df = sessions.filter(
        "unplugged_at > plugged_at AND energy_kwh > 0 AND max_kw > 0"
    )
    capacity_kwh = col("max_kw") * col("overlap_micros") / MICROS_PER_HOUR
    session_hours_df = _join_overlapping_hours(
        valid_df, generating_hours, "inner"
    ).withColumn("kwh", capacity_kwh)

    def allocate_kwh(*order_cols: str) -> Column:
        session_window = Window.partitionBy("session_id").orderBy(*order_cols)
        delivered_kwh = F.sum("kwh").over(
            session_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        remaining_kwh = col("energy_kwh") - coalesce(delivered_kwh, lit(0.0))
        return least("kwh", greatest(remaining_kwh, lit(0.0)))

    plans = {
        "immediate": allocate_kwh("hour_start"),
        "cleanest": allocate_kwh(INTENSITY_COLUMN, "hour_start"),
    }
    immediate_co2, cleanest_co2 = (
        F.sum(col(plan) * col(INTENSITY_COLUMN)) for plan in plans
    )
    return (
        session_hours_df.withColumns(plans)
        .groupBy("session_id")
        .agg(
            least(F.max("energy_kwh"), F.sum("kwh")).alias("planned_kwh"),
            immediate_co2.alias("immediate_co2_grams"),
            # Plans that use the same hours can still differ by floating-point rounding error.
            least(immediate_co2, cleanest_co2).alias("cleanest_co2_grams"),
        )
    )


def _join_overlapping_hours(
    sessions: DataFrame, generating_hours: DataFrame, how: str
) -> DataFrame:
    """Join each session to the hours it overlaps, adding `overlap_micros`.

    Both sides are binned into time slots, which turns the range join into an equi-join and
    reduces skew from busy grids. Sessions are only exploded over the range that has grid data.
    """
    start = col("stay_start")
    end = col("stay_end")
    hour_start = col("hour_start")
    hourly_df = materialize(
        generating_hours.select(
            col("respondent").alias("grid"),
            epoch_micros("period_utc").alias("hour_start"),
            INTENSITY_COLUMN,
        )
    )
    grid_bounds_df = hourly_df.groupBy(col("grid").alias("respondent")).agg(
        F.min(hour_start).alias("first_start"), F.max(hour_start).alias("last_start")
    )
    intervals_df = sessions.select(
        "session_id",
        "respondent",
        epoch_micros("plugged_at").alias("stay_start"),
        epoch_micros("unplugged_at").alias("stay_end"),
        col("energy_kwh").cast("double"),
        col("max_kw").cast("double"),
    ).distinct()

    lower_bound = greatest(start - MICROS_PER_HOUR, "first_start")
    upper_bound = least(end, "last_start")
    has_data = col("first_start").isNotNull() & (lower_bound <= upper_bound)
    slots = when(has_data, sequence(_time_slot(lower_bound), _time_slot(upper_bound)))
    with_bounds_df = join_lookup(intervals_df, grid_bounds_df, ["respondent"], how)
    exploded_df = with_bounds_df.withColumn("slot", explode_outer(slots))

    overlap = least(end, hour_start + MICROS_PER_HOUR) - greatest(start, hour_start)
    keys_match = (col("grid") == col("respondent")) & (
        col("slot") == _time_slot(hour_start)
    )
    joined_df = exploded_df.join(hourly_df, keys_match & (overlap > 0), how)
    return joined_df.withColumn("overlap_micros", when(hour_start.isNotNull(), overlap))


def _time_slot(micros: Column) -> Column:
    return call_function("div", micros, lit(_SLOT_MICROS))
