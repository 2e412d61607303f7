"""Intensity rollups across time and operators: always a ratio of totals, never a mean of ratios.

`emissions` is the output of `with_emissions`, and `hourly_totals` is the output of `grid_hours`.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_distinct,
    create_map,
    grouping_id,
    hour,
    lit,
    weekday,
)

from gridcarbon.functions.measures import TOTAL_COLUMNS, intensity, totals_and_intensity
from gridcarbon.functions.time import day_of, epoch_micros, month_of
from gridcarbon.operators.timeline import IS_HOME, along, in_blocks, trailing_sum

ROLLING_WINDOW_HOURS = {"24h": 24, "7d": 168}
SUBTOTAL_LEVELS = {
    "month_respondent_fuel": ("month", "respondent", "fuel_type"),
    "month_respondent": ("month", "respondent"),
    "month_fuel": ("month", "fuel_type"),
    "month": ("month",),
    "all": (),
}


def hour_of_day_profile(hourly_totals: DataFrame) -> DataFrame:
    """Aggregate each operator's intensity by UTC hour of day, across all dates."""
    grouped_by_hour = hourly_totals.groupBy(
        "respondent", hour("period_utc").alias("period_hour")
    )
    return grouped_by_hour.agg(
        count_distinct(day_of("period_utc")).alias("days"), *_rollup_aggregates()
    )


def local_time_profile(hourly_totals: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate each operator's intensity by local hour, separately for weekdays and weekends."""
    local_time = convert_timezone(lit("UTC"), lit(time_zone), "period_utc")
    grouped_by_hour = hourly_totals.groupBy(
        "respondent",
        (weekday(local_time) >= 5).alias("is_weekend"),
        hour(local_time).alias("local_hour"),
    )
    return grouped_by_hour.agg(count("*").alias("hours"), *_rollup_aggregates())


def market_intensity(
    hourly_totals: DataFrame, respondents: Collection[str]
) -> DataFrame:
    """Compute the operators' combined hourly intensity. The filter is pushed down to the scan."""
    market_df = hourly_totals.filter(col("respondent").isin(list(respondents)))
    return market_df.groupBy("period_utc").agg(
        count("*").alias("respondents"), *_rollup_aggregates()
    )


def rolling_intensity(
    hourly_totals: DataFrame, window_sizes: Mapping[str, int] = ROLLING_WINDOW_HOURS
) -> DataFrame:
    """Compute the intensity and number of observed hours over each named trailing window."""
    max_window_hours = max(window_sizes.values())
    with_epoch_df = hourly_totals.withColumn("at", epoch_micros("period_utc"))
    blocks_df = in_blocks(
        with_epoch_df,
        "period_utc",
        back=max_window_hours,
        block_hours=4 * max_window_hours,
    )
    series_window = along(["respondent"], "at")

    metric_cols = []
    for name, window_hours in window_sizes.items():
        totals = (
            trailing_sum(total_col, series_window, window_hours)
            for total_col in TOTAL_COLUMNS
        )
        metric_cols.append(
            trailing_sum(lit(1), series_window, window_hours).alias(f"hours_{name}")
        )
        metric_cols.append(intensity(*totals).alias(f"intensity_{name}"))
    return (
        blocks_df.select("respondent", "period_utc", *metric_cols, IS_HOME)
        .filter(IS_HOME)
        .drop(IS_HOME)
    )


def compute_subtotals(emissions: DataFrame) -> DataFrame:
    """Aggregate generation, CO2 and intensity for each grouping set in `SUBTOTAL_LEVELS`."""
    grouped = emissions.groupBy(
        month_of("period_utc").alias("month"), "respondent", "fuel_type"
    )
    # Grouping sets copy each input row once per level, so pre-aggregate to the finest grain first.
    preaggregated_df = grouped.agg(
        count("*").alias("readings"), *totals_and_intensity()
    )
    dimensions = ("month", "respondent", "fuel_type")
    level_name_by_id = create_map(
        *(
            lit(key_or_value)
            for level_name, grouping_set in SUBTOTAL_LEVELS.items()
            for key_or_value in (_grouping_id(dimensions, grouping_set), level_name)
        )
    )
    subtotals_df = preaggregated_df.groupingSets(
        list(SUBTOTAL_LEVELS.values()), *dimensions
    ).agg(
        level_name_by_id[grouping_id().cast("int")].alias("level"),
        F.sum("readings").alias("readings"),
        *_rollup_aggregates(),
    )
    return subtotals_df.select("level", *subtotals_df.drop("level").columns)


def _rollup_aggregates() -> list[Column]:
    return totals_and_intensity(*TOTAL_COLUMNS)


def _grouping_id(dimensions: Collection[str], grouping_set: Collection[str]) -> int:
    return int("".join("0" if name in grouping_set else "1" for name in dimensions), 2)
