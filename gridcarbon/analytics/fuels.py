"""Fuel mix trends for each grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lag, lit, struct, when

from gridcarbon.functions.measures import round_for_comparison, intensity, safe_divide
from gridcarbon.functions.time import day_of
from gridcarbon.operators.runs import find_hourly_runs


def share_trend(emissions: DataFrame) -> DataFrame:
    """Compute each fuel's daily generation and CO2 shares and their change since its last report."""
    daily_df = _aggregate_daily_by_fuel(emissions)
    grid_day_window = Window.partitionBy("day", "respondent")
    share_cols = {
        f"{metric}_share": safe_divide(metric, F.sum(metric).over(grid_day_window))
        for metric in ("generation", "emissions")
    }
    # After aggregation each series has one row per day, so the date range bounds partition size.
    fuel_window = Window.partitionBy("respondent", "fuel_type").orderBy("day")
    change_cols = [
        round_for_comparison(col(share) - lag(share).over(fuel_window)).alias(
            f"{share}_change"
        )
        for share in share_cols
    ]
    previous_day = lag("day").over(fuel_window).alias("previous_day")
    return daily_df.withColumns(share_cols).select(
        "day", "respondent", "fuel_type", *share_cols, previous_day, *change_cols
    )


def intensity_change_by_fuel(emissions: DataFrame) -> DataFrame:
    """Decompose each operator's day-over-day intensity change into per-fuel contributions.

    A fuel raises the intensity when it gains share and is dirtier than the grid, or loses share
    and is cleaner. Each day's `contribution` values sum to the total change, including fuels that
    start or stop reporting. Both days must have positive generation.
    """
    grid_day_window = Window.partitionBy("day", "respondent")
    daily_df = _aggregate_daily_by_fuel(emissions).withColumn(
        "total", F.sum("generation").over(grid_day_window)
    )
    # Emit each row twice: as the current day (age 0) and as the next day's baseline (age 1).
    exploded_df = daily_df.filter(col("total") > 0).withColumn(
        "age", explode(lit([0, 1]))
    )
    sign = 1 - 2 * col("age")
    intensity_component = intensity("emissions", "total")
    changes_df = exploded_df.groupBy(
        date_add("day", "age").alias("day"), "respondent", "fuel_type"
    ).agg(
        F.sum(sign * safe_divide("generation", "total")).alias("share_change"),
        F.sum(sign * intensity_component).alias("part_change"),
        F.sum(intensity_component / 2).alias("mean_part"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
    )
    mean_intensity = F.sum("mean_part").over(grid_day_window)
    contributions_df = changes_df.withColumns(
        {
            "contribution": col("part_change") - mean_intensity * col("share_change"),
            "intensity_change": F.sum("part_change").over(grid_day_window),
            "has_both_days": F.min("youngest").over(grid_day_window)
            < F.max("oldest").over(grid_day_window),
        }
    )
    return contributions_df.filter("has_both_days").select(
        "day",
        "respondent",
        "fuel_type",
        "share_change",
        "contribution",
        "intensity_change",
    )


def leading_fuel_spells(readings: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive hours in which a grid has the same top generating fuel.

    A run ends at a missing hour or an hour in which no fuel has positive generation.
    """
    hourly_df = readings.groupBy("respondent", "period").agg(
        F.min(struct(-col("value"), "fueltype", "value")).alias("top")
    )
    top_fuel = when(col("top.value") > 0, col("top.fueltype"))
    return find_hourly_runs(
        hourly_df, ["respondent"], "period", top_fuel, "top.value"
    ).select(
        "respondent",
        col("run_start").alias("spell_start"),
        col("run_end").alias("spell_end"),
        col("label").alias("fuel_type"),
        "hours",
        col("amount").alias("generation_mw"),
    )


def _aggregate_daily_by_fuel(emissions: DataFrame) -> DataFrame:
    return emissions.groupBy(
        day_of("period_utc").alias("day"), "respondent", "fuel_type"
    ).agg(
        F.sum("generation_mw").alias("generation"),
        F.sum("co2_grams").alias("emissions"),
    )
