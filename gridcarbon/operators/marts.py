"""The published marts, and the hourly series that most reports are built on.

`emissions` always refers to the output of `with_emissions`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, hour, isnull, struct, when

from gridcarbon.functions.measures import (
    TOTAL_COLUMNS,
    safe_divide,
    totals_and_intensity,
)
from gridcarbon.functions.time import day_of
from gridcarbon.schemas import INTENSITY_COLUMN

_FUEL_HOUR_KEY = (
    "period_utc",
    "period_hour",
    "respondent",
    "respondent_name",
    "fuel_type",
    "fuel_type_name",
)


def hourly_intensity(
    emissions: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Compute totals and carbon intensity per hour, operator and spelling of the operator's name.

    Negative generation, such as charging storage, is included, and nothing is clamped.
    No shuffle is needed if the input is `partitioned_by` columns derived from hour and operator.
    """
    grouped = emissions.groupBy(
        "period_utc", "respondent", "respondent_name", *partitioned_by
    )
    totals = grouped.agg(
        hour("period_utc").alias("period_hour"), *totals_and_intensity()
    )
    return totals.drop(*partitioned_by)


def daily_intensity(hourly_totals: DataFrame) -> DataFrame:
    """Roll up hourly totals to intensity per operator and UTC day, including partial days.

    An hour may have several input rows, as in the hourly mart when a name has several spellings.
    """
    grouped = hourly_totals.groupBy(day_of("period_utc").alias("day"), "respondent")
    return grouped.agg(
        count_distinct("period_utc").alias("hours"),
        *totals_and_intensity(*TOTAL_COLUMNS),
    )


def aggregate_hourly_by_fuel(emissions: DataFrame) -> DataFrame:
    """Sum generation and CO2 per hour, operator and fuel, for input that may have duplicate keys."""
    return emissions.groupBy(*_FUEL_HOUR_KEY).agg(
        F.sum("generation_mw").alias("generation_mw"),
        F.sum("co2_grams").alias("co2_grams"),
    )


def fuel_mix(emissions: DataFrame, partitioned_by: Sequence[str] = ()) -> DataFrame:
    """Compute each fuel's share of its operator's hourly generation and emissions.

    The input must have one row per hour, operator and fuel, like the stored table; otherwise apply
    `aggregate_hourly_by_fuel` first. Each window partition then holds only the fuels of one grid in
    one hour, and the mart needs a single shuffle. Totals span all spellings of the operator's name.
    No shuffle is needed if the input is `partitioned_by` columns derived from hour and operator.
    """
    grid_hour_window = Window.partitionBy("period_utc", "respondent", *partitioned_by)
    with_totals = emissions.select(
        *_FUEL_HOUR_KEY,
        "generation_mw",
        "co2_grams",
        F.sum("generation_mw").over(grid_hour_window).alias("total_generation_mw"),
        F.sum("co2_grams").over(grid_hour_window).alias("total_co2_grams"),
    )
    return with_totals.withColumns(
        {
            "generation_share": safe_divide("generation_mw", "total_generation_mw"),
            "emissions_share": safe_divide("co2_grams", "total_co2_grams"),
        }
    )


def grid_hours(emissions: DataFrame) -> DataFrame:
    """Compute totals and intensity per operator and hour, ignoring `respondent_name`."""
    return emissions.groupBy("respondent", "period_utc").agg(*totals_and_intensity())


def generating_hours(emissions: DataFrame) -> DataFrame:
    """Return the `grid_hours` with positive generation, whose intensity is meaningful to consumers."""
    return grid_hours(emissions).filter(col("total_generation_mw") > 0)


def diff_hourly_mart(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows 'added', 'removed' or 'changed' between two snapshots of the hourly mart."""
    join_keys = ["period_utc", "respondent", "respondent_name"]
    measures = struct("total_generation_mw", "total_co2_grams", INTENSITY_COLUMN)
    old, new = col("old"), col("new")
    joined = before.select(*join_keys, measures.alias("old")).join(
        after.select(*join_keys, measures.alias("new")), join_keys, "full_outer"
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *join_keys,
        change_type.alias("change"),
        old["total_generation_mw"].alias("old_generation_mw"),
        new["total_generation_mw"].alias("new_generation_mw"),
        old[INTENSITY_COLUMN].alias("old_intensity"),
        new[INTENSITY_COLUMN].alias("new_intensity"),
    )


def diff_daily_mart(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each daily mart row in `after` as 'added', 'changed' or 'same' relative to `before`."""
    join_keys = ["day", "respondent"]
    measures = struct("hours", *TOTAL_COLUMNS)
    joined = after.join(
        before.select(*join_keys, measures.alias("old")), join_keys, "left"
    )
    change_type = when(isnull("old"), "added").when(col("old") == measures, "same")
    return joined.select(
        *after.columns, change_type.otherwise("changed").alias("change")
    )
