"""Emission factor analysis: strict (no-fallback) totals, restatements and edition comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lead,
    lit,
    max_by,
    posexplode,
    raise_error,
    when,
)

from gridcarbon.functions.measures import co2_grams, intensity
from gridcarbon.functions.time import day_of
from gridcarbon.operators.emissions import FALLBACK_FUEL, lookup_factors, with_emissions
from gridcarbon.operators.joins import prepare_lookup, broadcast_if_small
from gridcarbon.schemas import FACTOR_COLUMN, INTENSITY_COLUMN


def strict_emissions(
    readings: DataFrame, factors: DataFrame, fail: bool = False
) -> DataFrame:
    """Add `emissions` as value * factor, with no fallback factor and no MWh-to-kWh conversion.

    Factors in kilograms per kWh give a result in tonnes. If a fuel has no factor, the result is
    null or, when `fail` is set, the job fails with an error that names the fuel.
    """
    joined_df = lookup_factors(
        readings.withColumn("fuel_type_name", col("type_name")), factors
    )
    factor = coalesce(
        "own_factor", _raise_missing_factor(col("type_name")) if fail else lit(None)
    )
    return joined_df.select(
        *readings.columns, (col("value") * factor).alias("emissions")
    )


def strict_totals(
    readings: DataFrame, factors: DataFrame, *by: Column | str, fail: bool = False
) -> DataFrame:
    """Sum `strict_emissions` per group, or overall, without ever returning a partial total.

    If any fuel has no factor, the total is null or, when `fail` is set, the job fails.
    """
    group_keys = readings.select(*by).columns
    fuel_totals_df = readings.groupBy(
        *by, col("type_name").alias("fuel_type_name")
    ).agg(count("*").alias("readings"), F.sum("value").alias("generation"))
    is_unmapped = col("own_factor").isNull()
    unmapped_count = coalesce(F.sum(when(is_unmapped, col("readings"))), lit(0))
    first_unmapped = F.min(when(is_unmapped, col("fuel_type_name")))
    total = coalesce(F.sum(col("generation") * col("own_factor")), lit(0))
    error_or_null = _raise_missing_factor(first_unmapped) if fail else lit(None)
    return (
        lookup_factors(fuel_totals_df, factors)
        .groupBy(*group_keys)
        .agg(
            coalesce(F.sum("readings"), lit(0)).alias("row_count"),
            unmapped_count.alias("unmapped_rows"),
            first_unmapped.alias("first_unmapped_fuel"),
            when(unmapped_count == 0, total)
            .otherwise(error_or_null)
            .alias("emissions_total"),
        )
    )


def restate_emissions(
    staged_readings: DataFrame, factors: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute each operator's daily CO2 using both static and point-in-time factors.

    For each hour, the order of precedence is the fuel's latest effective-dated update, its static
    factor, then the fallback fuel's factor for that hour.
    """
    intervals_df = prepare_lookup(_factor_validity_intervals(factors, updates))
    period = col("period_utc")

    def build_join_condition(alias: str, fuel_name: Column) -> Column:
        return (
            (col(f"{alias}.name") == fuel_name)
            & coalesce(col(f"{alias}.valid_from") <= period, lit(True))
            & coalesce(period < col(f"{alias}.valid_to"), lit(True))
        )

    fallback_key = when(col("own.factor").isNull(), FALLBACK_FUEL)
    joined_df = (
        with_emissions(staged_readings, factors)
        .join(
            intervals_df.alias("own"),
            build_join_condition("own", col("fuel_type_name")),
            "left",
        )
        .join(
            intervals_df.alias("fallback"),
            build_join_condition("fallback", fallback_key),
            "left",
        )
    )
    factor = coalesce("own.factor", "fallback.factor")
    restated_co2 = F.sum(co2_grams("generation_mw", factor))
    return joined_df.groupBy(day_of(period).alias("day"), "respondent").agg(
        F.sum("co2_grams").alias("original_co2_grams"),
        restated_co2.alias("restated_co2_grams"),
        intensity(restated_co2, F.sum("generation_mw")).alias("restated_intensity"),
        count_if(factor != col(FACTOR_COLUMN)).alias("changed_readings"),
    )


def compare_factor_editions(
    readings: DataFrame, validated_files: DataFrame
) -> DataFrame:
    """Compute each operator's total CO2 and intensity under each usable factor edition.

    Readings are aggregated once, regardless of the number of editions. Each edition's fallback
    factor is applied to all of an operator's generation as a baseline, and a correction is then
    added for every fuel that the edition lists.
    """
    is_fallback = col("fuel_type_name") == FALLBACK_FUEL
    fallback_factor = F.max(when(is_fallback, col("factor"))).over(
        Window.partitionBy("file_name")
    )
    editions_df = validated_files.filter("file_usable").withColumn(
        "fallback", fallback_factor
    )

    fuel_totals_df = readings.groupBy("respondent", "type_name").agg(
        count("*").alias("readings"), F.sum("value").alias("generation")
    )
    lookup_keys = posexplode(array(lit(FALLBACK_FUEL), "type_name")).alias(
        "role", "fuel_type_name"
    )
    joined_df = fuel_totals_df.select("*", lookup_keys).join(
        broadcast_if_small(editions_df), "fuel_type_name"
    )

    is_baseline = col("role") == 0
    baseline_co2 = co2_grams("generation", "fallback")
    correction = co2_grams("generation", "factor") - baseline_co2
    total_co2 = F.sum(when(is_baseline, baseline_co2).otherwise(correction))
    return joined_df.groupBy("file_name", "respondent").agg(
        F.sum(when(is_baseline, 1).otherwise(-1) * col("readings")).alias(
            "imputed_rows"
        ),
        total_co2.alias("total_co2_grams"),
        intensity(total_co2, F.sum(when(is_baseline, col("generation")))).alias(
            INTENSITY_COLUMN
        ),
    )


def _factor_validity_intervals(factors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each fuel's factors with their validity intervals. A null bound is open-ended."""
    latest_revisions_df = updates.groupBy("fuel_type_name", "valid_from").agg(
        max_by(FACTOR_COLUMN, "revision_id").alias(FACTOR_COLUMN)
    )
    fuel_window = Window.partitionBy("fuel_type_name").orderBy(
        asc_nulls_first("valid_from")
    )
    return latest_revisions_df.unionByName(factors, allowMissingColumns=True).select(
        col("fuel_type_name").alias("name"),
        col(FACTOR_COLUMN).alias("factor"),
        "valid_from",
        lead("valid_from").over(fuel_window).alias("valid_to"),
    )


def _raise_missing_factor(fuel_name: Column) -> Column:
    return raise_error(format_string("No emission factor for the fuel '%s'", fuel_name))
