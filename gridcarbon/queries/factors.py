"""Emissions queries using strict factor lookups, effective-dated factors or other editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.analytics.factors import (
    compare_factor_editions,
    restate_emissions,
    strict_emissions,
    strict_totals,
)
from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.operators.browse import filter_by_region_and_hour
from gridcarbon.operators.staging import stage
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.connectors import REVIEWED_FACTOR_FILES_SQL
from gridcarbon.queries.inputs import InputTables
from gridcarbon.sources.factors import validate_factor_files

_STRICT_TOTALS_SQL = """
       count(*) AS row_count, count(*) - count(fuel_type_name) AS unmapped_rows,
       if(unmapped_rows = 0,
          ifnull(sum(value::DECIMAL(19, 2) * emissions_factor_gco2_per_kwh), 0), NULL)::DOUBLE
           AS emissions_total
FROM generation_raw LEFT JOIN emission_factors ON fuel_type_name = type_name"""


def row_emissions_unscaled(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute value * factor per reading. Unmapped fuels yield null, or an error if `strict`."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        strict_emissions(inputs.readings(), inputs.factors(), fail=strict)
    )


ROW_EMISSIONS_UNSCALED_SQL = f"""
SELECT id, {sql.OUTPUT_FIELDS}, created_at,
       (r.value::DECIMAL(19, 2) * emissions_factor_gco2_per_kwh)::DOUBLE AS emissions
FROM generation_raw r LEFT JOIN emission_factors ON fuel_type_name = type_name
"""


def region_hour_emissions_total(
    spark: SparkSession,
    data_dir: str,
    name: str = "New England",
    hour: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Sum value * factor for one region and UTC hour of day, across all dates.

    If a fuel has no factor, the total is null. With `strict`, the job fails and names the fuel.
    """
    inputs = InputTables(spark, data_dir)
    readings = filter_by_region_and_hour(inputs.readings(), name, hour)
    total = strict_totals(readings, inputs.factors(), fail=strict)
    return cast_decimals_to_double(total.drop("first_unmapped_fuel"))


REGION_HOUR_EMISSIONS_TOTAL_SQL = f"""
SELECT {_STRICT_TOTALS_SQL} WHERE hour(period) = 2 AND respondent_name = 'New England'
"""


def strict_emissions_by_region_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum value * factor by region and hour of day. A total is null if any fuel is unmapped."""
    inputs = InputTables(spark, data_dir)
    group_cols = ("respondent_name", F.hour("period").alias("period_hour"))
    return cast_decimals_to_double(
        strict_totals(inputs.readings(), inputs.factors(), *group_cols)
    )


STRICT_EMISSIONS_BY_REGION_HOUR_SQL = f"""
SELECT respondent_name, period_hour, row_count, unmapped_rows, first_unmapped_fuel, emissions_total
FROM (SELECT respondent_name, hour(period)::INTEGER AS period_hour,
             min(type_name) FILTER (fuel_type_name IS NULL) AS first_unmapped_fuel,
             {_STRICT_TOTALS_SQL}
      GROUP BY 1, 2)
"""


def factor_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each operator's daily CO2 using the emission factors in effect at each hour."""
    inputs = InputTables(spark, data_dir)
    restated = restate_emissions(
        stage(inputs.readings()), inputs.factors(), inputs.read("factor_history")
    )
    return cast_decimals_to_double(restated)


FACTOR_RESTATEMENT_SQL = f"""
WITH {sql.rated()},
    updates AS (
        SELECT fuel_type_name AS name, valid_from,
               arg_max(emissions_factor_gco2_per_kwh, revision_id) AS dated
        FROM factor_history GROUP BY ALL),
    restated AS (
        SELECT r.*, coalesce(own.dated, if(imputed, other.dated, NULL), factor) AS new_factor,
               value::DECIMAL(19, 2) * 1000 * new_factor AS new_co2
        FROM rated r
            ASOF LEFT JOIN updates own ON own.name = type_name AND period >= own.valid_from
            ASOF LEFT JOIN (FROM updates WHERE name = 'Other') other ON period >= other.valid_from)
SELECT period::DATE AS day, respondent, sum(co2)::DOUBLE AS original_co2_grams,
       sum(new_co2)::DOUBLE AS restated_co2_grams,
       restated_co2_grams / nullif(1000 * sum(value), 0)::DOUBLE AS restated_intensity,
       count(*) FILTER (new_factor != factor) AS changed_readings
FROM restated GROUP BY 1, 2
"""


def factor_edition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's CO2 and intensity under each valid edition of the factor CSV."""
    inputs = InputTables(spark, data_dir)
    editions = validate_factor_files(inputs.read("factor_files"))
    return cast_decimals_to_double(compare_factor_editions(inputs.readings(), editions))


FACTOR_EDITION_COMPARISON_SQL = f"""
WITH {REVIEWED_FACTOR_FILES_SQL},
    editions AS (SELECT * FROM reviewed WHERE file_usable),
    copies AS (
        SELECT *, unnest((SELECT list(DISTINCT file_name) FROM editions)) AS file_name
        FROM generation_raw),
    rated AS (
        SELECT r.*, own.factor IS NULL AS imputed,
               value::DECIMAL(19, 2) * 1000 * ifnull(own.factor, other.factor) AS co2
        FROM copies r
            JOIN editions other ON other.file_name = r.file_name AND other.fuel_type_name = 'Other'
            LEFT JOIN editions own
                ON own.file_name = r.file_name AND own.fuel_type_name = type_name)
SELECT file_name, respondent, count(*) FILTER (imputed) AS imputed_rows,
       sum(co2)::DOUBLE AS total_co2_grams, {sql.INTENSITY_EXPR} AS carbon_intensity_g_per_kwh
FROM rated GROUP BY ALL
"""
