"""Queries for the staging, intermediate and mart models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.operators import marts
from gridcarbon.operators.emissions import with_emissions
from gridcarbon.operators.staging import stage
from gridcarbon.plans.build import build_models
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.inputs import InputTables
from gridcarbon.sources.factors import read_factor_csv, write_factor_csv


def hourly_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carbon intensity by operator and hour, and register the `hourly_intensity` view."""
    return _label_mart(
        "hourly_intensity",
        marts.hourly_intensity(InputTables(spark, data_dir).emissions()),
    )


HOURLY_INTENSITY_SQL = f"WITH {sql.rated()} {sql.build_hourly_mart_sql()}"


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mart and register it as the `daily_rollup` view.

    The rows stay at hourly grain; dashboards aggregate them by day.
    """
    return _label_mart(
        "daily_rollup", marts.hourly_intensity(InputTables(spark, data_dir).emissions())
    )


DAILY_ROLLUP_SQL = HOURLY_INTENSITY_SQL


def fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's hourly share of generation and CO2, and register the `fuel_mix` view."""
    return _label_mart(
        "fuel_mix", marts.fuel_mix(InputTables(spark, data_dir).emissions())
    )


FUEL_MIX_SQL = f"""
WITH {sql.rated()},
    totals AS (SELECT period, respondent, {sql.TOTALS_EXPRS} FROM rated GROUP BY ALL)
SELECT period AS period_utc, hour(period)::INTEGER AS period_hour, respondent, respondent_name,
       fueltype AS fuel_type, type_name AS fuel_type_name,
       value::DOUBLE AS generation_mw, co2::DOUBLE AS co2_grams,
       total_generation_mw, total_co2_grams,
       value::DOUBLE / nullif(total_generation_mw, 0) AS generation_share,
       co2::DOUBLE / nullif(total_co2_grams, 0) AS emissions_share
FROM rated JOIN totals USING (period, respondent)
"""


def staged_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the export's columns to the staging schema and drop rows with a null key or value."""
    return cast_decimals_to_double(stage(InputTables(spark, data_dir).export()))


STAGED_GENERATION_SQL = f"""
WITH {sql.STAGED_EXPORT_CTE}
SELECT * FROM (SELECT id, {sql.OUTPUT_FIELDS}, created_at, hour(period)::INTEGER FROM staged)
    AS renamed(energy_data_id, period_utc, respondent, respondent_name, fuel_type, fuel_type_name,
               generation_mw, generation_units, loaded_at, period_hour)
"""


def generation_with_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its emission factor and CO2, flagging use of the fallback factor."""
    return cast_decimals_to_double(InputTables(spark, data_dir).emissions())


GENERATION_WITH_EMISSIONS_SQL = f"""
WITH {sql.rated()}
SELECT id AS energy_data_id, period AS period_utc, hour(period)::INTEGER AS period_hour,
       respondent, respondent_name, fueltype AS fuel_type, type_name AS fuel_type_name,
       value::DOUBLE AS generation_mw, value_units AS generation_units, created_at AS loaded_at,
       factor::DOUBLE AS emissions_factor_gco2_per_kwh, imputed AS is_emissions_factor_imputed,
       co2::DOUBLE AS co2_grams
FROM rated
"""


def hourly_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum generation and CO2 by hour, operator and fuel. The export may contain duplicate keys."""
    inputs = InputTables(spark, data_dir)
    emissions = with_emissions(stage(inputs.export()), inputs.factors())
    return cast_decimals_to_double(marts.aggregate_hourly_by_fuel(emissions))


HOURLY_BY_FUEL_SQL = f"""
WITH {sql.STAGED_EXPORT_CTE}, {sql.rated("staged")}
SELECT period AS period_utc, hour(period)::INTEGER AS period_hour, respondent, respondent_name,
       fueltype AS fuel_type, type_name AS fuel_type_name,
       sum(value)::DOUBLE AS generation_mw, sum(co2)::DOUBLE AS co2_grams
FROM rated GROUP BY ALL
"""


def transform_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the readings table, then the export, and report each hourly model's status.

    Both builds share a warehouse, so models skipped by the second keep the first build's output.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    factor_csv_uri = (warehouse.folder / "factor_csv").uri
    write_factor_csv(inputs.factors(), factor_csv_uri)

    def build_from(table_name: str) -> DataFrame:
        factors = read_factor_csv(spark, factor_csv_uri)
        report = build_models(
            warehouse, inputs.table(table_name), factors, require_fallback=False
        )
        hourly_models = report.summary(spark).filter("relation != 'daily_intensity'")
        return hourly_models.select(lit(table_name).alias("input_table"), "*")

    return build_from("generation_raw").union(build_from("generation_export"))


TRANSFORM_BUILD_SQL = f"""
WITH sources AS (
        SELECT 'generation_raw' AS input_table, * FROM generation_raw
        UNION ALL SELECT 'generation_export', * FROM generation_export),
    staged AS (
        SELECT * FROM sources
        WHERE COLUMNS(['period', 'respondent', 'fueltype', 'value']) IS NOT NULL),
    {sql.rated("staged")},
    measured(input_table, relation, row_count, failed_checks) AS (
        SELECT input_table, 'source', count(*),
               bool_or(period IS NULL)::INTEGER + bool_or(respondent IS NULL)::INTEGER
        FROM sources GROUP BY 1
        UNION ALL
        SELECT input_table, 'staged', count(*),
               bool_or(id IS NULL)::INTEGER + (count(id) > count(DISTINCT id))::INTEGER
               + (count(*) > count(DISTINCT ({sql.KEY})))::INTEGER
        FROM staged GROUP BY 1
        UNION ALL
        SELECT input_table, 'with_emissions', count(*), bool_or(type_name IS NULL)::INTEGER
        FROM rated GROUP BY 1
        UNION ALL
        SELECT input_table, unnest(['hourly_intensity', 'daily_rollup']),
               count(DISTINCT (period, respondent, respondent_name)), 0
        FROM rated GROUP BY 1
        UNION ALL
        SELECT input_table, 'fuel_mix', count(*), 0 FROM rated GROUP BY 1
        UNION ALL
        SELECT unnest(['generation_raw', 'generation_export']), 'factors', count(*), 0
        FROM emission_factors),
    relations AS (
        SELECT unnest(['generation_raw', 'generation_export']) AS input_table, *
        FROM (VALUES ('source', 0), ('factors', 0), ('staged', 1), ('with_emissions', 2),
                     ('hourly_intensity', 3), ('daily_rollup', 3), ('fuel_mix', 3))
            AS layers(relation, depth)),
    gated AS (
        SELECT *, ifnull(sum(failed_checks) OVER (PARTITION BY input_table ORDER BY depth
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS is_built
        FROM relations LEFT JOIN measured USING (input_table, relation))
SELECT input_table, relation,
       CASE WHEN NOT is_built THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'ok' END
           AS status,
       CASE WHEN is_built THEN ifnull(row_count, 0) END AS row_count,
       CASE WHEN is_built THEN ifnull(failed_checks, 0) END AS failed_checks
FROM gated
"""


def _label_mart(view_name: str, mart: DataFrame) -> DataFrame:
    result = cast_decimals_to_double(mart)
    result.createOrReplaceTempView(view_name)
    return result
