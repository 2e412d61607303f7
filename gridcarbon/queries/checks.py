"""Data quality checks. Each returns the failing rows or a report instead of raising."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.monitoring import completeness, plausibility
from gridcarbon.operators import checks
from gridcarbon.operators.emissions import with_emissions
from gridcarbon.operators.marts import hourly_intensity
from gridcarbon.operators.records import find_violations
from gridcarbon.operators.staging import stage
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.inputs import InputTables
from gridcarbon.schemas import KEY_COLUMNS


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all twenty declared checks across the layers built from the export."""
    inputs = InputTables(spark, data_dir)
    source = inputs.export()
    factors = inputs.factors()
    staged = stage(source)
    relations = {
        "source": source,
        "factors": factors,
        "staged": staged,
        "with_emissions": with_emissions(staged, factors),
    }
    return checks.run_checks(relations).drop("row_count")


QUALITY_REPORT_SQL = f"""
WITH {sql.STAGED_EXPORT_CTE}, {sql.rated("staged")},
    nulls(model, column_name, failures) AS (
        SELECT 'source', unnest(['period', 'respondent']),
               count(*) - unnest([count(period), count(respondent)])
        FROM generation_export
        UNION ALL
        SELECT 'factors', unnest(['fuel_type_name', 'emissions_factor_gco2_per_kwh']),
               count(*) - unnest([count(fuel_type_name), count(emissions_factor_gco2_per_kwh)])
        FROM emission_factors
        UNION ALL
        SELECT 'staged',
               unnest(['energy_data_id', 'period_utc', 'respondent', 'fuel_type', 'generation_mw']),
               count(*) - unnest([count(id), count(period), count(respondent), count(fueltype),
                                  count(value)])
        FROM staged
        UNION ALL
        SELECT 'with_emissions',
               unnest(['energy_data_id', 'period_utc', 'respondent', 'fuel_type', 'fuel_type_name',
                       'emissions_factor_gco2_per_kwh', 'co2_grams']),
               count(*) - unnest([count(id), count(period), count(respondent), count(fueltype),
                                  count(type_name), count(factor), count(co2)])
        FROM rated),
    results AS (
        SELECT model, 'not_null' AS check_name, column_name, failures FROM nulls
        UNION ALL SELECT 'factors', 'unique', 'fuel_type_name', count(*)
        FROM (SELECT 1 FROM emission_factors GROUP BY fuel_type_name HAVING count(*) > 1)
        UNION ALL SELECT 'staged', 'unique', 'energy_data_id', count(*)
        FROM (SELECT 1 FROM staged GROUP BY id HAVING count(id) > 1)
        UNION ALL SELECT 'with_emissions', 'unique', 'energy_data_id', count(*)
        FROM (SELECT 1 FROM rated GROUP BY id HAVING count(id) > 1)
        UNION ALL SELECT 'staged', 'unique_combination', 'period_utc,respondent,fuel_type', count(*)
        FROM (SELECT 1 FROM staged GROUP BY {sql.KEY} HAVING count(*) > 1))
SELECT model, check_name, column_name,
       if(model = 'with_emissions' AND column_name LIKE 'emissions%', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM results
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the export."""
    return checks.count_nulls(InputTables(spark, data_dir).export())


CHECK_NOT_NULL_SQL = """
SELECT column_name, row_count, row_count - present AS failures, row_count = present AS passed
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM generation_export)
      ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE present)
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the export."""
    return checks.find_duplicate_values(InputTables(spark, data_dir).export(), "id")


CHECK_UNIQUE_SQL = """
SELECT id, count(*) AS occurrences, count(DISTINCT e) AS distinct_rows
FROM generation_export e GROUP BY id HAVING count(id) > 1
"""


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (hour, operator, fuel) keys in the export."""
    return checks.find_duplicate_keys(
        InputTables(spark, data_dir).export(), KEY_COLUMNS, "value"
    )


CHECK_UNIQUE_COMBINATION_SQL = f"""
SELECT {sql.KEY}, count(*) AS occurrences, count(DISTINCT value) AS distinct_values
FROM generation_export GROUP BY ALL HAVING count(*) > 1
"""


def check_load_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed field that violates a readings table constraint, with the reason."""
    return find_violations(InputTables(spark, data_dir).feed())


CHECK_LOAD_CONSTRAINTS_SQL = f"""
WITH {sql.judged()},
    fields AS (
        SELECT *, unnest(string_split('{sql.FIELDS}', ', ')) AS column_name,
               unnest([{sql.FIELDS}]) AS received,
               unnest([NULL, 50, 255, 10, 255, NULL, 50]) AS longest
        FROM judged WHERE NOT is_valid)
SELECT DISTINCT record_id, column_name, pulled_at,
       CASE WHEN received IS NULL THEN 'missing'
            WHEN length(received) > longest THEN 'too_long'
            WHEN column_name = 'period' AND typed_period IS NULL THEN 'bad_period'
            WHEN column_name != 'value' OR abs(typed_value) < 10000000000000 THEN NULL
            WHEN regexp_full_match(value, {sql.NUMBER_PATTERN}) THEN 'out_of_range'
            ELSE 'bad_number' END AS reason,
       received
FROM fields WHERE reason IS NOT NULL
"""


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 3, 15, 12, 30),
    max_age_hours: float = 24,
) -> DataFrame:
    """Return the age of the latest insert as of `now`, per operator and for the whole table."""
    return completeness.measure_freshness(
        InputTables(spark, data_dir).readings(), now, max_age_hours
    )


CHECK_FRESHNESS_SQL = """
SELECT respondent, max(period) AS newest_period, max(created_at) AS newest_loaded_at,
       date_diff('microsecond', max(created_at), TIMESTAMP '2024-03-15 12:30') / 3.6e9 AS age_hours,
       ifnull(age_hours > 24, true) AS is_stale
FROM generation_raw GROUP BY ROLLUP (respondent)
"""


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly intensities that are negative or exceed the highest emission factor."""
    inputs = InputTables(spark, data_dir)
    mart = hourly_intensity(inputs.emissions())
    return cast_decimals_to_double(
        plausibility.find_out_of_range_intensities(mart, inputs.factors())
    )


CHECK_BOUNDS_SQL = f"""
WITH {sql.rated()}
SELECT period_utc, respondent, respondent_name, total_generation_mw, carbon_intensity_g_per_kwh,
       if(carbon_intensity_g_per_kwh < 0, 'low', 'high') AS side
FROM ({sql.build_hourly_mart_sql()})
WHERE round(carbon_intensity_g_per_kwh, 9)
    NOT BETWEEN 0 AND (SELECT max(emissions_factor_gco2_per_kwh)::DOUBLE FROM emission_factors)
"""


def check_imputed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize generation and CO2 for each fuel name that uses the fallback emission factor."""
    return cast_decimals_to_double(
        plausibility.summarize_imputed_fuels(InputTables(spark, data_dir).emissions())
    )


CHECK_IMPUTED_FACTORS_SQL = f"""
WITH {sql.rated()}
SELECT type_name AS fuel_type_name, count(*) AS row_count,
       count(DISTINCT respondent) AS respondents, sum(value)::DOUBLE AS generation_mw,
       sum(co2)::DOUBLE AS co2_grams,
       sum(value)::DOUBLE / (SELECT nullif(sum(value), 0)::DOUBLE FROM rated) AS generation_share
FROM rated WHERE imputed GROUP BY 1
"""


def check_accepted_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged export rows whose fuel name has no emission factor."""
    inputs = InputTables(spark, data_dir)
    unmapped = plausibility.find_unmapped_fuel_readings(
        stage(inputs.export()), inputs.factors()
    )
    return cast_decimals_to_double(unmapped)


CHECK_ACCEPTED_FUELS_SQL = f"""
WITH {sql.STAGED_EXPORT_CTE}
SELECT id AS energy_data_id, period AS period_utc, respondent, fueltype AS fuel_type,
       type_name AS fuel_type_name, value::DOUBLE AS generation_mw
FROM staged ANTI JOIN emission_factors f ON f.fuel_type_name = type_name
"""


def check_marts_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose totals differ between the hourly mart and the fuel-mix mart."""
    mart = hourly_intensity(InputTables(spark, data_dir).emissions())
    return cast_decimals_to_double(plausibility.find_mart_mismatches(mart))


CHECK_MARTS_AGREE_SQL = f"""
WITH {sql.rated()},
    mix AS (
        SELECT period AS period_utc, respondent, count(DISTINCT respondent_name) AS spellings,
               {sql.TOTALS_EXPRS}
        FROM rated GROUP BY ALL)
SELECT period_utc, respondent, respondent_name, spellings,
       h.total_generation_mw AS hourly_generation_mw, mix.total_generation_mw AS mix_generation_mw,
       h.total_co2_grams AS hourly_co2_grams, mix.total_co2_grams AS mix_co2_grams
FROM ({sql.build_hourly_mart_sql()}) h JOIN mix USING (period_utc, respondent)
WHERE hourly_generation_mw != mix_generation_mw OR hourly_co2_grams != mix_co2_grams
"""
