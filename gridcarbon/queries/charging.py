"""Queries for CO2 emissions from electric vehicle charging."""

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.analytics import charging
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.inputs import InputTables

_HOURS_OF_STAY_SQL = f"""{sql.HOURS_CTE},
    stay_hours AS (
        SELECT s.*, period, intensity,
               date_diff('microsecond', plugged_at, unplugged_at) / 3.6e9 AS stay,
               if(period IS NULL, NULL,
                  date_diff('microsecond', greatest(plugged_at, period),
                            least(unplugged_at, period + INTERVAL 1 HOUR)) / 3.6e9) AS overlap
        FROM (SELECT DISTINCT * FROM charge_sessions WHERE unplugged_at > plugged_at) s
            LEFT JOIN hours h ON h.respondent = s.respondent
                AND period < unplugged_at AND period + INTERVAL 1 HOUR > plugged_at)"""


def intensity_at_plug_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest grid carbon intensity available as of each session's plug-in time."""
    inputs = InputTables(spark, data_dir)
    return charging.intensity_at_plug_in(inputs.sessions(), inputs.generating_hours())


INTENSITY_AT_PLUG_IN_SQL = f"""
WITH {sql.HOURS_CTE}
SELECT session_id, period AS period_utc, intensity AS carbon_intensity_g_per_kwh,
       period < plugged_at - INTERVAL 24 HOUR AS is_stale
FROM (SELECT DISTINCT * FROM charge_sessions) s ASOF LEFT JOIN hours h
    ON s.respondent = h.respondent AND plugged_at >= period + INTERVAL 1 HOUR
"""


def charging_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each completed session's CO2 from the grid intensity while it was plugged in."""
    inputs = InputTables(spark, data_dir)
    return charging.compute_session_footprint(
        inputs.sessions(), inputs.generating_hours()
    )


CHARGING_FOOTPRINT_SQL = f"""
WITH {_HOURS_OF_STAY_SQL}
SELECT session_id, count(period) AS hours,
       ifnull(sum(energy_kwh * overlap / stay), 0) AS covered_kwh,
       sum(energy_kwh * overlap / stay * intensity) AS co2_grams
FROM stay_hours WHERE energy_kwh >= 0 GROUP BY 1
"""


def clean_charging_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's CO2 when charging immediately and in its lowest-intensity hours."""
    inputs = InputTables(spark, data_dir)
    return charging.clean_charging_savings(inputs.sessions(), inputs.generating_hours())


CLEAN_CHARGING_SAVINGS_SQL = f"""
WITH {_HOURS_OF_STAY_SQL},
    filled AS (
        SELECT session_id, intensity, energy_kwh::DOUBLE AS wanted, max_kw * overlap AS room,
               sum(max_kw * overlap) OVER (PARTITION BY session_id ORDER BY period) AS by_time,
               sum(max_kw * overlap) OVER (PARTITION BY session_id ORDER BY intensity, period)
                   AS by_co2
        FROM stay_hours WHERE energy_kwh > 0 AND max_kw > 0 AND overlap > 0)
SELECT session_id, least(max(wanted), sum(room)) AS planned_kwh,
       sum(intensity * (least(by_time, wanted) - least(by_time - room, wanted)))
           AS immediate_co2_grams,
       sum(intensity * (least(by_co2, wanted) - least(by_co2 - room, wanted))) AS cleanest_co2_grams
FROM filled GROUP BY 1
"""
