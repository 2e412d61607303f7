"""Queries that fit statistical and machine learning models to the readings."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.learning.clean_hours import predict_clean_hours
from gridcarbon.learning.clusters import cluster_fuel_mixes
from gridcarbon.learning.forecast import forecast_day_ahead
from gridcarbon.learning.imputation import impute_missing_readings
from gridcarbon.learning.marginal import fit_marginal_intensity
from gridcarbon.learning.unusual_hours import score_hourly_anomalies
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.inputs import InputTables


def marginal_intensity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's marginal CO2 per kWh by linear regression, with its R-squared."""
    return fit_marginal_intensity(InputTables(spark, data_dir).emissions())


MARGINAL_INTENSITY_FIT_SQL = f"""
WITH {sql.rated()},
    totals AS (
        SELECT respondent, period, 1000 * sum(value) AS kwh, sum(co2) AS co2,
               list_sort(list(fueltype)) AS fuels
        FROM rated GROUP BY ALL),
    changes AS (
        SELECT respondent, b.kwh - a.kwh AS x, b.co2 - a.co2 AS y
        FROM totals a JOIN totals b USING (respondent, fuels)
        WHERE b.period = a.period + INTERVAL 1 HOUR)
SELECT respondent, count(*) AS steps,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS marginal_intensity,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
FROM changes GROUP BY 1 HAVING count(*) >= 24
"""


def intensity_forecast_day_ahead(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 3, 11),
    forecast_from: datetime = datetime(2024, 3, 12),
) -> DataFrame:
    """Return day-ahead hourly intensity forecasts with actuals and the previous day's values."""
    hours = InputTables(spark, data_dir).generating_hours()
    return forecast_day_ahead(hours, train_before, forecast_from).filter(
        "actual IS NOT NULL"
    )


def clean_hour_classifier(
    spark: SparkSession, data_dir: str, predict_from: date = date(2024, 3, 12)
) -> DataFrame:
    """Return each hour's predicted probability of being in its day's six cleanest, and its label."""
    return predict_clean_hours(
        InputTables(spark, data_dir).generating_hours(), predict_from
    )


def fuel_mix_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 6
) -> DataFrame:
    """Assign each operator's daily fuel mix to a cluster."""
    return cluster_fuel_mixes(InputTables(spark, data_dir).readings(), num_clusters)


def missing_generation_estimates(
    spark: SparkSession, data_dir: str, hold_out_every: int = 20
) -> DataFrame:
    """Impute generation for missing hours in short gaps and for readings held out for evaluation."""
    is_held_out = col("id") % hold_out_every == 0
    return impute_missing_readings(InputTables(spark, data_dir).readings(), is_held_out)


def unusual_hour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and describe each hour's deviation from its operator's time-of-day baseline."""
    return cast_decimals_to_double(
        score_hourly_anomalies(InputTables(spark, data_dir).emissions())
    )
