"""Carbon intensity and fuel mix reports for dashboards."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.analytics import fuels, rankings, rollups
from gridcarbon.analytics.correlation import fuel_correlations
from gridcarbon.analytics.gap_filling import fill_short_gaps
from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.operators import marts
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.inputs import InputTables


def daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carbon intensity per respondent and UTC day."""
    return cast_decimals_to_double(
        marts.daily_intensity(InputTables(spark, data_dir).grid_hours())
    )


DAILY_INTENSITY_SQL = f"WITH {sql.rated()} {sql.build_daily_mart_sql()}"


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's generation-weighted intensity by UTC hour of day."""
    return cast_decimals_to_double(
        rollups.hour_of_day_profile(InputTables(spark, data_dir).grid_hours())
    )


HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {sql.rated()}
SELECT respondent, hour(period)::INTEGER AS period_hour, count(DISTINCT period::DATE) AS days,
       {sql.TOTALS_EXPRS}
FROM rated GROUP BY ALL
"""


def local_time_profile(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Return each respondent's weekday and weekend intensity by local hour in `time_zone`."""
    hourly_df = InputTables(spark, data_dir).grid_hours()
    return cast_decimals_to_double(rollups.local_time_profile(hourly_df, time_zone))


LOCAL_TIME_PROFILE_SQL = f"""
WITH {sql.rated()}
SELECT respondent, isodow(clock) > 5 AS is_weekend, hour(clock)::INTEGER AS local_hour,
       count(DISTINCT period) AS hours, {sql.TOTALS_EXPRS}
FROM (SELECT *, timezone('America/New_York', timezone('UTC', period)) AS clock FROM rated)
GROUP BY ALL
"""


def respondent_scope(
    spark: SparkSession,
    data_dir: str,
    respondents: Collection[str] = ("NGL00X", "CVN00", "MRQ57"),
) -> DataFrame:
    """Return the hourly intensity of the given respondents, aggregated as one market."""
    hourly_df = InputTables(spark, data_dir).grid_hours()
    return cast_decimals_to_double(rollups.market_intensity(hourly_df, respondents))


RESPONDENT_SCOPE_SQL = f"""
WITH {sql.rated()}
SELECT period AS period_utc, count(DISTINCT respondent) AS respondents, {sql.TOTALS_EXPRS}
FROM rated WHERE respondent IN ('NGL00X', 'CVN00', 'MRQ57') GROUP BY ALL
"""


def rolling_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour and 7-day intensity per respondent and reported hour."""
    return rollups.rolling_intensity(InputTables(spark, data_dir).grid_hours())


ROLLING_INTENSITY_SQL = f"""
WITH {sql.rated()}
SELECT respondent, period AS period_utc,
       count(*) OVER d AS hours_24h,
       (sum(co2) OVER d)::DOUBLE / nullif(1000 * sum(mw) OVER d, 0)::DOUBLE AS intensity_24h,
       count(*) OVER w AS hours_7d,
       (sum(co2) OVER w)::DOUBLE / nullif(1000 * sum(mw) OVER w, 0)::DOUBLE AS intensity_7d
FROM (SELECT respondent, period, sum(co2) AS co2, sum(value) AS mw FROM rated GROUP BY ALL)
WINDOW d AS (PARTITION BY respondent ORDER BY epoch_us(period) RANGE 86399999999 PRECEDING),
       w AS (PARTITION BY respondent ORDER BY epoch_us(period) RANGE 604799999999 PRECEDING)
"""


def emissions_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation, CO2 and intensity by month, respondent and fuel, with subtotals."""
    return cast_decimals_to_double(
        rollups.compute_subtotals(InputTables(spark, data_dir).emissions())
    )


EMISSIONS_SUBTOTALS_SQL = f"""
WITH {sql.rated()}
SELECT CASE grouping(month, respondent, fueltype)
           WHEN 0 THEN 'month_respondent_fuel' WHEN 1 THEN 'month_respondent'
           WHEN 2 THEN 'month_fuel' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, respondent, fueltype AS fuel_type, count(*) AS readings, {sql.TOTALS_EXPRS}
FROM (SELECT *, date_trunc('month', period)::DATE AS month FROM rated)
GROUP BY GROUPING SETS (ROLLUP (month, respondent, fueltype), (month, fueltype))
HAVING count(*) > 0
"""


def cleanest_hours(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the `top_n` lowest-intensity hours per respondent and UTC day."""
    hourly_df = InputTables(spark, data_dir).generating_hours()
    return cast_decimals_to_double(rankings.cleanest_hours(hourly_df, top_n))


CLEANEST_HOURS_SQL = f"""
WITH {sql.HOURS_CTE}
SELECT respondent, period::DATE AS day,
       row_number() OVER (PARTITION BY respondent, day ORDER BY round(intensity, 9), period)
           ::INTEGER AS clean_rank,
       period AS period_utc, intensity AS carbon_intensity_g_per_kwh,
       generation::DOUBLE AS total_generation_mw
FROM hours QUALIFY clean_rank <= 3
"""


def cleanest_window(
    spark: SparkSession, data_dir: str, window_hours: int = 4
) -> DataFrame:
    """Return the contiguous window with the lowest mean intensity per respondent and UTC day."""
    return rankings.cleanest_window(
        InputTables(spark, data_dir).generating_hours(), window_hours
    )


CLEANEST_WINDOW_SQL = f"""
WITH {sql.HOURS_CTE},
    runs AS (
        SELECT respondent, period::DATE AS day, period AS window_start,
               avg(intensity) OVER w AS mean_intensity
        FROM hours
        WINDOW w AS (PARTITION BY respondent ORDER BY period
                     ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
        QUALIFY list(period) OVER w
            = generate_series(period, period + INTERVAL 3 HOUR, INTERVAL 1 HOUR))
SELECT DISTINCT ON (respondent, day) * FROM runs ORDER BY round(mean_intensity, 9), window_start
"""


def daily_respondent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank respondents by ascending intensity each day, alongside the system-wide intensity."""
    return rankings.daily_ranking(
        marts.daily_intensity(InputTables(spark, data_dir).grid_hours())
    )


DAILY_RESPONDENT_RANKING_SQL = f"""
WITH {sql.rated()},
    days AS (
        SELECT period::DATE AS day, respondent, {sql.TOTALS_EXPRS}
        FROM rated GROUP BY ALL HAVING sum(value) > 0)
SELECT day, respondent, carbon_intensity_g_per_kwh,
       rank() OVER (w ORDER BY round(carbon_intensity_g_per_kwh, 9)) AS clean_rank,
       count(*) OVER w AS ranked,
       sum(total_co2_grams) OVER w / sum(1000 * total_generation_mw) OVER w AS system_intensity
FROM days WINDOW w AS (PARTITION BY day)
"""


def gap_filled_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly intensity per respondent, interpolating and flagging gaps up to six hours."""
    return fill_short_gaps(InputTables(spark, data_dir).generating_hours())


GAP_FILLED_INTENSITY_SQL = f"""
WITH {sql.HOURS_CTE},
    neighbours AS (
        SELECT *, date_diff('microsecond', period, lead(period) OVER w) / 3.6e9 AS distance,
               lead(intensity) OVER w - intensity AS rise
        FROM hours WINDOW w AS (PARTITION BY respondent ORDER BY period))
SELECT respondent, period + to_hours(step) AS period_utc,
       intensity + ifnull(rise * step / distance, 0) AS carbon_intensity_g_per_kwh,
       step > 0 AS is_filled
FROM (SELECT *, unnest(range(7)) AS step FROM neighbours)
WHERE step = 0 OR (step < distance AND distance <= 7)
"""


def fuel_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's daily generation and emissions shares, and their change over time."""
    return fuels.share_trend(InputTables(spark, data_dir).emissions())


FUEL_SHARE_TREND_SQL = f"""
WITH {sql.rated()},
    shares AS (
        SELECT day, respondent, fueltype AS fuel_type,
               mw::DOUBLE / nullif(sum(mw) OVER d, 0)::DOUBLE AS generation_share,
               co2::DOUBLE / nullif(sum(co2) OVER d, 0)::DOUBLE AS emissions_share
        FROM (SELECT period::DATE AS day, respondent, fueltype, sum(value) AS mw, sum(co2) AS co2
              FROM rated GROUP BY ALL)
        WINDOW d AS (PARTITION BY day, respondent))
SELECT *, lag(day) OVER w AS previous_day,
       round(generation_share - lag(generation_share) OVER w, 9) AS generation_share_change,
       round(emissions_share - lag(emissions_share) OVER w, 9) AS emissions_share_change
FROM shares WINDOW w AS (PARTITION BY respondent, fuel_type ORDER BY day)
"""


def intensity_change_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each respondent's day-over-day intensity change into per-fuel contributions."""
    return fuels.intensity_change_by_fuel(InputTables(spark, data_dir).emissions())


INTENSITY_CHANGE_BY_FUEL_SQL = f"""
WITH {sql.rated()},
    days AS (
        SELECT period::DATE AS day, respondent, sum(value)::DOUBLE AS mw, {sql.INTENSITY_EXPR} AS level
        FROM rated GROUP BY ALL HAVING sum(value) > 0),
    parts AS (
        SELECT day, respondent, fueltype AS fuel_type, sum(value)::DOUBLE / mw AS share,
               sum(co2)::DOUBLE / (1000 * mw) AS part
        FROM (SELECT *, period::DATE AS day FROM rated) JOIN days USING (day, respondent)
        GROUP BY day, respondent, fueltype, mw)
SELECT day, respondent, fuel_type, ifnull(n.share, 0) - ifnull(o.share, 0) AS share_change,
       ifnull(n.part, 0) - ifnull(o.part, 0) - share_change * (today.level + yesterday.level) / 2
           AS contribution,
       today.level - yesterday.level AS intensity_change
FROM parts n
    FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM parts) o USING (day, respondent, fuel_type)
    JOIN days today USING (day, respondent)
    JOIN (SELECT * REPLACE (day + 1 AS day) FROM days) yesterday USING (day, respondent)
"""


def leading_fuel_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hours in which a respondent's top fuel stays the same."""
    return cast_decimals_to_double(
        fuels.leading_fuel_spells(InputTables(spark, data_dir).readings())
    )


LEADING_FUEL_SPELLS_SQL = """
WITH leaders AS (
        SELECT DISTINCT ON (respondent, period) *, if(value > 0, fueltype, NULL) AS leader
        FROM generation_raw ORDER BY value DESC, fueltype),
    marked AS (
        SELECT *, ifnull(lag(leader) OVER w = leader
                         AND lag(period) OVER w = period - INTERVAL 1 HOUR, false) AS continues
        FROM leaders WINDOW w AS (PARTITION BY respondent ORDER BY period))
SELECT respondent, spell_start, max(period) AS spell_end, leader AS fuel_type, count(*) AS hours,
       sum(value)::DOUBLE AS generation_mw
FROM (SELECT *, max(period) FILTER (NOT continues) OVER (PARTITION BY respondent ORDER BY period)
                    AS spell_start
      FROM marked)
WHERE leader IS NOT NULL GROUP BY ALL
"""


def fuel_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of hourly generation per respondent and fuel pair."""
    return fuel_correlations(InputTables(spark, data_dir).readings())


FUEL_PAIR_CORRELATION_SQL = """
SELECT respondent, a.fueltype AS fuel_a, b.fueltype AS fuel_b, count(*) AS hours,
       if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1,
          corr(a.value, b.value), NULL) AS correlation
FROM generation_raw a JOIN generation_raw b USING (respondent, period)
WHERE a.fueltype < b.fueltype GROUP BY ALL HAVING count(*) >= 24
"""
