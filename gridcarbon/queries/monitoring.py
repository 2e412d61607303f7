"""Data quality reports for the stored table and the feed."""

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.monitoring import completeness, feed, plausibility, revisions
from gridcarbon.monitoring.aliases import find_alias_groups
from gridcarbon.operators.records import valid_records
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.inputs import InputTables
from gridcarbon.sources.envelopes import parse_envelopes

_VALUE_PER_PULL_SQL = f"""{sql.judged()},
    pulls AS (
        SELECT *, lag(value) OVER (PARTITION BY {sql.KEY} ORDER BY pulled_at) AS earlier
        FROM (SELECT {sql.KEY}, pulled_at, arg_max(value, record_id) AS value
              FROM valid GROUP BY ALL))"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing hours in each (respondent, fuel type) time series."""
    return completeness.series_gaps(InputTables(spark, data_dir).readings())


SERIES_GAPS_SQL = """
SELECT respondent, fueltype AS fuel_type, earlier + INTERVAL 1 HOUR AS gap_start,
       period - INTERVAL 1 HOUR AS gap_end, date_sub('hour', earlier, period) - 1 AS hours
FROM (SELECT *, lag(period) OVER (PARTITION BY respondent, fueltype ORDER BY period) AS earlier
      FROM generation_raw)
WHERE period >= earlier + INTERVAL 2 HOUR
"""


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completeness per respondent, from its first reporting day to its last."""
    return completeness.daily_coverage(InputTables(spark, data_dir).readings())


DAILY_COVERAGE_SQL = """
WITH calendar AS (
        SELECT respondent,
               unnest(generate_series(min(period)::DATE, max(period)::DATE, INTERVAL 1 DAY))::DATE
                   AS day
        FROM generation_raw GROUP BY 1),
    due AS (
        SELECT respondent, unnest(generate_series(date_trunc('hour', min(period)), max(period),
                                                  INTERVAL 1 HOUR))::DATE AS day
        FROM generation_raw GROUP BY respondent, fueltype),
    wanted AS (SELECT respondent, day, count(*) AS n FROM due GROUP BY ALL),
    got AS (
        SELECT respondent, period::DATE AS day, count(*) AS n, count(DISTINCT period) AS periods
        FROM generation_raw GROUP BY ALL)
SELECT respondent, day, ifnull(got.n, 0) AS readings, ifnull(periods, 0) AS hours_reported,
       ifnull(wanted.n, 0) AS expected, readings / wanted.n AS coverage
FROM calendar LEFT JOIN wanted USING (respondent, day) LEFT JOIN got USING (respondent, day)
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between event time and first ingestion for each respondent."""
    return completeness.arrival_delays(InputTables(spark, data_dir).readings())


LATE_ARRIVAL_PROFILE_SQL = """
SELECT respondent, count(*) AS readings, count(*) - count(delay) AS undated,
       count(*) FILTER (delay > 24) AS late, quantile_cont(delay, 0.5) AS median_hours,
       quantile_cont(delay, 0.95) AS p95_hours, max(delay) AS max_hours
FROM (SELECT *, date_diff('microsecond', period, created_at) / 3.6e9 AS delay FROM generation_raw)
GROUP BY 1
"""


def generation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose magnitude exceeds five times their series' 95th percentile."""
    return cast_decimals_to_double(
        plausibility.find_spikes(InputTables(spark, data_dir).readings())
    )


GENERATION_SPIKES_SQL = f"""
WITH peaks AS (
    SELECT respondent, fueltype, list_sort(list(abs(value)))[(95 * count(*) + 99) // 100] AS peak
    FROM generation_raw GROUP BY ALL HAVING count(*) >= 24)
SELECT id, {sql.KEY}, value::DOUBLE AS value, value_units, peak::DOUBLE AS usual_peak
FROM generation_raw r JOIN peaks USING (respondent, fueltype)
WHERE peak > 0 AND abs(r.value) > 5 * peak
"""


def stuck_value_runs(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Return runs where a series repeats a nonzero value for at least `min_hours` in a row."""
    readings_df = InputTables(spark, data_dir).readings()
    return cast_decimals_to_double(
        plausibility.find_stuck_values(readings_df, min_hours)
    )


STUCK_VALUE_RUNS_SQL = """
WITH marked AS (
    SELECT *, ifnull(lag(value) OVER w = value
                     AND lag(period) OVER w = period - INTERVAL 1 HOUR, false) AS continues
    FROM generation_raw WINDOW w AS (PARTITION BY respondent, fueltype ORDER BY period))
SELECT respondent, fueltype, run_start, max(period) AS run_end, count(*) AS hours,
       value::DOUBLE AS value
FROM (SELECT *, max(period) FILTER (NOT continues)
                    OVER (PARTITION BY respondent, fueltype ORDER BY period) AS run_start
      FROM marked)
WHERE value != 0 GROUP BY ALL HAVING count(*) >= 6
"""


def misspelt_fuel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel names that match a factor only ignoring case/whitespace, with corrected CO2."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        plausibility.find_misspelled_fuels(inputs.emissions(), inputs.factors())
    )


MISSPELT_FUEL_NAMES_SQL = rf"""
WITH {sql.rated()}
SELECT type_name AS fuel_type_name, f.fuel_type_name AS listed_name, count(*) AS row_count,
       sum(co2)::DOUBLE AS co2_grams,
       sum(value::DECIMAL(19, 2) * 1000 * emissions_factor_gco2_per_kwh)::DOUBLE
           AS corrected_co2_grams
FROM rated JOIN emission_factors f
    ON regexp_extract_all(lower(type_name), '[^\s\pZ]+')
     = regexp_extract_all(lower(f.fuel_type_name), '[^\s\pZ]+')
WHERE imputed GROUP BY 1, 2
"""


def intensity_clipped_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's expected intensity range, from its sigma-clipped history."""
    return plausibility.compute_sigma_clipped_bounds(
        InputTables(spark, data_dir).generating_hours()
    )


INTENSITY_CLIPPED_BOUNDS_SQL = f"""
WITH RECURSIVE {sql.HOURS_CTE},
    kept AS (
        SELECT respondent, intensity, count(*) OVER (PARTITION BY respondent) AS n, 0 AS passes
        FROM hours
        UNION ALL
        SELECT respondent, intensity, n, passes + 1 FROM kept WHERE passes < 10
        WINDOW w AS (PARTITION BY respondent)
        QUALIFY abs(intensity - avg(intensity) OVER w) <= 3 * stddev_pop(intensity) OVER w + 1e-9)
SELECT respondent, n AS hours, count(*) AS kept_hours, avg(intensity) AS mean_intensity,
       avg(intensity) - 3 * stddev_pop(intensity) AS lower_bound,
       avg(intensity) + 3 * stddev_pop(intensity) AS upper_bound
FROM kept WHERE passes = 10 GROUP BY ALL
"""


def respondent_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of respondent codes linked by shared names."""
    return find_alias_groups(InputTables(spark, data_dir).readings())


RESPONDENT_ALIAS_GROUPS_SQL = """
WITH RECURSIVE names AS (SELECT respondent, respondent_name, count(*) AS n
                         FROM generation_raw GROUP BY ALL),
    reached AS (
        SELECT respondent, respondent AS code FROM names
        UNION
        SELECT r.respondent, b.respondent
        FROM reached r JOIN names a ON a.respondent = r.code JOIN names b USING (respondent_name)),
    codes AS (SELECT respondent, min(code) AS group_code FROM reached GROUP BY 1)
SELECT * FROM codes JOIN (
    SELECT group_code, count(DISTINCT respondent) AS group_codes,
           count(DISTINCT respondent_name) AS group_names, sum(n)::BIGINT AS group_readings
    FROM codes JOIN names USING (respondent) GROUP BY 1) USING (group_code)
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's values in the feed with their validity intervals (SCD Type 2)."""
    valid_df = valid_records(InputTables(spark, data_dir).feed())
    return cast_decimals_to_double(revisions.revision_history(valid_df))


REVISION_HISTORY_SQL = f"""
WITH {_VALUE_PER_PULL_SQL},
    numbered AS (
        SELECT *, count(*) FILTER (value IS DISTINCT FROM earlier)
                      OVER (PARTITION BY {sql.KEY} ORDER BY pulled_at)::INTEGER AS version_no
        FROM pulls)
SELECT {sql.KEY}, version_no, any_value(value)::DOUBLE AS value, min(pulled_at) AS valid_from,
       lead(min(pulled_at)) OVER (PARTITION BY {sql.KEY} ORDER BY version_no) AS valid_to,
       count(*) AS pulls
FROM numbered GROUP BY {sql.KEY}, version_no
"""


def pull_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, revised and unchanged keys per pull and respondent."""
    inputs = InputTables(spark, data_dir)
    return revisions.pull_change_counts(valid_records(inputs.feed()), inputs.readings())


PULL_CHANGE_COUNTS_SQL = f"""
WITH {_VALUE_PER_PULL_SQL}
SELECT pulled_at, respondent, count(*) - count(known) AS new_keys,
       count(*) FILTER (value != known) AS revised_keys,
       count(*) FILTER (value = known) AS same_keys,
       min(period) FILTER (value != known) AS oldest_revised
FROM (SELECT p.*, ifnull(earlier, r.value) AS known
      FROM pulls p LEFT JOIN generation_raw r USING ({sql.KEY}))
GROUP BY ALL
"""


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each recorded fetch returned the API's declared total, without duplicates."""
    return feed.paging_audit(parse_envelopes(InputTables(spark, data_dir).pages()))


PAGING_AUDIT_SQL = f"""
WITH {sql.PAGES_CTE},
    fetches AS (
        SELECT fetch_id, count(*) AS pages, count(*) FILTER (NOT is_good) AS bad_pages,
               max(try_cast(total AS BIGINT)) FILTER (is_good AND is_whole) AS declared_total
        FROM (SELECT *, doc ->> '$.response.total' AS total,
                     if(json_type(doc, '$.response.total') = 'VARCHAR', total SIMILAR TO '[0-9]+',
                        try_cast(total AS DOUBLE) % 1 = 0) AS is_whole
              FROM parsed_pages)
        GROUP BY 1),
    arrived AS (
        SELECT fetch_id, count(*) AS n, count(DISTINCT ({sql.KEY})) AS different
        FROM page_records WHERE is_good GROUP BY 1)
SELECT fetch_id, pages, bad_pages, ifnull(n, 0) AS records, ifnull(different, 0) AS distinct_keys,
       declared_total,
       CASE WHEN bad_pages > 0 THEN 'failed' WHEN records > distinct_keys THEN 'repeats'
            WHEN declared_total IS DISTINCT FROM records THEN 'mismatch' ELSE 'complete' END
           AS verdict
FROM fetches LEFT JOIN arrived USING (fetch_id)
"""


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of hourly intensity across all grids, by UTC hour of day."""
    return plausibility.estimate_intensity_quantiles(
        InputTables(spark, data_dir).generating_hours()
    )


def approx_feed_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the valid feed values for each respondent."""
    return cast_decimals_to_double(
        feed.summarize_value_distribution(
            valid_records(InputTables(spark, data_dir).feed())
        )
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reading count across overlapping pulls, per respondent and overall."""
    return feed.distinct_readings(InputTables(spark, data_dir).feed())
