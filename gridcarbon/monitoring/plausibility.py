"""Plausibility checks for readings and marts that are stored correctly but have suspect values."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    hour,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    stddev_pop,
    trim,
    when,
)

from gridcarbon.functions.measures import (
    co2_grams,
    round_for_comparison,
    approx_quantiles,
    safe_divide,
    totals_and_intensity,
)
from gridcarbon.operators.joins import broadcast_if_small, join_lookup
from gridcarbon.operators.order_statistics import exact_quantiles
from gridcarbon.operators.runs import find_hourly_runs
from gridcarbon.schemas import FACTOR_COLUMN, INTENSITY_COLUMN, KEY_COLUMNS, SERIES_KEY
from gridcarbon.scratch import materialize

MIN_STUCK_HOURS = 6

_ROUNDING_TOLERANCE = 1e-9


def find_out_of_range_intensities(
    hourly_mart: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return hours with an intensity no known fuel mix can produce: below 0 or above every factor."""
    intensity = round_for_comparison(INTENSITY_COLUMN)
    max_factor = factors.agg(F.max(FACTOR_COLUMN).cast("double")).scalar()
    return hourly_mart.filter((intensity < 0) | (intensity > max_factor)).select(
        "period_utc",
        "respondent",
        "respondent_name",
        "total_generation_mw",
        INTENSITY_COLUMN,
        when(intensity < 0, "low").otherwise("high").alias("side"),
    )


def summarize_imputed_fuels(emissions: DataFrame) -> DataFrame:
    """Summarize the generation and CO2 that use the fallback factor, by fuel name."""
    fuel_totals = emissions.groupBy(
        "fuel_type_name", "is_emissions_factor_imputed"
    ).agg(
        count("*").alias("row_count"),
        count_distinct("respondent").alias("respondents"),
        F.sum("generation_mw").alias("generation_mw"),
        F.sum("co2_grams").alias("co2_grams"),
    )
    total_generation = emissions.agg(F.sum("generation_mw")).scalar()
    imputed = fuel_totals.filter("is_emissions_factor_imputed").drop(
        "is_emissions_factor_imputed"
    )
    return imputed.withColumn(
        "generation_share", safe_divide("generation_mw", total_generation)
    )


def find_misspelled_fuels(emissions: DataFrame, factors: DataFrame) -> DataFrame:
    """Return fuel names unmatched only due to case or whitespace, with current and corrected CO2."""

    def normalize(column: str) -> Column:
        return lower(trim(regexp_replace(column, r"[\s\p{Z}]+", " ")))

    imputed = emissions.filter("is_emissions_factor_imputed").groupBy("fuel_type_name")
    fuel_totals = imputed.agg(count("*").alias("row_count"), *totals_and_intensity())
    lookup = broadcast_if_small(
        factors.withColumnRenamed("fuel_type_name", "listed_name")
    )
    return fuel_totals.join(
        lookup, normalize("fuel_type_name") == normalize("listed_name")
    ).select(
        "fuel_type_name",
        "listed_name",
        "row_count",
        col("total_co2_grams").alias("co2_grams"),
        co2_grams("total_generation_mw", FACTOR_COLUMN).alias("corrected_co2_grams"),
    )


def find_unmapped_fuel_readings(staged: DataFrame, factors: DataFrame) -> DataFrame:
    """Return staged readings whose fuel name is null or has no exact match in `factors`."""
    known_fuels = broadcast_if_small(factors.select("fuel_type_name"))
    return staged.join(known_fuels, "fuel_type_name", "left_anti").select(
        "energy_data_id",
        "period_utc",
        "respondent",
        "fuel_type",
        "fuel_type_name",
        "generation_mw",
    )


def find_mart_mismatches(hourly_mart: DataFrame) -> DataFrame:
    """Return the hourly mart rows whose totals differ from those in the fuel-mix mart.

    The hourly mart also groups by the spelling of the operator's name; the fuel-mix mart does not.
    """
    grid_hour_window = Window.partitionBy("period_utc", "respondent")
    compared = hourly_mart.select(
        "period_utc",
        "respondent",
        "respondent_name",
        count("*").over(grid_hour_window).alias("spellings"),
        col("total_generation_mw").alias("hourly_generation_mw"),
        F.sum("total_generation_mw").over(grid_hour_window).alias("mix_generation_mw"),
        col("total_co2_grams").alias("hourly_co2_grams"),
        F.sum("total_co2_grams").over(grid_hour_window).alias("mix_co2_grams"),
    )
    return compared.filter(
        "hourly_generation_mw != mix_generation_mw OR hourly_co2_grams != mix_co2_grams"
    )


def with_spike_flag(
    readings: DataFrame, multiplier: int = 5, min_readings: int = 24
) -> DataFrame:
    """Add `usual_peak`, the series' 95th percentile, and `is_spike` above `multiplier` times that.

    Both use absolute values, and are null if the series is too short or its percentile is zero.
    """
    magnitudes = readings.withColumn("magnitude", F.abs("value"))
    peaks = exact_quantiles(
        magnitudes, SERIES_KEY, "magnitude", {"usual_peak": 0.95}, interpolate=False
    )
    valid_peaks = peaks.filter(
        (col("group_size") >= min_readings) & (col("usual_peak") > 0)
    )
    joined = join_lookup(readings, valid_peaks.drop("group_size"), SERIES_KEY, "left")
    return joined.withColumn(
        "is_spike", F.abs("value") > col("usual_peak") * multiplier
    )


def find_spikes(
    readings: DataFrame, multiplier: int = 5, min_readings: int = 24
) -> DataFrame:
    """Return readings whose magnitude exceeds `multiplier` times their series' `usual_peak`."""
    flagged = with_spike_flag(readings, multiplier, min_readings)
    return flagged.filter("is_spike").select(
        "id", *KEY_COLUMNS, "value", "value_units", "usual_peak"
    )


def find_stuck_values(
    readings: DataFrame, min_hours: int = MIN_STUCK_HOURS
) -> DataFrame:
    """Return runs of hours in which a series repeats one non-zero value, suggesting a stuck meter."""
    nonzero_value = nullif(col("value"), lit(0))
    runs = find_hourly_runs(
        readings,
        SERIES_KEY,
        "period",
        label=nonzero_value,
        amount="value",
        min_hours=min_hours,
    )
    return runs.select(
        *SERIES_KEY, "run_start", "run_end", "hours", col("label").alias("value")
    )


def estimate_intensity_quantiles(
    generating_hours: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate quantiles of hourly intensity across all grids, by UTC hour of day."""
    quantiles = approx_quantiles(
        INTENSITY_COLUMN, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error
    )
    by_hour_of_day = generating_hours.groupBy(hour("period_utc").alias("period_hour"))
    return by_hour_of_day.agg(count("*").alias("hours"), *quantiles)


def compute_sigma_clipped_bounds(
    generating_hours: DataFrame, num_stddevs: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute plausible intensity bounds for each operator by sigma clipping its history.

    Each iteration permanently drops hours more than `num_stddevs` standard deviations from the mean
    of the remaining hours. These always form an interval, so an iteration is one aggregation and
    passes only two limits per operator to the next. Operators with no outliers left have converged
    and are excluded from later iterations.
    """
    value = col(INTENSITY_COLUMN)
    intensities = materialize(generating_hours.select("respondent", value))
    mean = avg(value)
    margin = num_stddevs * stddev_pop(value)
    low = mean - margin - _ROUNDING_TOLERANCE
    high = mean + margin + _ROUNDING_TOLERANCE

    inliers = intensities
    total_hours = count("*")
    results = []
    for iteration in range(max_iterations + 1):
        should_clip = ((F.min(value) < low) | (F.max(value) > high)) & lit(
            iteration < max_iterations
        )
        summary = materialize(
            inliers.groupBy("respondent").agg(
                total_hours.alias("hours"),
                count("*").alias("kept_hours"),
                mean.alias("mean_intensity"),
                (mean - margin).alias("lower_bound"),
                (mean + margin).alias("upper_bound"),
                greatest(F.min(value), low).alias("low"),
                least(F.max(value), high).alias("high"),
                should_clip.alias("drops"),
            )
        )
        results.append(summary.filter("NOT drops").drop("low", "high", "drops"))
        limits = summary.filter("drops").select("respondent", "hours", "low", "high")
        if limits.isEmpty():
            break
        is_inlier = value.between(col("low"), col("high"))
        inliers = join_lookup(intensities, limits, ["respondent"]).filter(is_inlier)
        total_hours = F.max("hours")
    return reduce(DataFrame.union, results)
