"""Detect bad source data by scoring each hour's deviation from its operator's baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from gridcarbon.functions.measures import (
    approx_quantiles,
    safe_divide,
    totals_and_intensity,
)
from gridcarbon.operators.joins import join_lookup
from gridcarbon.schemas import INTENSITY_COLUMN
from gridcarbon.scratch import materialize

_DAY_PART_KEY = ("respondent", "day_part")
_GRID_HOUR_KEY = ("respondent", "period_utc")
_QUANTILES = {"low": 0.1, "usual": 0.5, "high": 0.9}
_INTERDECILE_RANGE_STDDEVS = 2.56
# Added to the spread so that tiny deviations in a near-constant series are not flagged.
_MIN_SPREAD = 0.03


def score_hourly_anomalies(
    emissions: DataFrame, day_part_hours: int = 3, threshold: float = 6
) -> DataFrame:
    """Compute each hour's robust z-score against its operator's baseline for that time of day.

    The baseline is estimated from quantiles, so the anomalies themselves barely affect it. The
    score is the maximum of the following signals, and `reason` identifies which one:

    - 'fuel_share': one fuel, the `suspect_fuel`, has a far larger or smaller share than usual
    - 'missing_fuel': fuels that usually supply part of the load are not reported
    - 'output': gross output is far larger or smaller than usual, e.g. after a unit error
    - 'intensity': the carbon intensity is far from its usual value
    - 'no_generation': total generation is zero or negative, though it is usually positive
    """
    abs_generation = F.abs(col("generation_mw").cast("double"))
    gross_generation = F.sum(abs_generation).over(Window.partitionBy(*_GRID_HOUR_KEY))
    shares_df = materialize(
        emissions.select(
            *_GRID_HOUR_KEY,
            floor(col("period_hour") / day_part_hours).alias("day_part"),
            "fuel_type",
            "generation_mw",
            "co2_grams",
            coalesce(safe_divide("generation_mw", gross_generation), lit(0.0)).alias(
                "share"
            ),
        )
    )
    fuel_baselines_df = shares_df.groupBy(*_DAY_PART_KEY, "fuel_type").agg(
        _baseline_quantiles("share")
    )
    hourly_df = materialize(_build_hourly_features(shares_df, fuel_baselines_df))
    baselines_df = hourly_df.groupBy(*_DAY_PART_KEY).agg(
        *map(
            _baseline_quantiles,
            ("covered", "log_output", INTENSITY_COLUMN, "total_generation_mw"),
        )
    )

    intensity_scale = F.abs(col(f"normal_{INTENSITY_COLUMN}.high"))
    is_generation_lost = (col("total_generation_mw") <= 0) & (
        col("normal_total_generation_mw.low") > 0
    )
    coverage_shortfall = col("normal_covered.usual") - col("covered")
    top_signal = _strongest_signal(
        fuel_share=col("oddest.deviation"),
        missing_fuel=when(coverage_shortfall > 0, _robust_z_score("covered")),
        output=_robust_z_score("log_output"),
        intensity=_robust_z_score(INTENSITY_COLUMN, unit=intensity_scale),
        no_generation=when(is_generation_lost, 2.0 * threshold),
    )
    return join_lookup(hourly_df, baselines_df, _DAY_PART_KEY, "left").select(
        *_GRID_HOUR_KEY,
        top_signal["score"].alias("score"),
        (top_signal["score"] >= threshold).alias("is_unusual"),
        top_signal["reason"].alias("reason"),
        col("oddest.fuel_type").alias("suspect_fuel"),
        "total_generation_mw",
        INTENSITY_COLUMN,
        col(f"normal_{INTENSITY_COLUMN}.usual").alias("usual_intensity"),
    )


def _build_hourly_features(
    shares_df: DataFrame, fuel_baselines_df: DataFrame
) -> DataFrame:
    """Aggregate each hour's totals, most anomalous fuel (`oddest`) and fuel coverage (`covered`).

    Coverage is the sum of the absolute median shares of the fuels reported in that hour.
    """
    joined_df = join_lookup(
        shares_df, fuel_baselines_df, [*_DAY_PART_KEY, "fuel_type"], "left"
    )
    return joined_df.groupBy(*_GRID_HOUR_KEY, "day_part").agg(
        F.max(struct(_robust_z_score("share").alias("deviation"), "fuel_type")).alias(
            "oddest"
        ),
        F.sum(F.abs("normal_share.usual")).alias("covered"),
        log1p(F.sum(F.abs("generation_mw"))).alias("log_output"),
        *totals_and_intensity(),
    )


def _baseline_quantiles(name: str) -> Column:
    quantiles = approx_quantiles(col(name).cast("double"), _QUANTILES, rank_error=0.001)
    return struct(*quantiles).alias(f"normal_{name}")


def _robust_z_score(name: str, unit: Column | float = 1.0) -> Column:
    baseline = col(f"normal_{name}")
    spread = (baseline["high"] - baseline["low"]) / _INTERDECILE_RANGE_STDDEVS
    return safe_divide(
        F.abs(col(name) - baseline["usual"]), spread + _MIN_SPREAD * unit
    )


def _strongest_signal(**signals: Column) -> Column:
    labelled_scores = [
        struct(score.alias("score"), lit(reason).alias("reason"))
        for reason, score in signals.items()
    ]
    return greatest(*labelled_scores)
